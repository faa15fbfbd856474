"""Table loading, text formats and sinks."""

from sparkrec.sources.files import (load_model, materialize, read_delimited, read_field_features, read_json_lines,
                                    read_lenient, read_libfm, read_libsvm, read_query_log, read_ratings, read_shards,
                                    read_with_defaults, save_model, write_csv_shards, write_libsvm, write_predictions,
                                    write_training_shards)
from sparkrec.sources.tables import load_table

__all__ = ["load_table", "load_model", "materialize", "read_delimited", "read_field_features", "read_json_lines",
           "read_lenient", "read_libfm", "read_libsvm", "read_query_log", "read_ratings", "read_shards",
           "read_with_defaults", "save_model", "write_csv_shards", "write_libsvm", "write_predictions",
           "write_training_shards"]
