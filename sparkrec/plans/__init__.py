"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw
tables it needs from ``data_dir`` and returns its result lazily.  Jobs that
must store a table also write it to a fresh folder under the session's
checkpoint folder when one is configured.
"""
