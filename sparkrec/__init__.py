"""sparkrec: recommendation and click-prediction analytics as Spark jobs.

The package turns raw interaction logs, catalogues and impression tables into
cleaned tables, encoded features, training samples, neighbourhood and content
recommendations, factor and ranking models, bandit decisions and evaluation
metrics.  Every operator is a DataFrame-to-DataFrame function or a fitted
model whose state is kept in tables, so the same code runs on a laptop and on
a large cluster.

Layout:

* ``sparkrec.functions``  column-level helpers (seeded hashing, top-k, global rank,
  rounding, text normalisation)
* ``sparkrec.sources``    table loading, text formats (LIBSVM, query logs), sinks
* ``sparkrec.operators``  the operators: ratings, similarity, neighbourhood CF,
  content, encoders, splits, samples, factor models, rankers, bandits, metrics
* ``sparkrec.plans``      ready-made jobs over a folder of Parquet tables
* ``sparkrec.streaming``  Structured Streaming jobs (rating upsert, arm statistics,
  click scoring)
"""

from sparkrec.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
