"""sitescope: location analytics for restaurant site selection on Apache Spark.

The library turns raw tables of venues, points of interest, reviews, closures
and scored grid cells into neighbourhood and competition features, monthly
demand panels, survival datasets and model fits, and answers site-selection
questions (how does a candidate site score, which cells suit a concept, where
is the market under-supplied).

Every operator is a ``DataFrame -> DataFrame`` transformation expressed with
the DataFrame API so that Catalyst plans it and the work is distributed.

Sub-packages:

* ``sources``   -- declared-schema scans and sinks for the raw tables.
* ``functions`` -- column expressions (LV95 projection, tokens, slugs, ...).
* ``operators`` -- relational building blocks (radius and kNN joins, rollups,
  labels, splits, metrics, market queries).
* ``plans``     -- multi-step datasets (venue features, monthly panel,
  review dynamics, survival table).
* ``ml``        -- model training, tuning and evaluation.
* ``streaming`` -- Structured Streaming versions of the review ingest.
* ``jobs``      -- ready-to-run jobs taking ``(spark, table_root)``.
"""

__version__ = "0.1.0"
