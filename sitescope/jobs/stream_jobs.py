"""Streaming jobs: run the review streams over everything available, then read the result.

Each run gets a fresh output and checkpoint folder under the shared
checkpoint directory; a deployment passes its own folders to the stream
starters and keeps them across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..ml.training import run_dir
from ..session import use_utc
from ..streaming import reviews as stream


def ingest_reviews_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the review log into the clean review table (latest scrape per review)."""
    use_utc(spark)
    base = run_dir(spark.range(1), "ingest_reviews_stream")
    q = stream.start_ingest(spark, root, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    clean, _ = stream.read_ingested(spark, f"{base}/table")
    return clean


def monthly_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the review log into per-venue monthly counts and mean ratings."""
    use_utc(spark)
    base = run_dir(spark.range(1), "monthly_rollup_stream")
    q = stream.start_ingest(spark, root, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return stream.read_rollup(spark, f"{base}/table")
