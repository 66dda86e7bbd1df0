"""Structured Streaming ingest of the review log and a live monthly rollup.

The stream writes through ``foreachBatch`` into an upsert log: every
micro-batch writes the rows it changed under ``epoch=<batch id>``, replacing
that folder if the batch is replayed after a failure, and the current table
is the latest row per key across epochs. Together with the checkpointed
source offsets and state this gives exactly-once results: a stopped job
restarted from its checkpoint neither loses nor double counts a review.

* ingest: streaming ``max_by`` per ``review_id`` (the latest scrape wins),
  emitted in update mode; the reader splits usable rows from the quarantine.
* rollup: computed from the ingested reviews when read, so a review arriving
  700 days late lands in its month and a later scrape corrects an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.monthly import monthly_rollup
from ..sources.reviews import REVIEW_COLUMNS, city_from_source, parse_review_ts
from ..sources.tables import REVIEWS_SCHEMA, finite_or_null, table_path


def review_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review table read as a file stream with its declared schema."""
    path = table_path(root, "reviews")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(REVIEWS_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.load(path)
    # a single Parquet file: stream its folder, restricted to that file name
    return reader.option("pathGlobFilter", hpath.getName()).load(hpath.getParent().toString())


def _write_epoch(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={epoch_id}")
    return write


def start_ingest(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream: latest scrape per review id, upserted by epoch."""
    raw = review_stream(spark, root)
    best = F.max_by(F.struct(*[F.col(c) for c in REVIEW_COLUMNS if c != "review_id"]),
                    F.col("scraped_at"))
    latest = raw.groupBy("review_id").agg(best.alias("__r")).select("review_id", "__r.*")
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_write_epoch(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_per_key(log: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return log.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current clean review table and quarantine from the ingest upsert log."""
    log = spark.read.parquet(out_dir)
    latest = _latest_per_key(log, ["review_id"], [F.desc("scraped_at"), F.desc("epoch")])
    parsed = latest.select(*REVIEW_COLUMNS, parse_review_ts(F.col("review_date")).alias("review_ts"),
                           city_from_source(F.col("source_file")).alias("city"),
                           finite_or_null(F.col("rating")).alias("rating_clean"))
    clean = (parsed.where(F.col("review_ts").isNotNull() & F.col("rating_clean").isNotNull())
             .select("review_id", "place_id", "city", "review_ts", F.col("rating_clean").alias("rating"),
                     "scraped_at"))
    reason = (F.when(F.col("review_ts").isNull(), F.lit("bad_date"))
              .when(F.col("rating_clean").isNull(), F.lit("no_rating")))
    quarantine = (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select(*REVIEW_COLUMNS, "city", "reason"))
    return clean, quarantine


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current monthly rollup of the ingested reviews.

    It counts the latest scrape of each review, so one that arrives again with another
    time, venue or rating leaves its old month and enters the new one.
    """
    return monthly_rollup(read_ingested(spark, out_dir)[0])
