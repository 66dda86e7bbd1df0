"""Scan and ingest of the scraped review exports.

Reviews arrive as rows of one log (the largest table), in scrape order. The
same review can be scraped again later, so the clean table keeps each
``review_id`` once, from its latest scrape. Review times come as text in a
handful of ISO-8601 shapes; they are parsed with built-in parsers only and
converted to UTC. The city is only written in the export file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc
from .tables import REVIEWS_SCHEMA, finite_or_null, read_table

# Review time shapes, tried in order: offset or Z, space-separated with offset,
# no zone (UTC), date alone (midnight UTC). Seconds and their fraction may be missing.
REVIEW_TS_FORMATS = (
    "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX",
    "yyyy-MM-dd HH:mm[:ss][.SSSSSS]XXX",
    "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]",
    "yyyy-MM-dd HH:mm[:ss][.SSSSSS]",
    "yyyy-MM-dd",
)

REVIEW_COLUMNS = [f.name for f in REVIEWS_SCHEMA.fields]
CLEAN_COLUMNS = ["review_id", "place_id", "city", "review_ts", "rating", "scraped_at"]


def parse_review_ts(text: Column) -> Column:
    """Review time as a UTC timestamp; NULL for junk, impossible dates or NULL.

    ``try_to_timestamp`` parses the whole string strictly, so ``2021-02-30``
    and ``0000-00-00`` are rejected rather than rolled over.
    """
    t = F.btrim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in REVIEW_TS_FORMATS])


def city_from_source(source_file: Column) -> Column:
    """City slug between ``reviews_`` and ``.csv``, without a ``_backfill`` suffix."""
    slug = F.regexp_extract(source_file, r"^reviews_(.+?)(?:_backfill)?\.csv$", 1)
    return F.when(slug != F.lit(""), slug)


def latest_scrape(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its latest-scraped row (copies share a scrape time).

    A grouped ``max_by`` combines map-side, so the shuffle moves at most one
    row per review id and partition.
    """
    cols = [c for c in reviews.columns if c not in ("review_id",)]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("scraped_at"))
    return reviews.groupBy("review_id").agg(best.alias("__r")).select("review_id", "__r.*")


def parsed_reviews(reviews: DataFrame) -> DataFrame:
    """Latest scrape per review with ``review_ts``, ``city`` and cleaned ``rating``."""
    return latest_scrape(reviews).select(
        *REVIEW_COLUMNS,
        parse_review_ts(F.col("review_date")).alias("review_ts"),
        city_from_source(F.col("source_file")).alias("city"),
        finite_or_null(F.col("rating")).alias("rating_clean"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Usable reviews (parseable time, known rating), once per ``review_id``."""
    p = parsed_reviews(reviews)
    return (p.where(F.col("review_ts").isNotNull() & F.col("rating_clean").isNotNull())
            .select("review_id", "place_id", "city", "review_ts",
                    F.col("rating_clean").alias("rating"), "scraped_at"))


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a rating, once per ``review_id``; unparseable times are kept as NULL."""
    p = parsed_reviews(reviews)
    return (p.where(F.col("rating_clean").isNotNull())
            .select("review_id", "place_id", "city", "review_ts",
                    F.col("rating_clean").alias("rating"), "scraped_at"))


def quarantine_reviews(reviews: DataFrame) -> DataFrame:
    """Chosen rows that cannot be used, with all raw columns and the reason."""
    p = parsed_reviews(reviews)
    reason = (F.when(F.col("review_ts").isNull(), F.lit("bad_date"))
              .when(F.col("rating_clean").isNull(), F.lit("no_rating")))
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *REVIEW_COLUMNS, "city", "reason")


def scan_reviews(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "reviews")


def write_review_table(clean: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write the clean table partitioned by city and the quarantine, replacing earlier output.

    Cities that the new output lacks are removed too; rerunning with the same input
    gives the same files' rows. The rows are dealt by city, and a large city's are split
    over several tasks and files.
    """
    (clean.hint("rebalance", "city").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("city")
     .parquet(f"{out_dir.rstrip('/')}/reviews_clean"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/reviews_quarantine")
