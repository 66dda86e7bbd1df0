"""Scans of the venue and point-of-interest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import add_lv95
from ..session import materialize
from .tables import VENUE_COLUMNS, finite_or_null, read_table, with_file_position


def normalise_venues(raw: DataFrame) -> DataFrame:
    """NaN/infinite coordinates and ratings become NULL; ``point_valid`` marks usable points."""
    out = raw.withColumns({
        "latitude": finite_or_null(F.col("latitude")),
        "longitude": finite_or_null(F.col("longitude")),
        "rating": finite_or_null(F.col("rating")),
    })
    return out.withColumn("point_valid", F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def scan_venues(spark: SparkSession, root: str) -> DataFrame:
    """Venues with a declared schema, bad numbers normalised, every row kept."""
    return normalise_venues(read_table(spark, root, "venues")).select(*VENUE_COLUMNS, "point_valid")


def positioned_venues(spark: SparkSession, root: str, pos_col: str = "row_pos") -> DataFrame:
    """Normalised venues with their 0-based file position and LV95 point."""
    raw = with_file_position(read_table(spark, root, "venues"), pos_col)
    return materialize(add_lv95(normalise_venues(raw), "longitude", "latitude", "x", "y"))


def normalise_pois(raw: DataFrame) -> DataFrame:
    """Lower-case (untrimmed) category with NULL read as empty; bad coordinates NULL."""
    return raw.select(
        "poi_id", "name",
        F.lower(F.coalesce(F.col("category_primary"), F.lit(""))).alias("category"),
        finite_or_null(F.col("centroid_lat")).alias("centroid_lat"),
        finite_or_null(F.col("centroid_lon")).alias("centroid_lon"),
    )


def scan_pois(spark: SparkSession, root: str) -> DataFrame:
    return normalise_pois(read_table(spark, root, "pois"))


def projected_pois(spark: SparkSession, root: str) -> DataFrame:
    """POIs with a valid point, projected to LV95 (``x``, ``y``)."""
    pois = add_lv95(scan_pois(spark, root), "centroid_lon", "centroid_lat", "x", "y")
    return materialize(pois).where(F.col("x").isNotNull())
