"""Declared schemas of the raw tables and a reader that applies them.

Tables live as Parquet under a root folder, one ``<name>.parquet`` per table
(a single file or a directory of part files). Reading with a declared schema
keeps the plan stable when a file is missing a column or a writer widened a
type, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import merge_joined

S, D, L, I, B, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VENUES_SCHEMA = _schema(
    ("id", S), ("display_name", S), ("formatted_address", S), ("latitude", D), ("longitude", D),
    ("rating", D), ("user_rating_count", L), ("types", S), ("price_level", S),
    ("primary_amenity", S), ("business_status", S), ("__SelectedCity__", S), ("locality", S),
    ("postal_code", S), ("country_code", S), ("osm_id", S), ("google_maps_uri", S),
    ("weekday_descriptions", S), ("inside_any_city_bounds", B), ("closest_city", S),
    ("fetched_at", TS),
)
VENUE_COLUMNS = [f.name for f in VENUES_SCHEMA.fields]

POIS_SCHEMA = _schema(("poi_id", L), ("name", S), ("category_primary", S),
                      ("centroid_lat", D), ("centroid_lon", D))

REVIEWS_SCHEMA = _schema(("review_id", L), ("place_id", S), ("review_date", S), ("rating", D),
                         ("source_file", S), ("scraped_at", TS))

CLOSURES_SCHEMA = _schema(("osm_id", S), ("name", S), ("amenity", S), ("lat", D), ("lon", D),
                          ("closed_at", S), ("zone", S), ("addr", S))

GRID_CONCEPTS_SCHEMA = _schema(
    ("grid_id", S), ("x_lv95", D), ("y_lv95", D), ("cuisine_slug", S), ("est_flag", S),
    ("price_level_num", I), ("concept_name", S), ("success_prob", D), ("city", S),
    ("source_file", S),
)

SITES_SCHEMA = _schema(("site_id", L), ("name", S), ("lat", D), ("lon", D))

SCHEMAS = {
    "venues": VENUES_SCHEMA,
    "pois": POIS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "closures": CLOSURES_SCHEMA,
    "grid_concepts": GRID_CONCEPTS_SCHEMA,
    "sites": SITES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (or as stored if it has none)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return merge_joined(reader.parquet(table_path(root, name)))


def with_file_position(df: DataFrame, name: str = "row_pos") -> DataFrame:
    """Add the 0-based position of each row in its table's files.

    The position is the row index inside its Parquet file plus the number of
    rows in all files sorting before it. Only one small row per file is
    aggregated and broadcast, so the work stays distributed; the result does
    not depend on partitioning and survives task retries.
    ``df`` must come straight from a file scan.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("__file"),
                       F.col("_metadata.row_index").alias("__idx"))
    per_file = tagged.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_file.select(
        "__file",
        (F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"),
    ).fillna(0, ["__off"])
    # one row per file: bounded by the file count, safe to broadcast
    out = tagged.join(F.broadcast(offsets), "__file")
    return out.withColumn(name, (F.col("__off") + F.col("__idx")).cast("bigint")).drop(
        "__file", "__idx", "__off")


def finite_or_null(c: Column) -> Column:
    """NaN and +-infinity become NULL (Spark orders NaN above every number)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
