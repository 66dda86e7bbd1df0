"""Scored grid exports and candidate sites.

The grid exports hold one row per 100 m cell and concept, written in several
part files per city; overlapping files repeat rows, and some files leave the
city column empty, so the city is recovered from the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import add_lv95
from ..session import materialize
from .tables import GRID_CONCEPTS_SCHEMA, finite_or_null, read_table

GRID_COLUMNS = [f.name for f in GRID_CONCEPTS_SCHEMA.fields]


def city_from_export_name(source_file: Column) -> Column:
    """City name in an export file name: the text after ``grid_concepts_`` up to a
    ``_part<N>`` suffix (and ``.parquet``), ``_`` read as a blank, in title case."""
    core = F.regexp_replace(source_file, r"^grid_concepts_", "")
    core = F.regexp_replace(core, r"\.parquet$", "")
    core = F.regexp_replace(core, r"_part\d*.*$", "")
    return F.initcap(F.regexp_replace(core, "_", " "))


def load_grid_exports(spark: SparkSession, root: str) -> DataFrame:
    """Distinct grid rows with every row's city filled in."""
    raw = read_table(spark, root, "grid_concepts").distinct()
    return raw.withColumn("city", F.coalesce(F.col("city"), city_from_export_name(F.col("source_file"))))


def list_cities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct city names made from the export file names alone."""
    files = read_table(spark, root, "grid_concepts").select("source_file").distinct()
    name = F.regexp_replace(F.regexp_replace(F.col("source_file"), r"^grid_concepts_", ""),
                            r"\.parquet$", "")
    name = F.regexp_replace(name, r"_part\d+$", "")
    return files.select(F.initcap(F.regexp_replace(name, "_", " ")).alias("city")).distinct()


def write_grid_table(grid: DataFrame, out_dir: str) -> None:
    """Write the grid rows partitioned by city (partition pruning on city filters)."""
    grid.repartition("city").write.mode("overwrite").partitionBy("city").parquet(out_dir)


def grid_cells(grid: DataFrame) -> DataFrame:
    """One row per cell: city, centre and mean non-null score of its rows."""
    return grid.groupBy("grid_id").agg(
        F.min("city").alias("city"), F.min("x_lv95").alias("x_lv95"),
        F.min("y_lv95").alias("y_lv95"), F.avg("success_prob").alias("mean_prob"))


def validate_sites(sites: DataFrame) -> DataFrame:
    """Flag usable candidate sites and give the reason for the others."""
    lat, lon = finite_or_null(F.col("lat")), finite_or_null(F.col("lon"))
    missing = lat.isNull() | lon.isNull()
    in_range = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    reason = F.when(missing, F.lit("missing")).when(~in_range, F.lit("out_of_range"))
    return sites.select("site_id", "name", "lat", "lon", reason.isNull().alias("valid"),
                        reason.alias("reason"))


def projected_sites(spark: SparkSession, root: str) -> DataFrame:
    """Valid sites with their LV95 point (``x``, ``y``)."""
    sites = validate_sites(read_table(spark, root, "sites")).where(F.col("valid"))
    return materialize(add_lv95(sites, "lon", "lat", "x", "y"))
