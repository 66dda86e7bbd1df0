"""Venue-level jobs: scans, attribute coding and neighbourhood features.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame. Core venues are the rows inside a city's bounds, repeated rows
kept (one output row each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import add_lv95, add_wgs84
from ..functions.keywords import CUISINE_KEYWORDS, ESTABLISHMENT_KEYWORDS
from ..functions.text import (drop_generic, feature_slug, file_slug, price_level_code,
                              tokens_all, training_slug)
from ..operators import attributes, competition, poi
from ..operators.market import cell_centre
from ..plans import features
from ..session import use_utc
from ..sources import venues as vsrc
from ..sources.tables import VENUE_COLUMNS, read_table, with_file_position
from ..sources.versions import stored_version


def scan_venues(spark: SparkSession, root: str) -> DataFrame:
    """Venues with a declared schema, bad numbers normalised, usable points marked."""
    use_utc(spark)
    return vsrc.scan_venues(spark, root)


def scan_pois(spark: SparkSession, root: str) -> DataFrame:
    """POIs with a declared schema, categories and coordinates normalised."""
    return vsrc.scan_pois(spark, root)


def project_lv95(spark: SparkSession, root: str) -> DataFrame:
    """Venue points in Swiss LV95 metres."""
    v = vsrc.scan_venues(spark, root).select("id", "latitude", "longitude")
    return add_lv95(v, "longitude", "latitude")


def unproject_lv95(spark: SparkSession, root: str) -> DataFrame:
    """Grid cell centres in WGS84 degrees."""
    cells = (read_table(spark, root, "grid_concepts")
             .groupBy("grid_id").agg(cell_centre().alias("centre"))
             .select("grid_id", "centre.x_lv95", "centre.y_lv95"))
    return add_wgs84(cells, "x_lv95", "y_lv95", "latitude", "longitude")


def competitor_layer(spark: SparkSession, root: str) -> DataFrame:
    """Venue rows acting as food and drink competitors, with their file position."""
    use_utc(spark)
    return competition.competitor_layer(with_file_position(read_table(spark, root, "venues"), "pool_row")).select(
        *VENUE_COLUMNS, "pool_row")


def _core_and_pool(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    v = vsrc.positioned_venues(spark, root)
    return competition.core_venues(v), competition.competitor_pool(v)


def competitor_radius_counts(spark: SparkSession, root: str) -> DataFrame:
    """Competitors within 200 m and 500 m of each core venue, and well-rated ones within 200 m."""
    core, pool = _core_and_pool(spark, root)
    stats = competition.competitor_radius_stats(core, pool)
    names = ["comp_count_200m", "comp_count_500m", "comp_highrating_200m"]
    return stats.select("id", "latitude", "longitude", *names,
                        *[F.log1p(F.col(n)).alias(f"log_{n}") for n in names])


def smoothed_local_rating(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed mean rating and review volume of competitors within 200 m."""
    core, pool = _core_and_pool(spark, root)
    stats = competition.competitor_radius_stats(core, pool)
    return stats.select("id", "latitude", "longitude", "comp200_avg_rating", "comp200_rating_gap",
                        "comp200_avg_reviewcount", "log_comp200_sum_reviewcount")


def knn_competitors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest competitors of every core venue."""
    core, pool = _core_and_pool(spark, root)
    return competition.knn_competitors(core, pool)


def knn_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distance, rating, volume and similarity summary of the 20 nearest competitors."""
    core, pool = _core_and_pool(spark, root)
    prof = competition.knn_profile(core, pool, competition.knn_competitors(core, pool))
    return prof.drop("row_pos", "rating")


def poi_radius_counts(spark: SparkSession, root: str) -> DataFrame:
    """POIs of nine categories within fixed radii of each core venue."""
    core, _ = _core_and_pool(spark, root)
    return poi.poi_radius_counts(core, vsrc.projected_pois(spark, root)).drop("row_pos")


def nearest_poi_distance(spark: SparkSession, root: str) -> DataFrame:
    """Capped distance to the nearest train station and hotel."""
    core, _ = _core_and_pool(spark, root)
    return poi.nearest_poi_distance(core, vsrc.projected_pois(spark, root)).drop("row_pos")


def type_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token sets of each venue's place types, with and without generic tokens."""
    v = read_table(spark, root, "venues").select("id", "types")
    return v.withColumn("tokens_all", tokens_all(F.col("types"))).select(
        "id", "types", drop_generic(F.col("tokens_all")).alias("tokens"), "tokens_all")


def keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Cuisine and establishment flags of every venue."""
    v = read_table(spark, root, "venues").select("id", "types")
    return attributes.add_keyword_flags(v).select(
        "id", "types", *[f"cuisine_{k}" for k in CUISINE_KEYWORDS],
        *[f"is_{k}" for k in ESTABLISHMENT_KEYWORDS])


def price_level_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal price level 0-4 of every venue."""
    v = read_table(spark, root, "venues").select("id", "price_level")
    return v.withColumn("price_level_num", price_level_code(F.col("price_level")))


def city_slugs(spark: SparkSession, root: str) -> DataFrame:
    """The three slug forms of every distinct locality."""
    loc = read_table(spark, root, "venues").select("locality").distinct()
    c = F.col("locality")
    return loc.select("locality", feature_slug(c).alias("feature_slug"),
                      training_slug(c).alias("training_slug"), file_slug(c).alias("file_slug"))


def city_dummies(spark: SparkSession, root: str) -> DataFrame:
    """The 25 most frequent core-venue cities and their flag columns."""
    core = competition.core_venues(read_table(spark, root, "venues"))
    return attributes.CityVocabulary.fit(core).table


def build_venue_features(spark: SparkSession, root: str) -> DataFrame:
    """The full feature table of the core venues."""
    core, pool = _core_and_pool(spark, root)
    cities = attributes.CityVocabulary.fit(core)
    return features.venue_features(core, pool, vsrc.projected_pois(spark, root), cities)


def scan_features(spark: SparkSession, root: str) -> DataFrame:
    """The stored feature table of the core venues, built only when venues or POIs have changed.

    ``current`` marks one row for each id, that of the latest fetch (then the first in the
    file); rows without an id are never current. The files are laid out by id.
    """
    def build() -> DataFrame:
        feats = build_venue_features(spark, root)
        # rows without an id are places of their own, so they don't meet in one task
        place = F.coalesce(F.col("id"), F.col("row_pos").cast("string"))
        order = Window.partitionBy(place).orderBy(F.desc_nulls_last("fetched_at"), "row_pos")
        marked = feats.withColumn("current", F.col("id").isNotNull() & (F.row_number().over(order) == 1))
        return marked.repartitionByRange("id", "row_pos").sortWithinPartitions("id", "row_pos")

    return stored_version(spark, root, ["venues", "pois"], "venue-features", build)
