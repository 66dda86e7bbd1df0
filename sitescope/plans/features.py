"""The venue feature table: location, competition and attribute features per site.

One output row per site row. Sites are core venues (or any venue-like rows,
such as closures reshaped as venues); the competitor pool and the POIs are
shared. Each feature family is one grid-cell join aggregated by the site's
row key, so the final table is a chain of equi-joins on ``row_pos`` whose
inputs are already hash-partitioned on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keywords import (CUISINE_KEYWORDS, DISTANCE_CAP_M, ESTABLISHMENT_KEYWORDS,
                                  NEAREST_POI_FEATURES, POI_RADIUS_FEATURES)
from ..functions.text import price_level_code
from ..operators import attributes, competition, poi

POI_COUNT_COLUMNS = [name for name, _, _ in POI_RADIUS_FEATURES]
COMP_COUNT_COLUMNS = ["comp_count_200m", "comp_count_500m", "comp_highrating_200m"]
DIST_COLUMNS = [name for name, _ in NEAREST_POI_FEATURES]
COMP_STAT_COLUMNS = ["comp200_avg_rating", "comp200_rating_gap", "comp200_avg_reviewcount",
                     "log_comp200_sum_reviewcount"]
NN_COLUMNS = ["nn_mean_distance_m", "nn_avg_rating", "nn_avg_reviewcount", "nn_rating_gap",
              "nn_similarity_count"]
FLAG_COLUMNS = ([f"cuisine_{k}" for k in CUISINE_KEYWORDS]
                + [f"is_{k}" for k in ESTABLISHMENT_KEYWORDS])


def location_features(sites: DataFrame, pool: DataFrame, pois: DataFrame) -> DataFrame:
    """What only the place of a site decides: points of interest and competitors around it.

    Returns ``row_pos`` with the POI counts, capped distances, competitor counts and local
    competitor statistics, and the log forms of the counts and distances.
    """
    counts = poi.poi_radius_counts(sites, pois).select(
        "row_pos", *POI_COUNT_COLUMNS, *[f"log_{c}" for c in POI_COUNT_COLUMNS])
    dists = poi.nearest_poi_distance(sites, pois).select(
        "row_pos", *DIST_COLUMNS, *[f"log_{c}" for c in DIST_COLUMNS])
    comp = competition.competitor_radius_stats(sites, pool).select(
        "row_pos", *COMP_COUNT_COLUMNS, *[c for c in COMP_STAT_COLUMNS if c != "comp200_rating_gap"],
        *[F.log1p(c).alias(f"log_{c}") for c in COMP_COUNT_COLUMNS])
    return counts.join(dists, "row_pos").join(comp, "row_pos")


def venue_features(sites: DataFrame, pool: DataFrame, pois: DataFrame,
                   cities: attributes.CityVocabulary, *,
                   cap_m: float = DISTANCE_CAP_M) -> DataFrame:
    """All features of every site row.

    ``sites`` and ``pool`` are positioned venue rows (``row_pos``, ``x``,
    ``y``, ...); ``pois`` projected POIs; ``cities`` a fitted city
    vocabulary. Returns the site columns plus POI counts, capped distances,
    competitor counts and local statistics, kNN profile, their log forms,
    price code, keyword flags and city flags.
    """
    counts = poi.poi_radius_counts(sites, pois).select(
        "row_pos", *POI_COUNT_COLUMNS, *[f"log_{c}" for c in POI_COUNT_COLUMNS])
    dists = poi.nearest_poi_distance(sites, pois, cap_m=cap_m).select(
        "row_pos", *DIST_COLUMNS, *[f"log_{c}" for c in DIST_COLUMNS])
    comp = competition.competitor_radius_stats(sites, pool).select(
        "row_pos", *COMP_COUNT_COLUMNS, *COMP_STAT_COLUMNS)
    comp = comp.withColumns({f"log_{c}": F.log1p(F.col(c)) for c in COMP_COUNT_COLUMNS})
    neighbours = competition.knn_competitors(sites, pool)
    nn = competition.knn_profile(sites, pool, neighbours).select("row_pos", *NN_COLUMNS)
    out = (sites.join(counts, "row_pos", "left").join(dists, "row_pos", "left")
           .join(comp, "row_pos", "left").join(nn, "row_pos", "left"))
    out = out.withColumn("price_level_num", price_level_code(F.col("price_level")))
    out = attributes.add_keyword_flags(out)
    return cities.transform(out)


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric and flag feature columns of a feature table, in table order."""
    numeric_prefixes = ("log_", "dist_", "comp", "nn_", *POI_COUNT_COLUMNS)
    flag_prefixes = ("cuisine_", "is_", "city_")
    return [c for c in df.columns
            if c == "price_level_num" or c.startswith(numeric_prefixes) or c.startswith(flag_prefixes)]
