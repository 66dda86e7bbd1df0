"""Micro-location features: points of interest around every core venue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keywords import DISTANCE_CAP_M, NEAREST_POI_FEATURES, POI_RADIUS_FEATURES
from .spatial import knn_join, radius_join

SLACK_M = 0.01


def _venue_query(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("x").isNotNull()).select(
        F.col("row_pos").alias("venue_row"), F.col("x").alias("q_x"), F.col("y").alias("q_y"))


def poi_radius_counts(sites: DataFrame, pois: DataFrame,
                      features: tuple = POI_RADIUS_FEATURES, slack: float = SLACK_M) -> DataFrame:
    """Counts of POIs per feature category within its radius of each site.

    ``pois`` holds projected POIs (``category``, ``x``, ``y``). A single radius
    join at the largest radius, filtered by each POI's own category radius,
    feeds one conditional count per feature. Invalid venue points give NULLs,
    venues without any POI nearby give 0.
    """
    radius_of = F.create_map(*[x for _, cat, r in features
                               for x in (F.lit(cat), F.lit(r + slack))])
    max_r = max(r for _, _, r in features)
    cats = [cat for _, cat, _ in features]
    targets = (pois.where(F.col("category").isin(*cats))
               .select(F.col("category").alias("p_cat"), F.col("x").alias("p_x"),
                       F.col("y").alias("p_y"))
               .withColumn("p_radius", radius_of[F.col("p_cat")]))
    pairs = radius_join(_venue_query(sites), targets, max_r + slack, radius_col="p_radius")
    counts = pairs.groupBy("venue_row").agg(
        *[F.count_if(F.col("p_cat") == F.lit(cat)).alias(name) for name, cat, _ in features])
    core = sites
    valid = F.col("x").isNotNull()
    cols = [F.when(valid, F.coalesce(F.col(name), F.lit(0))).cast("bigint").alias(name)
            for name, _, _ in features]
    out = core.join(counts, core["row_pos"] == counts["venue_row"], "left").select(
        "row_pos", "id", "latitude", "longitude", *cols)
    return out.withColumns({f"log_{name}": F.log1p(F.col(name)) for name, _, _ in features})


def nearest_poi_distance(sites: DataFrame, pois: DataFrame,
                         features: tuple = NEAREST_POI_FEATURES,
                         cap_m: float = DISTANCE_CAP_M) -> DataFrame:
    """Distance to the nearest POI of each category, capped at ``cap_m``.

    An exact 1-nearest search by growing radius that stops at the cap: a venue
    with nothing inside the cap gets the cap, provided the category has any
    POI at all; a category without POIs gives NULL.
    """
    cats = [cat for _, cat in features]
    # one query per site and category (the category list is a fixed, tiny table)
    query = _venue_query(sites).crossJoin(
        F.broadcast(sites.sparkSession.createDataFrame([(c,) for c in cats], "cat string")))
    targets = (pois.where(F.col("category").isin(*cats))
               .select(F.col("category").alias("cat"), F.col("poi_id"), F.col("x").alias("p_x"),
                       F.col("y").alias("p_y")))
    nearest = knn_join(query, targets, 1, query_key=["venue_row", "cat"], on=["cat"],
                       pool_key="poi_id", max_radius=cap_m)
    present = targets.groupBy("cat").agg(F.lit(True).alias("has_any"))
    best = nearest.groupBy("venue_row").agg(
        *[F.min(F.when(F.col("cat") == F.lit(cat), F.col("distance_m"))).alias(name)
          for name, cat in features])
    flags = present.agg(*[F.max(F.when(F.col("cat") == F.lit(cat), F.lit(True))).alias(f"has_{name}")
                          for name, cat in features])
    core = sites
    valid = F.col("x").isNotNull()
    cols = []
    for name, _ in features:
        d = F.least(F.coalesce(F.col(name), F.lit(cap_m)), F.lit(cap_m))
        cols.append(F.when(valid & F.coalesce(F.col(f"has_{name}"), F.lit(False)), d).alias(name))
    out = (core.join(best, core["row_pos"] == best["venue_row"], "left")
           .crossJoin(F.broadcast(flags))
           .select("row_pos", "id", "latitude", "longitude", *cols))
    return out.withColumns({f"log_{name}": F.log1p(F.col(name)) for name, _ in features})
