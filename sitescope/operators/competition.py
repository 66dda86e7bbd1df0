"""Competition features: who competes with a site and how it compares with them.

Sites and pool rows are positioned venue-like rows (``row_pos`` file
position, ``id``, LV95 ``x``/``y``, ``rating``, ``user_rating_count``,
``types``). Core venues (inside a city's bounds) are the usual sites; the
pool is every food and drink venue with a usable point, buffer rows
included. A site never counts its own record: it skips the first pool row
(lowest file position) carrying its id, while other rows at the same spot
still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keywords import (COMPETITOR_AMENITIES, COMPETITOR_TYPE_PATTERN, HIGH_RATING,
                                  KNN_NEIGHBOURS, RATING_PRIOR_WEIGHT)
from ..functions.text import drop_generic, tokens_all
from ..session import merge_joined
from .spatial import knn_join, radius_join

SLACK_M = 0.01


def is_competitor(types: Column, amenity: Column,
                  pattern: str = COMPETITOR_TYPE_PATTERN,
                  amenities: tuple[str, ...] = COMPETITOR_AMENITIES) -> Column:
    """Food and drink venue: a competitor term anywhere in ``types`` or an allowed amenity."""
    by_type = F.coalesce(F.lower(types).rlike(pattern), F.lit(False))
    by_amenity = F.coalesce(F.lower(amenity).isin(*amenities), F.lit(False))
    return by_type | by_amenity


def competitor_layer(venues: DataFrame) -> DataFrame:
    """Venue rows that act as competitors (all rows are candidates)."""
    return venues.where(is_competitor(F.col("types"), F.col("primary_amenity")))


def core_venues(venues: DataFrame) -> DataFrame:
    return venues.where(F.col("inside_any_city_bounds"))


def competitor_pool(venues: DataFrame) -> DataFrame:
    """Competitors with a usable point, keyed by file position."""
    return competitor_layer(venues).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def own_pool_row(pool: DataFrame) -> DataFrame:
    """For every id, the first pool row (lowest file position) carrying it."""
    return merge_joined(pool.where(F.col("id").isNotNull()).groupBy("id")
                        .agg(F.min("row_pos").alias("own_pool_row")))


def query_side(sites: DataFrame, pool: DataFrame) -> DataFrame:
    """Sites with a usable point as radius-join queries, with the pool row to skip."""
    return (sites.where(F.col("x").isNotNull())
            .join(own_pool_row(pool), "id", "left")
            .select(F.col("row_pos").alias("venue_row"), F.col("x").alias("q_x"),
                    F.col("y").alias("q_y"), "own_pool_row"))


def _pool_side(pool: DataFrame) -> DataFrame:
    return pool.select(F.col("row_pos").alias("pool_row"), F.col("x").alias("p_x"),
                       F.col("y").alias("p_y"), F.col("rating").alias("p_rating"),
                       F.col("user_rating_count").alias("p_reviews"))


def competitor_radius_stats(sites: DataFrame, pool: DataFrame, *, near_m: float = 200.0,
                            far_m: float = 500.0, high_rating: float = HIGH_RATING,
                            prior_weight: float = RATING_PRIOR_WEIGHT,
                            slack: float = SLACK_M) -> DataFrame:
    """Counts and local rating statistics of competitors around every site.

    One radius join at ``far_m`` feeds all conditional aggregates, so the
    ``near_m`` statistics need no second join. Returns one row per site row
    (``row_pos``); sites with an invalid point get NULL counts, sites without
    partners get 0. Radii are inclusive with ``slack`` metres of tolerance
    (1 cm; 0 for exact integer coordinates).
    """
    pairs = radius_join(query_side(sites, pool), _pool_side(pool), far_m + slack)
    pairs = pairs.where(F.col("own_pool_row").isNull() | (F.col("pool_row") != F.col("own_pool_row")))
    near = F.col("distance_m") <= F.lit(near_m + slack)
    stats = pairs.groupBy("venue_row").agg(
        F.count_if(near).alias("n_near"),
        F.count(F.lit(1)).alias("n_far"),
        F.count_if(near & (F.col("p_rating") >= F.lit(high_rating))).alias("n_high"),
        F.count(F.when(near, F.col("p_rating"))).alias("rated_near"),
        F.sum(F.when(near, F.col("p_rating"))).alias("rating_sum_near"),
        F.avg(F.when(near, F.col("p_reviews"))).alias("reviews_avg_near"),
        F.sum(F.when(near, F.col("p_reviews"))).alias("reviews_sum_near"),
    )
    # the pool-wide mean rating is a single row: broadcasting it is size-bounded
    prior = pool.agg(F.avg("rating").alias("pool_mean_rating"))
    valid = F.col("x").isNotNull()

    def count_or_zero(c: str) -> Column:
        return F.when(valid, F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    smoothed = ((F.lit(prior_weight) * F.col("pool_mean_rating") + F.col("rating_sum_near"))
                / (F.lit(prior_weight) + F.col("rated_near")))
    out = (sites.join(stats, sites["row_pos"] == stats["venue_row"], "left")
           .crossJoin(F.broadcast(prior))
           .select(
               "row_pos", "id", "latitude", "longitude", "rating",
               count_or_zero("n_near").alias("comp_count_200m"),
               count_or_zero("n_far").alias("comp_count_500m"),
               count_or_zero("n_high").alias("comp_highrating_200m"),
               F.when(valid & (F.col("rated_near") > 0), smoothed).alias("comp200_avg_rating"),
               F.when(valid, F.col("reviews_avg_near")).alias("comp200_avg_reviewcount"),
               F.when(valid, F.log1p(F.col("reviews_sum_near"))).alias("log_comp200_sum_reviewcount"),
           ))
    return out.withColumn("comp200_rating_gap", F.col("comp200_avg_rating") - F.col("rating"))


def knn_competitors(sites: DataFrame, pool: DataFrame, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """The k nearest competitors of every site with a usable point.

    Ties order by distance, then neighbour id (NULLs last), then file position.
    One row per (venue_row, rank).
    """
    query = query_side(sites, pool)
    pool_side = pool.select(F.col("row_pos").alias("pool_row"), F.col("x").alias("p_x"),
                            F.col("y").alias("p_y"), F.col("id").alias("neighbor_id"))
    nn = knn_join(query, pool_side, k, query_key="venue_row", exclude_col="own_pool_row",
                  order_cols=[F.col("neighbor_id").asc_nulls_last(), F.col("pool_row").asc()])
    ids = sites.select(F.col("row_pos").alias("venue_row"), F.col("id").alias("venue_id"))
    return (nn.join(ids, "venue_row")
            .select("venue_row", F.col("rank").cast("int").alias("rank"), "venue_id",
                    F.col("pool_row").alias("neighbor_row"), "neighbor_id", "distance_m"))


def knn_profile(sites: DataFrame, pool: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Distance, rating, review volume and type similarity of each site's neighbours."""
    sites = sites.withColumn("tokens", drop_generic(tokens_all(F.col("types"))))
    attrs = pool.select(F.col("row_pos").alias("neighbor_row"), F.col("rating").alias("n_rating"),
                        F.col("user_rating_count").alias("n_reviews"),
                        drop_generic(tokens_all(F.col("types"))).alias("n_tokens"))
    own = sites.select(F.col("row_pos").alias("venue_row"), F.col("tokens").alias("v_tokens"))
    joined = neighbours.join(attrs, "neighbor_row").join(own, "venue_row")
    similar = (F.size("v_tokens") > 0) & F.arrays_overlap("v_tokens", "n_tokens")
    agg = joined.groupBy("venue_row").agg(
        F.avg("distance_m").alias("nn_mean_distance_m"),
        F.avg("n_rating").alias("nn_avg_rating"),
        F.avg("n_reviews").alias("nn_avg_reviewcount"),
        F.count_if(F.coalesce(similar, F.lit(False))).alias("nn_similarity_count"),
    )
    valid = F.col("x").isNotNull()
    return sites.join(agg, sites["row_pos"] == agg["venue_row"], "left").select(
        "row_pos", "id", "latitude", "longitude", "rating",
        F.when(valid, F.col("nn_mean_distance_m")).alias("nn_mean_distance_m"),
        F.when(valid, F.col("nn_avg_rating")).alias("nn_avg_rating"),
        F.when(valid, F.col("nn_avg_reviewcount")).alias("nn_avg_reviewcount"),
        F.when(valid, F.col("nn_avg_rating") - F.col("rating")).alias("nn_rating_gap"),
        F.when(valid, F.coalesce(F.col("nn_similarity_count"), F.lit(0))).cast("bigint")
        .alias("nn_similarity_count"),
    )
