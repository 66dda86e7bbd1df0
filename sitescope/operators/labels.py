"""Model labels and weights: popularity, success, COVID exposure and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keywords import COVID_END, COVID_START
from ..sources.tables import finite_or_null
from .competition import core_venues

SUCCESS_RATING = 4.3
SUCCESS_QUANTILE = 0.7
MIN_POPULARITY_REVIEWS = 3
COVID_WEIGHT_ALPHA = 0.5
COVID_WEIGHT_FLOOR = 0.2


def popularity_target(venues: DataFrame, min_reviews: int = MIN_POPULARITY_REVIEWS) -> DataFrame:
    """Core venues with at least ``min_reviews`` reviews; ``label`` = ln(1 + count).

    The rating (NULL or NaN read as 0) also gives ``rating_sq`` and ``rating_centered``.
    """
    rows = core_venues(venues).where(F.col("user_rating_count") >= min_reviews)
    rating = F.coalesce(finite_or_null(F.col("rating")), F.lit(0.0))
    return rows.withColumns({
        "label": F.log1p(F.col("user_rating_count")),
        "rating": rating,
    }).withColumns({
        "rating_sq": F.col("rating") * F.col("rating"),
        "rating_centered": F.col("rating") - F.lit(4.0),
    })


def _labelled_rows(venues: DataFrame) -> DataFrame:
    rated = core_venues(venues).withColumn("rating", finite_or_null(F.col("rating")))
    return (rated.where(F.col("rating").isNotNull() & F.col("user_rating_count").isNotNull())
            .withColumn("city", F.col("__SelectedCity__")))


def _apply_threshold(rows: DataFrame, thresholds: DataFrame,
                     rating_threshold: float) -> DataFrame:
    out = rows.join(F.broadcast(thresholds), "city", "left")
    win = ((F.col("rating") >= F.lit(rating_threshold))
           & (F.col("user_rating_count") >= F.col("city_review_threshold")))
    return out.withColumn("success_class", F.coalesce(win, F.lit(False)).cast("int"))


def success_label(venues: DataFrame, rating_threshold: float = SUCCESS_RATING,
                  quantile: float = SUCCESS_QUANTILE) -> DataFrame:
    """Core venues with rating and count, labelled 1 when well rated and well reviewed.

    The city threshold is the exact linearly interpolated quantile of review
    counts among the city's rows. ``percentile`` buffers one entry per
    distinct count, so a city with millions of venues still fits a task; the
    threshold table has one row per city and is broadcast.
    """
    rows = _labelled_rows(venues)
    thresholds = (rows.where(F.col("city").isNotNull()).groupBy("city")
                  .agg(F.percentile(F.col("user_rating_count").cast("double"), F.lit(quantile))
                       .alias("city_review_threshold")))
    return _apply_threshold(rows, thresholds, rating_threshold)


def success_label_approx(venues: DataFrame, rating_threshold: float = SUCCESS_RATING,
                         quantile: float = SUCCESS_QUANTILE, accuracy: int = 10000) -> DataFrame:
    """As :func:`success_label` with ``percentile_approx`` thresholds (rank error 1/accuracy)."""
    rows = _labelled_rows(venues)
    thresholds = (rows.where(F.col("city").isNotNull()).groupBy("city")
                  .agg(F.percentile_approx(F.col("user_rating_count").cast("double"),
                                           F.lit(quantile), F.lit(accuracy))
                       .alias("city_review_threshold")))
    return _apply_threshold(rows, thresholds, rating_threshold)


def shock_weights(rated: DataFrame, alpha: float = COVID_WEIGHT_ALPHA,
                  floor: float = COVID_WEIGHT_FLOOR) -> DataFrame:
    """Per venue: share of its reviews in the COVID period and the down-weight it gives.

    ``rated`` holds ``place_id`` and ``review_ts`` (NULL when unparseable; such
    reviews count in the total). weight = max(floor, 1 - alpha x share).
    """
    ts = F.col("review_ts")
    in_period = ts.between(F.to_timestamp(F.lit(COVID_START)), F.to_timestamp(F.lit(COVID_END)))
    agg = rated.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.coalesce(in_period, F.lit(False))).alias("__covid"))
    share = F.col("__covid") / F.col("reviews")
    return agg.select("place_id", "reviews", share.alias("covid_share"),
                      F.greatest(F.lit(float(floor)), F.lit(1.0) - F.lit(float(alpha)) * share)
                      .alias("weight"))


def class_weights(labelled: DataFrame, weights: DataFrame, label_col: str = "success_class",
                  id_col: str = "id") -> DataFrame:
    """Balanced class weight n / (2 x class count) times the venue's COVID weight (1 if none)."""
    counts = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("__cn"))
    # one row per class: a two-row table
    n_total = F.sum("__cn").over(Window.partitionBy())
    counts = counts.select(label_col, (n_total / (F.lit(2.0) * F.col("__cn"))).alias("class_weight"))
    w = weights.select(F.col("place_id").alias("__pid"), F.col("weight").alias("__w"))
    out = (labelled.join(F.broadcast(counts), label_col)
           .join(w, F.col(id_col) == F.col("__pid"), "left"))
    return out.withColumn("covid_weight", F.coalesce(F.col("__w"), F.lit(1.0))).withColumn(
        "weight", F.col("class_weight") * F.col("covid_weight")).drop("__pid", "__w")
