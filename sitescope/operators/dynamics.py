"""Review dynamics: a recent-year cutoff per city and the history on either side.

Per city, venues with enough rated reviews form the active set; the cutoff is
their latest review minus 365 days. Reviews before it (outside the COVID
period) describe a venue's history, reviews after it its recent success.

Every statistic is a grouped aggregate keyed by ``(city, place_id)`` and
combines map-side, so a venue holding a large share of all reviews does not
pull its rows into one task. The median review time, which no partial
aggregate gives exactly, is found from per-day counts (at most one row per
venue and day) and then a look into the one or two days that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keywords import COVID_END, COVID_START
from .monthly import month_of

KEYS = ["city", "place_id"]
MIN_ACTIVE_REVIEWS = 10
MIN_SIDE_REVIEWS = 3
RECENT_DAYS = 365
SUCCESS_RATING = 4.3
SUCCESS_QUANTILE = 0.7
PRE_FEATURES = ["pre_total_reviews", "pre_log_reviews", "pre_avg_rating", "pre_rating_std",
                "pre_count_trend_slope", "pre_rating_early", "pre_rating_late", "pre_rating_delta"]


def in_covid(ts) -> F.Column:
    return ts.between(F.to_timestamp(F.lit(COVID_START)), F.to_timestamp(F.lit(COVID_END)))


def split_pre_post(rated: DataFrame, min_active: int = MIN_ACTIVE_REVIEWS,
                   min_side: int = MIN_SIDE_REVIEWS,
                   recent_days: int = RECENT_DAYS) -> tuple[DataFrame, DataFrame]:
    """Tag each rated review of an active venue as ``pre``, ``post`` or neither.

    ``rated`` holds ``city``, ``place_id``, ``review_ts`` (NULL when
    unparseable) and ``rating``. Returns the reviews of active venues with
    ``cutoff``, ``side`` and the venue's counts and cohort flag, and the
    per-venue summary.
    """
    counts = rated.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("total"),
                                      F.max("review_ts").alias("__last"))
    active = counts.where(F.col("total") >= min_active)
    # one row per city: a table bounded by the number of cities
    cutoffs = active.groupBy("city").agg(
        (F.max("__last") - F.expr(f"INTERVAL {int(recent_days)} DAYS")).alias("cutoff"))
    tagged = (rated.join(active.select(*KEYS, "total"), KEYS, "left_semi")
              .join(F.broadcast(cutoffs), "city")
              .withColumn("side", F.when(F.col("review_ts") >= F.col("cutoff"), F.lit("post"))
                          .when((F.col("review_ts") < F.col("cutoff")) & ~in_covid(F.col("review_ts")),
                                F.lit("pre"))))
    sides = tagged.groupBy(*KEYS).agg(
        F.first("cutoff").alias("cutoff"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("side") == "pre").alias("pre_reviews"),
        F.count_if(F.col("side") == "post").alias("post_reviews"))
    sides = sides.withColumn("in_cohort", (F.col("pre_reviews") >= min_side)
                             & (F.col("post_reviews") >= min_side))
    return tagged.join(sides.drop("cutoff"), KEYS), sides


def pre_post_summary(rated: DataFrame, **kw) -> DataFrame:
    """One row per active venue: cutoff, total, pre and post counts, cohort flag."""
    _, sides = split_pre_post(rated, **kw)
    return sides.select("city", "place_id", "cutoff", "total", "pre_reviews", "post_reviews",
                        "in_cohort")


def cohort_reviews(rated: DataFrame, **kw) -> DataFrame:
    """Tagged reviews of cohort venues only."""
    tagged, _ = split_pre_post(rated, **kw)
    return tagged.where(F.col("in_cohort"))


def _median_time(pre: DataFrame) -> DataFrame:
    """Exact median review time per venue (mean of the middle two for an even count)."""
    us = F.unix_micros(F.col("review_ts"))
    days = pre.select(*KEYS, us.alias("__us"), F.to_date("review_ts").alias("__day"))
    per_day = days.groupBy(*KEYS, "__day").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*KEYS).orderBy("__day")
    per_day = per_day.select(
        *KEYS, "__day", "__c",
        (F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
        F.sum("__c").over(Window.partitionBy(*KEYS)).alias("__n"))
    per_day = per_day.fillna(0, ["__before"])
    lo = F.floor((F.col("__n") - 1) / 2)
    hi = F.ceil((F.col("__n") - 1) / 2)
    # each venue's two middle positions; keep the day holding each of them
    targets = per_day.crossJoin(
        F.broadcast(pre.sparkSession.range(2).withColumnRenamed("id", "__which")))
    idx = F.when(F.col("__which") == 0, lo).otherwise(hi)
    targets = (targets.withColumn("__i", idx)
               .where((F.col("__i") >= F.col("__before"))
                      & (F.col("__i") < F.col("__before") + F.col("__c")))
               .select(*KEYS, "__day", "__which", (F.col("__i") - F.col("__before")).alias("__r")))
    wd = Window.partitionBy(*KEYS, "__day").orderBy("__us")
    ranked = (days.join(targets.select(*KEYS, "__day").distinct(), [*KEYS, "__day"], "left_semi")
              .withColumn("__r", F.row_number().over(wd) - 1))
    picked = ranked.join(targets, [*KEYS, "__day", "__r"])
    return picked.groupBy(*KEYS).agg((F.avg("__us")).alias("median_us"))


def pre_window_stats(cohort: DataFrame) -> DataFrame:
    """Volume, level, spread, monthly trend and rating shift of pre-cutoff reviews."""
    pre = cohort.where(F.col("side") == "pre")
    base = pre.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("pre_total_reviews"),
        F.avg("rating").alias("pre_avg_rating"),
        F.stddev_samp("rating").alias("pre_rating_std"))
    months = pre.groupBy(*KEYS, month_of(F.col("review_ts")).alias("__m")).agg(
        F.count(F.lit(1)).alias("__c"))
    months = months.withColumn(
        "__x", (F.row_number().over(Window.partitionBy(*KEYS).orderBy("__m")) - 1).cast("double"))
    trend = months.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("__nm"),
        F.regr_slope(F.col("__c").cast("double"), F.col("__x")).alias("__slope"))
    trend = trend.select(*KEYS, F.when(F.col("__nm") >= 2, F.col("__slope"))
                         .otherwise(F.lit(0.0)).alias("pre_count_trend_slope"))
    med = _median_time(pre)
    us = F.unix_micros(F.col("review_ts")).cast("double")
    shift = pre.join(med, KEYS).groupBy(*KEYS).agg(
        F.avg(F.when(us < F.col("median_us"), F.col("rating"))).alias("pre_rating_early"),
        F.avg(F.when(us >= F.col("median_us"), F.col("rating"))).alias("pre_rating_late"))
    out = base.join(trend, KEYS, "left").join(shift, KEYS, "left")
    return out.select(
        *KEYS, "pre_total_reviews", F.log1p("pre_total_reviews").alias("pre_log_reviews"),
        "pre_avg_rating", "pre_rating_std",
        F.coalesce(F.col("pre_count_trend_slope"), F.lit(0.0)).alias("pre_count_trend_slope"),
        "pre_rating_early", "pre_rating_late",
        (F.col("pre_rating_late") - F.col("pre_rating_early")).alias("pre_rating_delta"))


def recent_success(cohort: DataFrame, rating_threshold: float = SUCCESS_RATING,
                   quantile: float = SUCCESS_QUANTILE) -> DataFrame:
    """Last-year volume and rating per cohort venue, labelled against its city.

    The city threshold is the exact interpolated quantile of the venues'
    counts; ``percentile`` keeps one entry per distinct count, so even a
    city with many venues needs little memory.
    """
    post = cohort.where(F.col("side") == "post").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("post_reviews_1y"), F.avg("rating").alias("post_avg_rating_1y"))
    venues = cohort.select(*KEYS).distinct()
    post = venues.join(post, KEYS, "left").fillna(0, ["post_reviews_1y"])
    thr = post.groupBy("city").agg(
        F.percentile(F.col("post_reviews_1y").cast("double"), F.lit(quantile)).alias("threshold"))
    out = post.join(F.broadcast(thr), "city", "left")
    label = ((F.col("post_avg_rating_1y") >= F.lit(rating_threshold))
             & (F.col("post_reviews_1y") >= F.col("threshold")))
    return out.select(
        *KEYS, F.col("post_reviews_1y").cast("bigint").alias("post_reviews_1y"),
        F.log1p("post_reviews_1y").alias("post_log_reviews_1y"), "post_avg_rating_1y",
        F.coalesce(label, F.lit(False)).cast("int").alias("recent_success_class"), "threshold")
