"""Label, weight and split jobs over the venue table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels, splits
from ..session import use_utc
from ..sources import reviews as rsrc
from ..sources import venues as vsrc
from ..sources.tables import read_table, with_file_position


def popularity_target(spark: SparkSession, root: str) -> DataFrame:
    """Log review count label of core venues with at least three reviews, plus rating terms."""
    v = read_table(spark, root, "venues")
    return labels.popularity_target(v).select("id", "user_rating_count", "label", "rating",
                                              "rating_sq", "rating_centered")


def success_label(spark: SparkSession, root: str) -> DataFrame:
    """Success label of core venues against their city's review-count quantile."""
    v = vsrc.normalise_venues(read_table(spark, root, "venues"))
    return labels.success_label(v).select("id", "city", "rating", "user_rating_count",
                                          "city_review_threshold", "success_class")


def success_label_approx(spark: SparkSession, root: str) -> DataFrame:
    """Success label with approximate city thresholds."""
    v = vsrc.normalise_venues(read_table(spark, root, "venues"))
    return labels.success_label_approx(v).select("id", "city", "rating", "user_rating_count",
                                                 "city_review_threshold", "success_class")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the success label times the COVID weight."""
    use_utc(spark)
    v = vsrc.normalise_venues(read_table(spark, root, "venues"))
    lab = labels.success_label(v)
    w = labels.shock_weights(rsrc.rated_reviews(rsrc.scan_reviews(spark, root)))
    return labels.class_weights(lab, w).select("id", "success_class", "class_weight",
                                               "covid_weight", "weight")


def group_kfold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Cities assigned to five folds, none on both sides of a split."""
    v = vsrc.normalise_venues(read_table(spark, root, "venues"))
    lab = labels.success_label(v).withColumn(
        "group", F.coalesce(F.col("__SelectedCity__"), F.lit("Unknown")))
    return splits.group_fold_table(lab, "group")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Stratified, seeded 80/20 split of the success-labelled rows by file position."""
    raw = with_file_position(read_table(spark, root, "venues"))
    lab = labels.success_label(vsrc.normalise_venues(raw))
    return splits.holdout_split(lab, "row_pos", ["success_class"]).select(
        "row_pos", "success_class", "split")
