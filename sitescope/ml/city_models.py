"""Per-city models: review dynamics (volume and recent success) and next-month forecasts.

Cities differ in size and season, so each gets its own boosted trees. The driver goes
through the cities, and the fits of one city's search run side by side. Cities with too few
rows to split are skipped and listed in the report; any other failure stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import metrics, splits
from ..plans import profiles
from . import training as T
from . import tuning
from .survival_forest import fill_values

DYNAMICS_SPACE = T.boosting_space(600, (5, 10, 20, 40, 60, 100))
MONTHLY_SPACE = T.boosting_space(600, (10, 20, 40))
KEYS = ["city", "place_id", "month"]
#: Training rows that a city needs: one for each fold and both sides.
LEAST_ROWS = 2 * splits.N_FOLDS


def _cities(df: DataFrame) -> list[str]:
    return [r[0] for r in df.select("city").where(F.col("city").isNotNull()).distinct()
            .orderBy("city").collect()]


def _balanced(df: DataFrame, label: str) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    total = F.sum("__c").over(Window.partitionBy())
    # one row per class
    counts = counts.select(label, (total / (F.lit(2.0) * F.col("__c"))).alias("fit_weight"))
    return df.join(F.broadcast(counts), label)


def dynamics_models(dataset: DataFrame, out: str) -> DataFrame:
    """(city, place_id, target, split, actual, prediction) of each city's two models.

    Volume folds are shuffled, success folds stratified; a fifth of each city's rows is held
    out first (stratified for the classifier).
    """
    spark = dataset.sparkSession
    cols = profiles.dynamics_features(dataset.columns)
    targets = {"post_log_reviews_1y": False, "recent_success_class": True}
    T.prepare(dataset, cols).select("city", "place_id", *targets, *cols).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    report = {"features": cols, "cities": {}}
    for city in _cities(rows):
        for label, classify in targets.items():
            strata = ["city", label] if classify else ["city"]
            split = splits.holdout_split(rows.where(F.col("city") == city), "place_id", strata)
            train = split.where(F.col("split") == "train")
            if train.count() < LEAST_ROWS or train.select(label).distinct().count() < 2:
                report["cities"][f"{city}/{label}"] = {"skipped": "too few rows"}
                continue
            train = _balanced(train, label) if classify else train.withColumn("fit_weight", F.lit(1.0))
            train = splits.kfold(train, "place_id", strata).withColumn(
                "roles", tuning.fold_roles(F.col("fold"), splits.N_FOLDS))
            path = f"{out}/models/{city}/{label}"
            best, _ = tuning.tune(train, cols, label, DYNAMICS_SPACE, path, key="place_id", weight="fit_weight", classify=classify)
            tuning.predict(split, cols, path, classify).select(
                "city", "place_id", F.lit(label).alias("target"), "split", F.col(label).cast("double").alias("actual"),
                "prediction").write.parquet(f"{out}/predictions/{city}-{label}")
            report["cities"][f"{city}/{label}"] = {"best_params": best}
    T.write_run_report(spark, out, None, report)
    return spark.read.schema("city string, place_id string, target string, split string, actual double, prediction double"
                             ).option("recursiveFileLookup", True).parquet(f"{out}/predictions")


def monthly_models(panel: DataFrame, folds: DataFrame, out: str) -> tuple[DataFrame, dict]:
    """(forecasts, report): each city's model of next_log_reviews, tuned on expanding windows.

    ``panel`` carries ``split`` (train or holdout), ``folds`` the role of the training rows in
    each window. The model is fitted on the training months only; nulls become the training
    median. The report has each city's parameters, filled values and holdout errors.
    """
    spark = panel.sparkSession
    cols = profiles.monthly_features(panel.columns)
    panel.select(*KEYS, "split", "next_log_reviews", *[F.col(c).cast("double").alias(c) for c in cols]).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    role = F.when(F.col("role") == "train", tuning.LEARN).otherwise(tuning.CHECK)
    by_fold = F.map_from_entries(F.collect_list(F.struct("fold", role)))  # one entry per fold
    roles = folds.groupBy(*KEYS).agg(by_fold.alias("m")).select(*KEYS, F.transform(
        F.sequence(F.lit(1), F.lit(splits.N_FOLDS)), lambda f: F.coalesce(F.element_at("m", f), F.lit(0))).alias("roles"))
    report = {"features": cols, "cities": {}}
    for position, city in enumerate(_cities(rows)):
        own = rows.where(F.col("city") == city)
        train = own.where(F.col("split") == "train")
        if train.count() < LEAST_ROWS or own.where(F.col("split") == "holdout").isEmpty():
            report["cities"][city] = {"skipped": "too few rows"}
            continue
        fill = fill_values(train, cols)
        own, path = own.fillna(fill), f"{out}/models/{city}"
        best, _ = tuning.tune(own.join(roles, KEYS), cols, "next_log_reviews", MONTHLY_SPACE, path, key="place_id",
                              seed=T.SEED + position)
        tuning.predict(own, cols, path).select(*KEYS, "split", "next_log_reviews", "prediction", F.expm1("prediction").alias(
            "predicted_reviews")).write.parquet(f"{out}/predictions/{city}")
        held = spark.read.parquet(f"{out}/predictions/{city}").where(F.col("split") == "holdout")
        report["cities"][city] = {
            "best_params": best, "fill": fill, "seed": T.SEED + position,
            "holdout": metrics.regression_metrics(held, "next_log_reviews", "prediction").first().asDict(),
            "holdout_counts": metrics.count_metrics(held, "next_log_reviews", "prediction").first().asDict()}
    T.write_run_report(spark, out, None, report)
    return spark.read.schema("city string, place_id string, month date, split string, next_log_reviews double, "
                             "prediction double, predicted_reviews double").option(
        "recursiveFileLookup", True).parquet(f"{out}/predictions"), report


def next_month(panel: DataFrame, last: DataFrame, report: dict, out: str) -> DataFrame:
    """Forecasts for the rows ``last`` by each city's model, refitted on all of its ``panel`` rows."""
    spark, cols = panel.sparkSession, report["features"]
    number = {c: F.col(c).cast("double") for c in cols}
    last.select("city", "place_id", F.col("month").alias("last_month"), F.col("reviews_m").alias("reviews"),
                *[c.alias(n) for n, c in number.items()]).write.parquet(f"{out}/last_months")
    rows = spark.read.parquet(f"{out}/last_months")
    for city, info in report["cities"].items():
        if "best_params" in info:
            learnt = panel.where((F.col("city") == city) & F.col("next_log_reviews").isNotNull()).withColumns(number)
            path = f"{out}/refitted/{city}"
            tuning.fit(learnt.fillna(info["fill"]), cols, "next_log_reviews", info["best_params"], path, key="place_id",
                       seed=info["seed"])
            tuning.predict(rows.where(F.col("city") == city).fillna(info["fill"]), cols, path).write.parquet(
                f"{out}/forecasts/{city}")
    found = spark.read.schema("city string, place_id string, last_month date, reviews bigint, prediction double").option(
        "recursiveFileLookup", True).parquet(f"{out}/forecasts")
    return found.select("city", "place_id", "last_month", F.col("reviews").alias("reviews_m"),
                        F.add_months("last_month", 1).alias("forecast_month"), "prediction",
                        F.expm1("prediction").alias("predicted_reviews"))
