"""Reproducible train/test splits and cross-validation folds.

Random splits rank rows by a seeded hash of their key (see ``ranking``), so
the same seed gives the same split on any partitioning and no window ever
holds a whole class or city in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import SEED, hash_rank

TEST_SHARE = 0.2
N_FOLDS = 5
HOLDOUT_MONTHS = 6


def holdout_split(df: DataFrame, key_col: str, strata: list[str] | None = None, *,
                  test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``split``: the first floor(share x n + 0.5) rows of each stratum by hash are ``test``."""
    ranked = hash_rank(df, strata or [], key_col, seed=seed, rank_col="__r", size_col="__n")
    n_test = F.floor(F.col("__n") * F.lit(float(test_share)) + F.lit(0.5))
    return ranked.withColumn(
        "split", F.when(F.col("__r") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__r", "__n")


def kfold(df: DataFrame, key_col: str, partition_cols: list[str], *, n_folds: int = N_FOLDS,
          seed: int = SEED, fold_col: str = "fold") -> DataFrame:
    """Shuffled folds 0..k-1 within each partition; fold sizes differ by at most one.

    Passing the class column among ``partition_cols`` gives stratified folds.
    """
    ranked = hash_rank(df, partition_cols, key_col, seed=seed, rank_col="__r", size_col=None)
    return ranked.withColumn(fold_col, (F.col("__r") % n_folds).cast("int")).drop("__r")


def group_kfold(group_counts: list[tuple[str, int]], n_folds: int = N_FOLDS) -> list[tuple[str, int, int]]:
    """Greedy group folds: largest group first, into the fold with the fewest rows.

    Ties of size order by group name, ties of fold load go to the lowest fold.
    Works on the per-group row counts only (one entry per group).
    """
    if len(group_counts) < n_folds:
        return []
    loads = [0] * n_folds
    out = []
    for group, rows in sorted(group_counts, key=lambda gr: (-gr[1], gr[0])):
        fold = min(range(n_folds), key=lambda f: (loads[f], f))
        loads[fold] += rows
        out.append((group, rows, fold))
    return out


def group_fold_table(df: DataFrame, group_col: str, n_folds: int = N_FOLDS) -> DataFrame:
    """One row per group with its row count and fold.

    Only the per-group counts (one row per distinct group, e.g. a city) reach
    the driver, where the greedy assignment runs.
    """
    counts = [(r[0], int(r[1])) for r in
              df.groupBy(F.col(group_col).alias("group")).agg(F.count(F.lit(1))).collect()]
    rows = group_kfold(counts, n_folds)
    return df.sparkSession.createDataFrame(rows, "group string, rows bigint, fold int")


def time_holdout(panel: DataFrame, months: int = HOLDOUT_MONTHS, city_col: str = "city") -> DataFrame:
    """Add ``split``: each city's ``months`` latest distinct months are ``holdout``.

    Cities with ``months`` or fewer distinct months are dropped. The month
    ranking runs on the distinct (city, month) table, at most one row per
    city and calendar month.
    """
    distinct = panel.select(city_col, "month").distinct()
    ranked = distinct.withColumn(
        "__r", F.row_number().over(Window.partitionBy(city_col).orderBy(F.desc("month"))))
    ranked = ranked.withColumn("__nm", F.count(F.lit(1)).over(Window.partitionBy(city_col)))
    ranked = ranked.where(F.col("__nm") > months).select(
        city_col, "month",
        F.when(F.col("__r") <= months, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))
    return panel.join(F.broadcast(ranked), [city_col, "month"])


def expanding_folds(train: DataFrame, n_splits: int = N_FOLDS, city_col: str = "city") -> DataFrame:
    """Expanding-window folds over each city's rows sorted by (month, place_id).

    With n rows and b = n // (n_splits + 1), fold k (1..n_splits) validates
    rows [n - (n_splits + 1 - k) b, n - (n_splits - k) b) and trains on all
    rows before that block. Row numbers come from per-month offsets (a small
    table) plus a row number within (city, month), so no task holds a city.
    """
    per_month = train.groupBy(city_col, "month").agg(F.count(F.lit(1)).alias("__mc"))
    wm = Window.partitionBy(city_col).orderBy("month")
    per_month = per_month.select(
        city_col, "month",
        F.coalesce(F.sum("__mc").over(wm.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__off"),
        F.sum("__mc").over(Window.partitionBy(city_col)).alias("__n"))
    wr = Window.partitionBy(city_col, "month").orderBy("place_id")
    rows = (train.join(F.broadcast(per_month), [city_col, "month"])
            .withColumn("__i", F.col("__off") + F.row_number().over(wr) - 1))
    b = F.floor(F.col("__n") / F.lit(n_splits + 1))
    folds = F.array(*[F.lit(k) for k in range(1, n_splits + 1)])
    rows = rows.withColumn("__b", b).where(F.col("__b") > 0).withColumn("fold", F.explode(folds))
    start = F.col("__n") - (F.lit(n_splits + 1) - F.col("fold")) * F.col("__b")
    end = F.col("__n") - (F.lit(n_splits) - F.col("fold")) * F.col("__b")
    role = (F.when(F.col("__i") < start, F.lit("train"))
            .when(F.col("__i") < end, F.lit("validate")))
    return (rows.withColumn("role", role).where(F.col("role").isNotNull())
            .withColumn("fold", F.col("fold").cast("int"))
            .drop("__off", "__n", "__i", "__b"))
