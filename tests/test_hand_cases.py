"""Hand-worked cases for labels, metrics, review statistics and address parsing.

All inputs are small made-up rows built by the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sitescope.operators import dynamics, labels, splits


def test_success_threshold_interpolates(spark):
    rows = [(f"v{i}", 4.5, n, "C", True) for i, n in enumerate([1, 2, 3, 10])]
    rows.append(("v9", 4.8, 50, None, True))
    df = spark.createDataFrame(rows, "id string, rating double, user_rating_count long, "
                                     "__SelectedCity__ string, inside_any_city_bounds boolean")
    out = {r.id: r for r in labels.success_label(df).collect()}
    assert out["v0"].city_review_threshold == pytest.approx(3.7)
    assert out["v3"].success_class == 1 and out["v2"].success_class == 0
    assert out["v9"].city_review_threshold is None and out["v9"].success_class == 0


def test_shock_weight_hand_case(spark):
    ts = [dt.datetime(2020, 3, 1), dt.datetime(2021, 12, 31), dt.datetime(2021, 12, 31, 12),
          dt.datetime(2022, 1, 1)]
    df = spark.createDataFrame([("p", t) for t in ts], "place_id string, review_ts timestamp")
    assert labels.shock_weights(df).first().weight == pytest.approx(0.75)


def test_trend_slope_and_rating_shift(spark):
    # made-up pre-cutoff reviews: counts Jan 1, Feb 2, Jun 6
    stamps = ([dt.datetime(2019, 1, 5)] + [dt.datetime(2019, 2, d) for d in (3, 4)]
              + [dt.datetime(2019, 6, d) for d in range(1, 7)])
    rows = [("c", "p", t, float(1 + i % 5), "pre") for i, t in enumerate(stamps)]
    df = spark.createDataFrame(rows, "city string, place_id string, review_ts timestamp, "
                                     "rating double, side string")
    r = dynamics.pre_window_stats(df).first()
    assert r.pre_count_trend_slope == pytest.approx(2.5)
    ratings = [x[3] for x in rows]
    assert r.pre_rating_early == pytest.approx(sum(ratings[:4]) / 4)
    assert r.pre_rating_late == pytest.approx(sum(ratings[4:]) / 5)


def test_holdout_and_folds_are_balanced(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    split = splits.holdout_split(df, "k", ["y"]).groupBy("y", "split").count().collect()
    sizes = {(r.y, r.split): r["count"] for r in split}
    n1 = sum(1 for i in range(1000) if i % 7 == 0)
    assert sizes[(1, "test")] == math.floor(0.2 * n1 + 0.5)
    assert sizes[(0, "test")] == math.floor(0.2 * (1000 - n1) + 0.5)
    folds = splits.kfold(df, "k", ["y"]).groupBy("y", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in folds if r.y == y]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = splits.holdout_split(df.repartition(7), "k", ["y"]).where("split = 'test'")
    first = splits.holdout_split(df, "k", ["y"]).where("split = 'test'")
    assert sorted(r.k for r in again.collect()) == sorted(r.k for r in first.collect())


def test_group_folds_greedy():
    out = splits.group_kfold([("a", 50), ("b", 40), ("c", 30), ("d", 20), ("e", 10), ("f", 5)])
    folds = {g: f for g, _, f in out}
    assert folds == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4, "f": 4}
    assert splits.group_kfold([("a", 1), ("b", 2)]) == []
