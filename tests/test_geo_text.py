"""Projection checks and the text column functions on hand-made values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sitescope.functions.geo import add_lv95, add_wgs84
from sitescope.functions.text import (drop_generic, feature_slug, file_slug, price_level_code,
                                      tokens_all, training_slug)
from sitescope.operators.attributes import add_keyword_flags


def test_lv95_reference_points(spark):
    pts = spark.createDataFrame([(7.438632495, 46.951082877), (8.5417, 47.3769), (6.1432, 46.2044),
                                 (None, 46.0), (float("nan"), 46.0)], "lon double, lat double")
    rows = add_lv95(pts, "lon", "lat", "x", "y").collect()
    assert abs(rows[0].x - 2600000) < 0.1 and abs(rows[0].y - 1200000) < 0.1
    assert abs(rows[1].x - 2683303.9) < 1 and abs(rows[1].y - 1247925.6) < 1
    assert abs(rows[2].x - 2500016.0) < 1 and abs(rows[2].y - 1117821.1) < 1
    assert rows[3].x is None and rows[4].x is None


def test_lv95_round_trip(spark):
    pts = spark.createDataFrame([(2600000.0, 1200000.0), (2683000.0, 1248000.0), (2500000.0, 1118000.0),
                                 (2632050.0, 1170050.0)], "x double, y double")
    back = add_lv95(add_wgs84(pts, "x", "y", "lat", "lon"), "lon", "lat", "x2", "y2").collect()
    for r in back:
        assert math.hypot(r.x - r.x2, r.y - r.y2) < 0.1


def test_type_tokens_and_flags(spark):
    df = spark.createDataFrame([("Italian_Restaurant|point_of_interest",), ("fast-food",),
                                ("fast_food_restaurant",), (None,), (" Cafe | ",)], "types string")
    out = df.select(tokens_all(F.col("types")).alias("a")).select(
        "a", drop_generic(F.col("a")).alias("t")).collect()
    assert out[0].t == ["interest", "italian", "italian_restaurant", "of"]
    assert out[3].a == [] and out[3].t == []
    assert out[4].a == ["cafe"]
    flags = add_keyword_flags(df).collect()
    assert flags[1].is_fast_food == 0 and flags[2].is_fast_food == 0
    assert flags[0].cuisine_italian == 1 and flags[4].is_cafe == 1


def test_price_and_slugs(spark):
    df = spark.createDataFrame([("PRICE_LEVEL_MODERATE", "Zürich"), ("price_level_very_expensive", None),
                                ("PRICE_LEVEL_UNSPECIFIED", "  "), ("FREE", "ZÜRICH"),
                                (None, "Basel Stadt")], "p string, c string")
    rows = df.select(price_level_code(F.col("p")).alias("n"), feature_slug(F.col("c")).alias("f"),
                     training_slug(F.col("c")).alias("t"), file_slug(F.col("c")).alias("s")).collect()
    assert [r.n for r in rows] == [2, 4, 0, 0, 0]
    assert rows[0].f == "z_rich" and rows[0].t == "zürich"
    assert rows[1].f == "unknown" and rows[1].t is None and rows[1].s is None
    assert rows[2].f == "unknown"
    assert rows[3].t == "zürich"
    assert rows[4].s == "basel_stadt"
