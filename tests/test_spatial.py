"""Grid-cell joins against brute force, and the hand-worked neighbourhood case."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sitescope.operators import competition, poi
from sitescope.operators.spatial import _crowded_pairs, _crowded_queries, knn_join, radius_join


def _site_rows(rows):
    """(id, x, y, rating, reviews) tuples as positioned venue-like rows."""
    return [(i, rid, float(x), float(y), r, n, "restaurant", None, None)
            for i, (rid, x, y, r, n) in enumerate(rows)]


SITE_SCHEMA = ("row_pos long, id string, x double, y double, rating double, user_rating_count long, "
               "types string, latitude double, longitude double")


def test_hand_worked_neighbourhood(spark):
    pool = spark.createDataFrame(_site_rows([
        ("a", 0, 0, 4.0, 10), ("b", 120, 160, 4.5, 100), ("c", 0, 100, None, 50),
        ("d", 300, 400, 3.5, None), ("e", 600, 0, 5.0, 7)]), SITE_SCHEMA)
    site = pool.where(F.col("id") == "a")
    r = competition.competitor_radius_stats(site, pool).first()
    assert (r.comp_count_200m, r.comp_count_500m, r.comp_highrating_200m) == (2, 3, 1)
    assert r.comp200_avg_rating == pytest.approx(4.3)
    assert r.comp200_rating_gap == pytest.approx(0.3)
    assert r.comp200_avg_reviewcount == pytest.approx(75)
    assert r.log_comp200_sum_reviewcount == pytest.approx(math.log(151))
    nn = competition.knn_competitors(site, pool, k=2)
    prof = competition.knn_profile(site, pool, nn).first()
    assert prof.nn_mean_distance_m == pytest.approx(150)
    assert prof.nn_avg_rating == pytest.approx(4.5)


def test_radius_join_equals_brute_force(spark):
    rnd = random.Random(7)
    # made-up points in a 2 km square, some on exact integer distances
    q = [(i, float(rnd.randint(0, 2000)), float(rnd.randint(0, 2000))) for i in range(150)]
    p = [(j, float(rnd.randint(0, 2000)), float(rnd.randint(0, 2000))) for j in range(200)]
    p += [(1000, 0.0, 0.0), (1001, 200.0, 0.0)]
    q += [(999, 0.0, 0.0)]
    qd = spark.createDataFrame(q, "qid long, q_x double, q_y double")
    pd_ = spark.createDataFrame(p, "pid long, p_x double, p_y double")
    for radius, m in ((200.0, 2), (333.0, 1), (500.0, 3)):
        got = {(r.qid, r.pid) for r in radius_join(qd, pd_, radius, cells_per_radius=m).collect()}
        want = {(a, b) for a, ax, ay in q for b, bx, by in p
                if (ax - bx) ** 2 + (ay - by) ** 2 <= radius * radius}
        assert got == want


def test_knn_equals_brute_force(spark):
    rnd = random.Random(11)
    # made-up points: a dense cluster plus far outliers, so several rounds are needed
    q = [(i, rnd.uniform(0, 500), rnd.uniform(0, 500)) for i in range(40)]
    q += [(100, 50000.0, 50000.0)]
    p = [(j, rnd.uniform(0, 800), rnd.uniform(0, 800)) for j in range(120)]
    p += [(500, 90000.0, 10.0)]
    qd = spark.createDataFrame(q, "qid long, q_x double, q_y double")
    pd_ = spark.createDataFrame(p, "pool_row long, p_x double, p_y double")
    got = {}
    for r in knn_join(qd, pd_, 5, query_key="qid", start_radius=50.0).collect():
        got.setdefault(r.qid, []).append((r["rank"], r.pool_row))
    for a, ax, ay in q:
        d = sorted((math.hypot(ax - bx, ay - by), b) for b, bx, by in p)[:5]
        assert [b for _, b in d] == [b for _, b in sorted(got[a])]


def test_knn_in_a_crowded_place_meets_few_rows(spark):
    rnd = random.Random(5)
    # made-up points: a crowded street, one spot with many rows, and a few places around
    p = [(j, rnd.uniform(-40, 60), rnd.uniform(0, 100)) for j in range(3000)]
    p += [(j, 20.0, 20.0) for j in range(3000, 3200)] + [(j, rnd.uniform(-900, 900), rnd.uniform(-900, 900)) for j in range(3200, 3240)]
    q = [(b, x, y, b) for b, x, y in p[::40]]
    qd = spark.createDataFrame(q, "qid long, q_x double, q_y double, own long")
    pd_ = spark.createDataFrame(p, "pool_row long, p_x double, p_y double")
    got = {}
    for r in knn_join(qd, pd_, 5, query_key="qid", exclude_col="own").collect():
        got.setdefault(r.qid, []).append((r["rank"], r.pool_row))
    for a, ax, ay, _ in q:
        d = sorted((math.sqrt((ax - bx) ** 2 + (ay - by) ** 2), b) for b, bx, by in p if b != a)[:5]
        assert [b for _, b in d] == [b for _, b in sorted(got[a])]
    crowded = _crowded_queries(qd, pd_.where("pool_row < 3000"), 5, 250.0, [])
    assert crowded.count() >= 75
    assert _crowded_pairs(crowded, pd_.where("pool_row < 3000"), 250.0, []).count() < 25 * 80


def test_poi_counts_equal_brute_force(spark):
    rnd = random.Random(3)
    cats = ["parking", "bus_stop", "train_station", "hotel", "gym", "other"]
    sites = [(i, f"v{i}", float(rnd.randint(0, 1500)), float(rnd.randint(0, 1500)), None, None,
              None, None, None) for i in range(60)]
    pois = [(j, cats[rnd.randrange(len(cats))], float(rnd.randint(0, 1500)), float(rnd.randint(0, 1500)))
            for j in range(300)]
    sd = spark.createDataFrame(sites, SITE_SCHEMA)
    pd_ = spark.createDataFrame(pois, "poi_id long, category string, x double, y double")
    got = {r.row_pos: r for r in poi.poi_radius_counts(sd, pd_, slack=0.0).collect()}
    for name, cat, radius in poi.POI_RADIUS_FEATURES:
        for i, _, x, y, *_ in sites:
            want = sum(1 for _, c, px, py in pois
                       if c == cat and (x - px) ** 2 + (y - py) ** 2 <= radius * radius)
            assert got[i][name] == want
    near = {r.row_pos: r for r in poi.nearest_poi_distance(sd, pd_).collect()}
    for i, _, x, y, *_ in sites:
        st = min(math.hypot(x - px, y - py) for _, c, px, py in pois if c == "train_station")
        assert near[i].dist_station_m == pytest.approx(min(st, 5000.0))
