"""Survival forest, tuned trees, spaced choices, districts and merged sources on small made-up tables."""

import math
import random

import numpy as np
import pytest
from sitescope.operators import market, spacing


@pytest.fixture(scope="module")
def forest_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        signal, noise = rng.random(), rng.random()
        time = float(math.ceil(10 * (1 - signal) + rng.random() * 2))
        rows.append((i, signal if i % 50 else None, noise, min(time, 8.0), int(time <= 8)))
    return spark.createDataFrame(rows, "row_pos long, signal double, noise double, duration_months double, event_closed int")


def test_spaced_choice_equals_going_down_the_list(spark):
    random.seed(7)
    cells = [(f"c{i}", 100.0 * random.randint(0, 20), 100.0 * random.randint(0, 20), random.choice([0.7, 0.8, 0.9])) for i in range(150)]
    found = spacing.spaced_choice(spark.createDataFrame(cells, "grid_id string, x double, y double, p double"), "grid_id", "p", 500.0)
    taken, covered = [], {}
    for name, x, y, p in sorted(cells, key=lambda c: (-c[3], c[0])):
        near = [t for t in taken if math.hypot(t[1] - x, t[2] - y) <= 500]
        if not near:
            taken.append((name, x, y))
        covered[(near or taken[-1:])[0][0]] = covered.get((near or taken[-1:])[0][0], 0) + 1
    assert {r["grid_id"]: r["covered"] for r in found.collect()} == covered


def test_components_of_long_chains(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    links = [(a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if i % 100 != 99]
    found = spacing.components(spark.range(301).toDF("node"), spark.createDataFrame(links, "a long, b long"))
    expected = {n: min(ids[k:k + 100]) for k in (0, 100, 200) for n in ids[k:k + 100]} | {300: 300}
    assert {r["node"]: r["root"] for r in found.collect()} == expected


def test_districts_chain_and_take_in_borders(spark):
    # two dense knots 90 m apart, one border place, one far away
    knot = [(f"a{i}", 0.0, float(i), 4.0) for i in range(5)] + [(f"b{i}", 90.0, float(i), 4.0) for i in range(5)]
    places = spark.createDataFrame(knot + [("z", 180.0, 0.0, 4.0), ("far", 900.0, 0.0, 4.0)], "id string, x double, y double, rating double")
    found = {r["id"]: r["district_id"] for r in spacing.districts(places, 100.0, 5).collect()}
    assert found == {**{k[0]: "a0" for k in knot}, "z": "a0"}


GRID = "grid_id string, city string, x_lv95 double, y_lv95 double, concept_name string, success_prob double, source_file string"


def test_saturation_and_gaps_by_hand(spark):
    grid = spark.createDataFrame([
        ("z1", "Zurich", 50.0, 50.0, "A", 0.4, "f"), ("z1", "Zurich", 50.0, 50.0, "B", 0.6, "f"),
        ("z2", "Zurich", 150.0, 50.0, "A", None, "f"), ("z3", "Zurich", 250.0, 50.0, "A", 0.5, "f")], GRID)
    # the venue at x = 100 lies on the border of z1 and z2 and goes to z1
    spots = spark.createDataFrame([(1, 10.0, 10.0), (2, 100.0, 50.0), (3, 210.0, 10.0), (4, 900.0, 0.0), (5, None, None)],
                                  "row_pos long, x double, y double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "row_pos long, success_class int")
    cells = market.area_saturation(grid, spots, labels)
    found = {r["grid_id"]: (r["n_restaurants"], r["successes"], r["ratio"]) for r in cells.collect()}
    assert found == {"z1": (2, 1, 1.0), "z2": (0, 0, None), "z3": (1, 0, 0.0)}
    gaps = market.market_gaps(cells, market.best_concept_per_cell(grid), "Zurich", 1.0, 1).collect()
    assert [(r["rank"], r["grid_id"], r["best_concept"]) for r in gaps] == [(1, "z3", "A"), (2, "z1", "B")]
    top = market.top_opportunities(market.best_concept_per_cell(grid), cells, min_prob=0.5).collect()
    assert [(r["grid_id"], r["area_potential"]) for r in top] == [("z1", 0.6), ("z3", 0.5)]
    steps = {r["city"]: r["step"] for r in market.grid_step(grid).collect()}
    assert steps == {"Zurich": 100.0}
