"""Choices and groups of points by their distance: spaced-out picks and dense districts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_round
from .spatial import radius_join


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each of ``nodes`` reaches over ``links`` (a, b).

    Each round first links the larger neighbours of every node to its least one, then the
    smaller ones. That keeps what is connected and never adds links; it ends with every node
    linked to its root alone, after a number of rounds that grows with the logarithm of a
    chain's length.
    """
    edges = materialize_round(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = materialize_round(larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                                  .where("a != b").distinct())
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or up + down > 1").isEmpty():
            return nodes.join(edges.select(F.col("a").alias("node"), "b"), "node", "left").select(
                "node", F.coalesce("b", "node").alias("root"))


def spaced_choice(cells: DataFrame, key: str, value: str, distance_m: float, slack: float = 1e-6) -> DataFrame:
    """The cells a greedy choice takes, best ``value`` first, and how many each one covers.

    ``cells`` holds ``key``, ``x``, ``y`` and ``value``. Going down by value (ties: smaller
    key), a cell is taken unless a taken one lies within ``distance_m``. Each round takes all
    cells that no open better cell blocks, which gives the same choice without an order of
    all cells. ``covered`` counts the cells whose first taken cell within reach this is.
    """
    place = F.struct((-F.col(value)).alias("less"), F.col(key).alias("key"))
    points = materialize(cells.select(F.col(key).alias("node"), place.alias("place"), "x", "y"))
    near = materialize(radius_join(
        points.select("node", "place", F.col("x").alias("q_x"), F.col("y").alias("q_y")),
        points.select(F.col("node").alias("other"), F.col("place").alias("before"), F.col("x").alias("p_x"), F.col("y").alias("p_y")),
        distance_m + slack).filter(F.col("before") < F.col("place")).select("node", "other", "before"))
    state = points.select("node", F.lit(None).cast("boolean").alias("taken"))
    while True:
        known = near.join(state.select(F.col("node").alias("other"), F.col("taken").alias("done")), "other").groupBy(
            "node").agg(F.coalesce(F.bool_or("done"), F.lit(False)).alias("blocked"),
                        F.count_if(F.col("done").isNull()).alias("waiting"))
        now = (F.when(F.col("taken").isNotNull(), F.col("taken")).when(F.coalesce("blocked", F.lit(False)), F.lit(False))
               .when(F.coalesce("waiting", F.lit(0)) == 0, F.lit(True)))
        state = materialize_round(state.join(known, "node", "left").select("node", now.alias("taken")))
        if state.filter("taken is null").isEmpty():
            break
    taken = state.filter("taken").select("node")
    first = near.join(taken.select(F.col("node").alias("other")), "other").groupBy("node").agg(
        F.min(F.struct("before", "other")).alias("b")).select("node", F.col("b.other").alias("cover"))
    # a taken cell covers itself, as no better one is within reach
    covered = points.join(first, "node", "left").groupBy(F.coalesce("cover", "node").alias(key)).agg(
        F.count(F.lit(1)).alias("covered"))
    return cells.join(covered, key)


def districts(places: DataFrame, reach_m: float = 100.0, dense: int = 10, slack: float = 0.01) -> DataFrame:
    """``places`` (id, x, y, ...) that belong to a district, with its ``district_id``.

    A place is dense if at least ``dense`` places, itself included, lie within ``reach_m``.
    Dense places within reach of each other share a district, also through chains; another
    place joins that of its nearest dense place within reach (ties by id). A district is named
    by its smallest id.
    """
    def side(prefix: str, name: str) -> DataFrame:
        return places.select(F.col("id").alias(name), F.col("x").alias(f"{prefix}_x"), F.col("y").alias(f"{prefix}_y"))

    pairs = materialize(radius_join(side("q", "a"), side("p", "b"), reach_m + slack).select("a", "b", "distance_m"))
    core = materialize(pairs.groupBy("a").count().filter(F.col("count") >= dense).select(F.col("a").alias("node")))
    to_core = pairs.join(core.select(F.col("node").alias("b")), "b")
    roots = components(core, to_core.join(core.select(F.col("node").alias("a")), "a").filter("a < b"))
    # a dense place is its own nearest one
    nearest = to_core.groupBy("a").agg(F.min(F.struct(
        (F.col("a") != F.col("b")).alias("other"), "distance_m", F.col("b").alias("node"))).alias("n")).select(
        F.col("a").alias("id"), F.col("n.node").alias("node"))
    member = nearest.join(roots, "node").select("id", "root")
    names = member.groupBy("root").agg(F.min("id").alias("district_id"))
    return places.join(member.join(names, "root").select("id", "district_id"), "id")
