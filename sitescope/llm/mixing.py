"""Mixing sources to target weights under a tree of budgets.

A token budget flows from the root through the levels of a tree (domain, language,
source). Each node's share follows its weight among its siblings. What a node cannot
fill, even by repeating its documents for every allowed epoch, goes to its siblings;
only when a whole family is exhausted does the rest pass to the parent's siblings.
Each leaf then yields the prefix of its token stream: seeded epochs, one after another,
each a new permutation of the leaf's documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

LEVELS = ("domain", "lang", "source")
#: Relative weights by level and value; a value that is not listed weighs 1.
WEIGHTS = {
    "domain": {"prose": 9.0, "tabular": 1.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0},
}
EPOCHS = 4
#: A leaf's permutation is cut inside one of 2**BUCKET_BITS ranges of the hash.
BUCKET_BITS = 12
BROADCAST_LEAVES = 100_000
WORDS = r"[^ \t-\r]+"


def text_domain(text: Column) -> Column:
    """``tabular`` for texts with cell separators, else ``prose``."""
    return F.when(F.contains(text, F.lit(" | ")), "tabular").otherwise("prose")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
            total: float | None, epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with each leaf's ``budget`` in tokens.

    Capacities add up from the leaves to the root. Going down, a family shares its
    parent's budget in proportion to weights, no member above its capacity: with the
    members sorted by capacity per weight, the full ones are a prefix, and running sums
    give the common rate of the others.
    """
    usable = F.lit(1.0)
    for level in levels:
        usable = usable * (_weight(level, weights) > 0).cast("double")
    tree = leaves.withColumn("room", F.col("tokens") * float(epochs) * usable)
    whole = F.sum("tokens").over(Window.partitionBy(F.lit(1)))
    tree = tree.withColumn("budget", F.lit(float(total)) if total is not None else whole.cast("double"))
    for depth, level in enumerate(levels):
        path = list(levels[: depth + 1])
        nodes = tree.groupBy(*path).agg(F.sum("room").alias("node_room"), F.first("budget").alias("given"))
        family = Window.partitionBy(*path[:-1]) if depth else Window.partitionBy(F.lit(1))
        w = F.greatest(_weight(level, weights), F.lit(1e-9))
        ordered = family.orderBy(F.col("node_room") / F.col("w"), level)
        rate = ((F.col("given") - F.coalesce(F.sum("node_room").over(ordered.rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0.0)))
            / F.sum("w").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        nodes = nodes.withColumn("w", w).withColumn("rate", rate)
        common = F.max(F.when(F.col("node_room") > F.col("rate") * F.col("w"), F.col("rate"))).over(family)
        nodes = nodes.select(*path, F.coalesce(F.least("node_room", common * F.col("w")),
                                               "node_room").alias("budget"))
        tree = tree.drop("budget").join(nodes, path)
    return tree.drop("room")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                levels: Mapping[str, Column] | None = None,
                weights: Mapping[str, Mapping[str, float]] = WEIGHTS, total: float | None = None,
                epochs: int = EPOCHS, seed: int = 7) -> DataFrame:
    """(row, path, epoch, tokens): one row for each time a document is taken.

    ``row`` is a struct of all columns of ``docs``, ``path`` one of the leaf's level
    values. ``total`` defaults to the corpus' own tokens (words). A document is taken
    whole while the tokens before it stay below the leaf's budget. Null level values
    form the leaf ``(none)``; texts without a word weigh nothing and are taken with
    their neighbours in the permutation; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    levels = levels or {"domain": text_domain(text), "lang": F.col("lang"), "source": F.col("source")}
    names = list(levels)
    keyed = docs.select(
        F.struct("*").alias("row"),
        *[F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in levels.items()],
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("key"))
    light = stored(keyed.drop("row"), "tokens")
    leaves = stored(budgets(light.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights,
                            total, epochs)
                    .withColumn("full", F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(0)))
                    .withColumn("rest", F.col("budget") - F.col("full") * F.col("tokens"))
                    .drop("tokens"), "leaves")
    small = leaves.count() <= BROADCAST_LEAVES
    leaf_table = F.broadcast(leaves) if small else leaves

    # the last, partial epoch: find the hash at which its prefix ends
    place = F.xxhash64("key", "full")
    placed = (light.join(leaf_table, names).withColumn("place", place)
              .withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS)))
    before = F.coalesce(F.sum("in_bucket").over(Window.partitionBy(*names).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    edge = (placed.groupBy(*names, "bucket").agg(F.sum("tokens").alias("in_bucket"), F.first("rest").alias("rest"))
            .withColumn("before", before)
            .filter("before < rest and before + in_bucket >= rest").drop("in_bucket", "rest"))
    inside = F.coalesce(F.sum("tokens").over(Window.partitionBy(*names).orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (placed.join(edge, [*names, "bucket"]).withColumn("start", F.col("before") + inside)
            .filter("start < rest").groupBy(*names).agg(F.max("place").alias("last")))
    plan = stored(leaves.join(cuts, names, "left"), "plan")

    times = F.col("full") + F.coalesce((place <= F.col("last")).cast("int"), F.lit(0))
    taken = keyed.join(F.broadcast(plan) if small else plan, names).withColumn("times", times)
    return taken.filter("times > 0").select(
        "row", F.struct(*names).alias("path"), F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch"),
        "tokens")
