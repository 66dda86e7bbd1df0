"""The trie of all conversation beginnings, with what a cache of shared beginnings saves.

Each distinct beginning is a node, named by a 128-bit digest of its turns. Subtrees go to
shards of bounded size; a subtree that is too large keeps only its top in a shard of the
next level, and the parts below it report their sums upwards. Within a shard a minimal
perfect hash gives every node a slot, checked against the full digest. Counts lie in flat
arrays by slot and are added up through an array of parent slots, deepest nodes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .words import mix

WORD = "[^\\x20\\x09-\\x0D]+"
#: Turns below a node up to which its subtree is one shard.
SHARD_TURNS = 1 << 18
NODE = ["a", "b"]  # the digest; (0, 0) is the root


class SlotTable:
    """A minimal perfect hash: distinct 128-bit keys to slots 0 to n - 1.

    Keys alone at their place in a first table stay there; the others try the next table.
    A key's slot is the number of taken places before its own.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        left = self._key(a, b)
        self.taken: list[np.ndarray] = []
        while len(left):
            if len(self.taken) > 200:
                raise ValueError("two nodes have the same key")
            size = 2 * len(left)
            place = self._place(left, len(self.taken), size)
            alone = np.bincount(place, minlength=size) == 1
            self.taken.append(alone)
            left = left[~alone[place]]
        self.before = np.cumsum([0] + [int(t.sum()) for t in self.taken])
        self.rank = [np.cumsum(t) - 1 for t in self.taken]
        self.a, self.b = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        slot = self._slots(self._key(a, b))
        self.a[slot], self.b[slot] = a, b

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(a.view(np.uint64)) + b.view(np.uint64)

    @staticmethod
    def _place(key: np.ndarray, table: int, size: int) -> np.ndarray:
        salt = np.uint64((table + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(key + salt) % np.uint64(size)).astype(np.int64)

    def _slots(self, key: np.ndarray) -> np.ndarray:
        out, left = np.full(len(key), -1), np.arange(len(key))
        for i, taken in enumerate(self.taken):
            place = self._place(key[left], i, len(taken))
            hit = taken[place]
            out[left[hit]] = self.before[i] + self.rank[i][place[hit]]
            left = left[~hit]
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for keys not in the table."""
        slot = self._slots(self._key(a, b))
        return np.where((slot >= 0) & (self.a[slot] == a) & (self.b[slot] == b), slot, -1)


def add_up(rows: pa.Table) -> pa.Table:
    """``rows`` of whole shards with the sums of their subtrees and the parents' conversations."""
    col = {c: rows[c].to_numpy() for c in rows.column_names if rows[c].null_count == 0}
    slots = SlotTable(col["a"], col["b"])
    own, n = slots(col["a"], col["b"]), len(rows)
    up, depth, conv, words, children, leaves, saved = (np.zeros(n, np.int64) for _ in range(7))
    up[own] = slots(col["up_a"], col["up_b"])
    for flat, name in ((depth, "depth"), (conv, "conv_id"), (children, "n_children"), (leaves, "n_leaves"),
                       (saved, "saved_tokens")):
        flat[own] = col[name]
    words[own] = (col["n_convs"] - 1) * col["words"]
    saved += words
    inside = np.flatnonzero(up >= 0)
    np.add.at(children, up[inside], 1)
    leaves[children == 0] = 1
    inside = inside[np.argsort(-depth[inside], kind="stable")]
    for level in np.split(inside, np.flatnonzero(np.diff(depth[inside])) + 1):
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])
    parent = pa.array(conv[up[own]], pa.int64(), mask=up[own] < 0)
    for name, flat in (("n_children", children), ("n_leaves", leaves), ("saved_tokens", saved)):
        rows = rows.set_column(rows.column_names.index(name), name, pa.array(flat[own]))
    return rows.append_column("parent_conv_id", parent)


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up shards, several at a time; rows come sorted by shard."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        shard = held["shard"].to_numpy()
        if len(shard) > SHARD_TURNS and shard[0] != shard[-1]:
            done = int(np.searchsorted(shard, shard[-1]))
            yield from add_up(held.slice(0, done)).to_batches()
            held = held.slice(done)
    if held is not None and len(held):
        yield from add_up(held).to_batches()


def turn_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, words, below) of each turn; below: turns from this one on."""
    turn = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    again = F.xxhash64(F.lit(1), F.coalesce("text", F.lit("")), F.coalesce("role", F.lit("")))
    whole = Window.partitionBy("conv_id")
    by_turn = whole.orderBy(F.col("turn").asc_nulls_first(), "first", "second")
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", turn.alias("first"), again.alias("second"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"))
    paths = rows.withColumn("depth", F.row_number().over(by_turn).cast("long")).withColumns({
        "below": F.count(F.lit(1)).over(whole) - F.col("depth") + 1,
        "a": F.bit_xor(F.xxhash64("depth", "first")).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)),
        "b": F.bit_xor(F.xxhash64("second", "depth")).over(by_turn.rowsBetween(Window.unboundedPreceding, 0))})
    return paths.withColumns({"up_a": F.lag("a", 1, 0).over(by_turn), "up_b": F.lag("b", 1, 0).over(by_turn)}).select(
        "conv_id", "depth", "a", "b", "up_a", "up_b", "words", "below")


def ends(stops: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): digest of the ascending conversation ids of ``stops`` at each node.

    Ranges of ids become pieces of text first, so one task reads the few pieces of a node
    and not the rows of all conversations that end there.
    """
    def join(batches):
        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            if len(a):
                cuts = np.r_[0, np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1, len(a)]
                pieces = [",".join(map(str, ids[i:j].tolist())).encode() for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[cuts[:-1]]), pa.array(b[cuts[:-1]]), pa.array(ids[cuts[:-1]]),
                     pa.array(pieces, pa.binary())], ["a", "b", "conv_id", "piece"])

    def digest(batches):
        node = state = None
        for batch in batches:
            done = []
            for a, b, piece in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "piece"))):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(piece)
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest())))], schema)

    names = ["a", "b", "ends_sha256"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    order = [*NODE, "conv_id"]
    pieces = (stops.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join, "a bigint, b bigint, conv_id bigint, piece binary"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*order)
            .mapInArrow(digest, "a bigint, b bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may name more,
    which have no turns. Turns are ordered by ``turn``, nulls first; equal ones by digest.
    Null roles and texts count as empty, rows without conv_id are left out, and repeated
    rows are turns of their own. Without conversations there are no rows.

    Returned: conv_id (smallest conversation that begins so), depth (number of turns),
    parent_conv_id, n_convs, n_children, n_leaves (ends of the subtree), saved_tokens (words
    of the subtree's last turns that need no second reading) and ends_sha256 (digest of the
    ids, ascending and joined by commas, of the conversations with no further turn).
    """
    paths = stored(turn_paths(turns), "paths")
    known = paths.select("conv_id") if conversations is None else paths.select("conv_id").union(
        conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    known = stored(known.distinct(), "conversations")
    # the level of a node: how often its subtree exceeds the size of a shard, as a power
    level = F.greatest(F.ceil(F.log("size") / float(np.log(shard_turns)) - 1e-9) - 1, F.lit(0)).cast("int")
    large = stored(paths.groupBy(*NODE).agg(F.sum("below").alias("size")).filter(F.col("size") > shard_turns)
                   .select(*NODE, level.alias("level")), "large")
    placed = paths.join(large, NODE, "left").withColumn("level", F.coalesce("level", F.lit(0)))
    top = F.min(F.struct("depth", *NODE)).over(Window.partitionBy("conv_id", "level"))
    zero = F.lit(0).cast("long")
    nodes = stored(placed.withColumn("shard", F.xxhash64(top)).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", "up_a", "up_b", "words", "level", "shard")]), "nodes")
    done, reports = [], None
    up = [F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    sums = ["n_children", "n_leaves", "saved_tokens"]
    for depth in range((large.agg(F.max("level")).first()[0] or 0) + 1):
        own = nodes.filter(F.col("level") == depth)
        own = (own.join(reports, NODE, "left") if reports is not None else own.withColumns({c: zero for c in sums}))
        own = own.withColumns({c: F.coalesce(c, zero) for c in sums}).select(*nodes.columns, *sums)
        summed = stored(own.repartition("shard").sortWithinPartitions("shard").mapInArrow(
            _whole_shards, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema) + ", parent_conv_id bigint"),
            "subtrees")
        done.append(summed)
        new = (summed.filter("parent_conv_id is null").groupBy(*up)
               .agg(F.count(F.lit(1)).alias("n_children"), *[F.sum(c).alias(c) for c in sums[1:]]))
        reports = new if reports is None else reports.unionByName(new).groupBy(*NODE).agg(
            *[F.sum(c).alias(c) for c in sums])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", *sums]
    below = done[0]
    for part in done[1:]:
        below = below.unionByName(part)
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv_id", "n_convs")
    # tops of shards have their parent in another shard
    parents = nodes.filter("level > 0").select(*NODE, "conv_id").union(root.select(*NODE, "conv_id")).toDF(
        "up_a", "up_b", "above")
    below = below.join(parents, ["up_a", "up_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    first = (root.join(reports.filter("a = 0 and b = 0"), NODE, "left").withColumns({
        "depth": zero, "parent_conv_id": F.lit(None).cast("long"), "n_children": F.coalesce("n_children", zero),
        "n_leaves": F.coalesce("n_leaves", F.lit(1)), "saved_tokens": F.coalesce("saved_tokens", zero)}))
    stops = paths.filter("below = 1").select(*NODE, "conv_id").union(
        known.join(paths.select("conv_id").distinct(), "conv_id", "left_anti").select(zero, zero, "conv_id"))
    return (below.select(*NODE, *columns).union(first.select(*NODE, *columns)).join(ends(stops), NODE, "left")
            .select(*columns, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
