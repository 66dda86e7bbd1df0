"""Near-duplicate groups by one-permutation hashing.

One hash deals a text's shingles into bins, and each bin keeps its smallest one. An empty
bin borrows from a filled bin that a fixed random order picks, so two texts agree in a bin
as often as their sets are similar. Bands of bins are the keys of buckets. A bucket offers
no pairs of all its texts, only stars: edges from a few centres to the other members.
Edges are confirmed on the full sets. Buckets whose members still lie in several groups
get further stars until each member has met all others that it could join: few at first, and
four times as many each round. So the pairs of a group grow with its members, and only
texts that stay apart are all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.session import merge_joined

from .shingle_join import components
from .store import stored
from .words import WordHasher, hashed_words, mix, shingles

WIDTH = 3
#: Two sets link when PARTS * overlap >= SHARE * union.
SHARE, PARTS = 85, 100
#: With 32 bands of 4 bins, a pair at the limit meets in no bucket once in 10**10 cases.
BINS, ROWS = 128, 4
#: Bins in which a pair at the limit agrees, less six standard deviations.
AGREEING = 84
#: New centres of a bucket in the first rounds; buckets with no more than FEW left take them all.
CENTRES, FEW = 4, 16
#: Smaller sets link only with equal ones.
LEAST_SET = next(n for n in range(1, 100) if PARTS * n >= SHARE * (n + 1))


def borrowing_order() -> np.ndarray:
    """Row i: all bins in the order in which bin i looks for a filled one, itself first."""
    order = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), 1)
    own = np.arange(BINS)[:, None]
    return np.concatenate([own, order[order != own].reshape(BINS, BINS - 1)], 1)


def bin_minima(own: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The signature of an ascending set of hashes: one value per bin."""
    bins = (own >> np.uint64(57)).astype(np.int64)
    first = np.r_[0, np.flatnonzero(np.diff(bins)) + 1]
    filled, least = np.zeros(BINS, bool), np.zeros(BINS, np.uint64)
    filled[bins[first]], least[bins[first]] = True, own[first]
    return least[order[np.arange(BINS), filled[order].argmax(1)]]


def _sets(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, int]]:
    """(row, shingle set, fingerprint of the set) of every text with a word."""
    for first, words, offsets in hashed_words(batch.column("text"), hasher):
        for i in np.flatnonzero(np.diff(offsets)):
            own = shingles(words[offsets[i]: offsets[i + 1]], WIDTH)
            node = mix(np.array([mix(own).sum(dtype=np.uint64)]) + np.uint64(len(own)))
            yield first + int(i), own, int(node.view(np.int64)[0])


def signatures(docs: DataFrame) -> DataFrame:
    """(id, digest, n, node, sketch, bands) of each row of ``docs`` (id, digest, text).

    ``sketch`` is a byte of each bin; ``bands`` are the bucket keys. Sets that can only
    link with equal ones have neither.
    """
    def run(batches):
        hasher, order = WordHasher(), borrowing_order()
        band = np.arange(1, BINS // ROWS + 1, dtype=np.uint64)
        for batch in batches:
            n = np.zeros(len(batch), np.int64)
            node, sketch, bands = ([None] * len(batch) for _ in range(3))
            for row, own, key in _sets(batch, hasher):
                n[row], node[row] = len(own), key
                if len(own) >= LEAST_SET:
                    least = mix(bin_minima(own, order))
                    sketch[row] = least.astype(np.uint8).tobytes()
                    keys = band
                    for values in least.reshape(-1, ROWS).T:
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values)
                    bands[row] = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(n), pa.array(node, pa.int64()),
                 pa.array(sketch, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "digest", "n", "node", "sketch", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, digest bigint, n bigint, node bigint, sketch binary, bands array<bigint>")


def buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, node, n, weight) of the buckets with several nodes; of buckets with equal members, one.

    ``weight`` is the number of members in all equal buckets.
    """
    dealt = nodes.select(F.explode("bands").alias("band"), "node", "n")
    shared = (dealt.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("mark"))
              .filter("size > 1").groupBy("size", "mark").agg(F.min("band").alias("band"), F.sum("size").alias("weight")))
    return dealt.join(shared.select("band", "weight"), "band").withColumnRenamed("band", "bucket")


def _compare(pairs: DataFrame, sides: DataFrame, column: str, test) -> DataFrame:
    """The rows (a, b) of ``pairs`` for which ``test`` holds on that column of both nodes."""
    def run(batches):
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("x", "y"))
            yield batch.select(["a", "b"]).append_column(
                "same", pa.array([test(i, j) for i, j in zip(x, y)], pa.bool_()))

    left = sides.select(F.col("node").alias("a"), F.col(column).alias("x"))
    right = sides.select(F.col("node").alias("b"), F.col(column).alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
            .mapInArrow(run, "a bigint, b bigint, same boolean"))


def agree(x: bytes, y: bytes) -> bool:
    """Whether two sketches allow a link."""
    return np.count_nonzero(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) >= AGREEING


def linked(x: bytes, y: bytes) -> bool:
    """Whether two full sets link."""
    both = np.sort(np.frombuffer(x + y, np.uint64))
    overlap = int(np.count_nonzero(both[1:] == both[:-1]))
    return PARTS * overlap >= SHARE * (len(both) - overlap)


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, elements) of the texts that ``wanted`` (id, digest) names."""
    def run(batches):
        hasher, seen = WordHasher(), set()
        for batch in batches:
            node, elements = [], []
            for _, own, key in _sets(batch, hasher):
                if key not in seen:
                    seen.add(key)
                    node.append(key)
                    elements.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(elements, pa.binary())],
                                             ["node", "elements"])

    same = docs["id"].eqNullSafe(wanted["id"]) & (docs["digest"] == wanted["digest"])
    return docs.join(wanted, same, "left_semi").select("text").mapInArrow(run, "node bigint, elements binary")


def star_edges(members: DataFrame, centres: int = CENTRES) -> tuple[DataFrame, DataFrame]:
    """(new pairs to compare, members of buckets that still need stars).

    ``members``: (bucket, node, n, fame, root, tried). Fame is high for texts that meet many
    others, such as the original of edited copies. A bucket's first centre is its most famous
    node. Later ones are the most famous nodes outside that one's group: ``centres`` of them,
    or all where few are left. A bucket is done when no untried node is outside that group.
    """
    state = members.groupBy("bucket").agg(
        F.max_by(F.struct("node", "root"), F.struct("fame", "node")).alias("main"), F.max("tried").alias("later"))
    outside = ~F.col("tried") & (F.col("root") != F.col("main.root"))
    placed = members.join(state, "bucket").withColumn("outside", outside)
    left = placed.groupBy("bucket").agg(F.count_if("outside").alias("left")).filter("left > 0")
    opened = stored(placed.join(left, "bucket"), "stars")
    famous = Window.partitionBy("bucket").orderBy(F.desc("fame"), "node")
    # the limit on the rank is applied before the shuffle, so no task gets a whole bucket
    top = (opened.filter("later and outside and left > %d" % FEW).withColumn("place", F.row_number().over(famous))
           .filter(F.col("place") <= centres).drop("place"))
    hubs = stored(opened.filter("not later and node = main.node").unionByName(
        opened.filter("later and outside and left <= %d" % FEW)).unionByName(top).select(
        "bucket", F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("root").alias("hub_root")), "centres")
    close = PARTS * F.least("n", "hub_n") >= SHARE * F.greatest("n", "hub_n")
    pairs = (opened.join(merge_joined(hubs), "bucket").filter((F.col("root") != F.col("hub_root")) & close)
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    used = hubs.select("bucket", F.col("hub").alias("node"), F.lit(True).alias("used"))
    return pairs, opened.join(merge_joined(used), ["bucket", "node"], "left").select(
        "bucket", "node", "n", "fame", "root", (F.col("tried") | F.coalesce("used", F.lit(False))).alias("tried"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component) of every row of ``docs``.

    Two texts link when the sets of their 3-word shingles have a Jaccard similarity of 0.85
    or more; ``component`` is the smallest id reachable by links, the row's own included.
    A text with fewer words is one shingle; one without words (or null) has none and links
    with nothing. Rows that repeat an id are separate texts, and equal texts always link.
    A null id names a component only if no other id is in it. Texts with equal sets are one
    node, so copies never meet as pairs.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"))
    prints = stored(signatures(docs), "signatures")
    nodes = stored(prints.filter("bands is not null").dropDuplicates(["node"]), "nodes")
    dealt = stored(buckets(nodes), "buckets")
    known = stored(dealt.groupBy("node").agg(F.sum("weight").alias("fame")), "fame")
    members = dealt.drop("weight").join(known, "node").withColumns({"root": F.col("node"), "tried": F.lit(False)})
    sets = stored(full_sets(docs, nodes.join(known, "node", "left_semi").select("id", "digest")), "sets")
    roots = stored(known.select("node", F.col("node").alias("root")), "groups")
    refuted, centres = None, CENTRES
    while True:
        pairs, members = star_edges(members, centres)
        if members.isEmpty():
            break
        if refuted is not None:
            centres *= 4
            pairs = pairs.join(merge_joined(refuted), ["a", "b"], "left_anti")
        likely = _compare(pairs, nodes, "sketch", agree).filter("same").select("a", "b")
        tested = stored(_compare(likely, sets, "elements", linked), "compared")
        new = tested.filter("same")
        refuted = tested.filter("not same").select("a", "b") if refuted is None else refuted.union(
            tested.filter("not same").select("a", "b"))
        if not new.isEmpty():
            ends = roots.select(F.col("node").alias("a"), F.col("root").alias("x"))
            others = roots.select(F.col("node").alias("b"), F.col("root").alias("y"))
            joined = components(new.join(ends, "a").join(others, "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
            moved = joined.select(F.col("node").alias("root"), F.col("root").alias("to"))

            def renamed(rows: DataFrame) -> DataFrame:
                return rows.join(moved, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to")

            roots, members = stored(renamed(roots), "groups"), renamed(members)
    named = prints.select("id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.filter("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return named.join(least, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component"))
