"""Exact Jaccard join of documents on word 5-grams, and the groups that its links form.

Texts with equal shingle sets are one node, so copies never meet as pairs. Two sets
that are similar enough share a shingle among the first quarter of each (in any common
order), so only nodes that meet in such a *run* are compared. A run's nodes are points
of an R-tree: hashing deals their shingles into groups, and the group counts are the
coordinates. The summed coordinate minima bound the overlap of two sets, or of a set
and a whole box. Pairs that it leaves are bound once more by *outlines*, which have about
four groups a shingle and one bit a group; what is left is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .words import WordHasher, hashed_words, mix, shingles

#: Two sets link when PARTS * overlap >= SHARE * union.
SHARE, PARTS = 75, 100
GROUPS = 256
LEAF = 64
#: A node as a point: its shingles in each group, up to 255, and in all.
POINT = np.dtype([("counts", "u1", GROUPS), ("n", "<i8")])
#: Nodes of a run that one task compares at once.
TILE = 20_000
#: Partners that a search first gives each node of a run.
PARTNERS = 16
#: Documents from which common shingles are learnt; they only order the shingles.
ORDER_SAMPLE, ORDER_TABLE = 8_192, 1 << 17
FILTER_BITS = 1 << 26


def needed(n, m):
    """Smallest overlap with which sets of n and m elements link."""
    return -(-SHARE * (n + m) // (PARTS + SHARE))


def points_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of packed points as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), POINT)


def most_shared(x: np.ndarray, y: np.ndarray, over_x: np.ndarray, over_y: np.ndarray) -> np.ndarray:
    """Upper bound of the overlap: summed minima of the counts, plus what full counts leave out."""
    return np.minimum(x, y).sum(-1, dtype=np.int64) + np.minimum(over_x, over_y)


def beyond(points: np.ndarray) -> np.ndarray:
    """Shingles that full counts leave out."""
    return points["n"] - points["counts"].sum(-1, dtype=np.int64)


def outline(own: np.ndarray) -> bytes:
    """A set's size and which of its groups hold a shingle; a power of two of groups, at least four a shingle."""
    groups = 1 << max(6, int(4 * len(own) - 1).bit_length())
    held = np.zeros(groups, bool)
    held[(own & np.uint64(groups - 1)).astype(np.int64)] = True
    return np.int64(len(own)).tobytes() + np.packbits(held, bitorder="little").tobytes()


def outline_margin(a: bytes, b: bytes) -> float:
    """Upper bound of the overlap of two sets by their outlines, as a share above the need; below 0 they don't link."""
    n, m = (int(np.frombuffer(o, np.int64, 1)[0]) for o in (a, b))
    x, y = sorted((np.frombuffer(o, np.uint8, offset=8) for o in (a, b)), key=len)
    while len(y) > len(x):  # half as many groups: each takes in the one half the range away
        y = y[: len(y) // 2] | y[len(y) // 2:]
    if len(x) != len(a) - 8:
        n, m = m, n
    both, own, other = (int(np.bitwise_count(v).sum(dtype=np.int64)) for v in (x & y, x, y))
    # a group that both hold shares one shingle, and more only where both have more than one in it
    return (both + min(n - own, m - other)) / needed(n, m) - 1


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, int]]:
    """(batch, row, shingle set, fingerprint of the set) of every text with a word."""
    hasher = WordHasher()
    for batch in batches:
        for first, words, offsets in hashed_words(batch.column("text"), hasher):
            for i in range(len(offsets) - 1):
                if offsets[i] < offsets[i + 1]:
                    own = shingles(words[offsets[i]: offsets[i + 1]])
                    node = mix(np.array([mix(own).sum(dtype=np.uint64)]) + np.uint64(len(own)))
                    yield batch, first + i, own, int(node.view(np.int64)[0])


def fingerprints(docs: DataFrame, sampled: int) -> DataFrame:
    """(id, n_shingles, node, point, outline, probe) of each row; probe: the set itself for 1 in ``sampled`` nodes."""

    def run(batches):
        for batch in batches:
            n = np.zeros(len(batch), np.int64)
            node, point, drawn, probe = ([None] * len(batch) for _ in range(4))
            for _, row, own, key in _sets(iter([batch])):
                n[row], node[row] = len(own), key
                held = np.bincount((own >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS)
                point[row] = np.array((np.minimum(held, 255), len(own)), POINT).tobytes()
                drawn[row] = outline(own)
                if key % sampled == 0:
                    probe[row] = own.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.array(node, pa.int64()), pa.array(point, pa.binary()),
                 pa.array(drawn, pa.binary()), pa.array(probe, pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "point", "outline", "probe"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles bigint, node bigint, point binary, outline binary, probe array<bigint>")


def common_shingles(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(shingles that many sampled documents hold, ascending; how many hold each)."""
    rows = (prints.filter("probe is not null").dropDuplicates(["node"])
            .select(F.explode("probe").alias("h")).groupBy("h").count().filter("count >= 4")
            .orderBy(F.desc("count"), "h").limit(ORDER_TABLE).collect())
    found = np.array([(r["h"], r["count"]) for r in rows], np.int64).reshape(-1, 2)
    held = found[:, 0].astype(np.int64).view(np.uint64) if len(found) else np.zeros(0, np.uint64)
    order = np.argsort(held)
    return held[order], found[order, 1]


def _prefix(own: np.ndarray, common: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The set's first shingles, rare ones before common ones."""
    length = len(own) - -(-SHARE * len(own) // PARTS) + 1
    if not len(common):
        return own[:length]
    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
    rank = np.where(common[at] == own, share[at], 0)
    return own[np.lexsort((own, rank))[:length]] if rank.any() else own[:length]


def runs(docs: DataFrame, common: np.ndarray, share: np.ndarray) -> DataFrame:
    """(run, node): nodes that share a prefix shingle, each distinct group of nodes once.

    A run holds the nodes of one band of sizes. Bands overlap, so two nodes whose sizes
    allow a link are in one band. Runs are told apart by aggregates alone: no task holds
    the nodes of a whole run. Few shingles occur in two nodes; the others are dropped
    before any row is dealt by band.
    """
    def deal(batches):
        seen, held, rows = set(), [], 0

        def flush():
            count = [len(x[0]) for x in held]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x[0] for x in held]).view(np.int64)),
                 *(pa.array(np.repeat(np.array([x[i] for x in held], np.int64), count)) for i in (1, 2))],
                ["shingle", "node", "n"])

        for _, _, own, key in _sets(batches):
            if key in seen:  # a copy within this task
                continue
            seen.add(key)
            held.append((_prefix(own, common, share), key, len(own)))
            rows += len(held[-1][0])
            if rows > 1 << 18:
                yield flush()
                held, rows = [], 0
        if held:
            yield flush()

    dealt = stored(docs.select("text").mapInArrow(deal, "shingle bigint, node bigint, n bigint"), "prefixes")
    shared = stored(dealt.groupBy("shingle").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
                    .filter("lo < hi").select("shingle"), "shared")
    band = F.floor(F.log(F.col("n")) / float(np.log(1.001 * PARTS / SHARE)))
    # copies met in several tasks become one
    banded = stored(dealt.join(shared, "shingle").distinct()
                    .select("shingle", "node", F.explode(F.array(band, band + 1)).alias("band")), "banded")
    found = (banded.groupBy("shingle", "band").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("mark"))
             .filter("size > 1").groupBy(F.xxhash64("mark", "size").alias("run"))
             .agg(F.min(F.struct("shingle", "band")).alias("first")).select("run", "first.*"))
    return banded.join(found, ["shingle", "band"]).select("run", "node")


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, elements) of ``nodes``; elements: the whole set, ascending."""
    slot = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (nodes.select(F.shiftright(slot, 6).alias("at"),
                          F.expr("shiftleft(1L, cast(node & 63 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, np.int64)  # a filter of fixed size; the join drops the rest
    bits[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        bits, seen, out, size = held.value, set(), [], 0

        def flush():
            node, sets = zip(*out)
            return pa.RecordBatch.from_arrays(
                [pa.array(node, pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "elements"])

        for _, _, own, key in _sets(batches):
            at = key & (FILTER_BITS - 1)
            if key not in seen and int(bits[at >> 6]) >> (at & 63) & 1:
                seen.add(key)
                out.append((key, own))
                size += len(own)
                if size > 1 << 20:
                    yield flush()
                    out, size = [], 0
        if out:
            yield flush()

    found = docs.select("text").mapInArrow(run, "node bigint, elements binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """(a, b, x, y): ``pairs`` with the column's values of both nodes."""
    left = table.select(F.col("node").alias("a"), F.col(column).alias("x"))
    right = table.select(F.col("node").alias("b"), F.col(column).alias("y"))
    # the first rounds give each b one partner, so its value moves once, to that of a
    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y")


def rated(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """(a, b, margin) of the ``pairs``; margin: how far their outlines' bound lies above the need, as a share."""
    def run(batches):
        for batch in batches:
            margin = [outline_margin(i.as_py(), j.as_py()) for i, j in zip(batch.column("x"), batch.column("y"))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(margin, pa.float64())],
                                             ["a", "b", "margin"])

    return with_both(pairs, points, "outline").mapInArrow(run, "a bigint, b bigint, margin double")


def best_pairs(pairs: DataFrame, by: list[str], most: int) -> DataFrame:
    """The ``most`` pairs (a, b) of largest margin for each value of ``by``."""
    order = Window.partitionBy(*by).orderBy(F.desc("margin"), "a", "b")
    return pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).select("a", "b")


def verify(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows (a, b) of the stored table ``pairs`` whose full sets link.

    Only sets of nodes in a pair are built and moved.
    """
    def linked(x: bytes, y: bytes) -> bool:
        both = np.sort(np.frombuffer(x + y, np.uint64), kind="stable")
        return int(np.count_nonzero(both[1:] == both[:-1])) >= needed(len(x) // 8, len(y) // 8)

    def run(batches):
        for batch in batches:
            same = [linked(i.as_py(), j.as_py()) for i, j in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return with_both(pairs, stored(shingle_sets(docs, nodes), "sets"), "elements").mapInArrow(run, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """(node, root) of the connected components of ``links`` (a, b); root: the smallest node."""
    both = stored(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    roots = stored(both.groupBy("node").agg(F.min("other").alias("other"))
                   .select("node", F.least("node", "other").alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        hooked = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("to"))
        jump = roots.select(F.col("node").alias("to"), F.col("root").alias("far"))
        moved = stored(hooked.join(jump, "to", "left").select(
            "node", F.least("to", "far").alias("root"),
            (F.least("to", "far") < F.col("root")).alias("moved")), "roots")
        roots = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return roots


def search_run(node: np.ndarray, root: np.ndarray, points: np.ndarray,
               most: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Pairs of a run in different components whose bound allows a link.

    An R-tree packed by size has leaves of ``LEAF`` points under boxes of coordinate
    maxima. Each point descends only into boxes whose minima with it can reach the
    needed overlap, and gives its ``most`` best partners of higher order. The flag tells
    whether any partner was left for a later search.
    """
    order = np.lexsort((node, points["n"]))
    node, root, size, over, points = (x[order] for x in (node, root, points["n"], beyond(points), points["counts"]))
    leaves = [slice(i, i + LEAF) for i in range(0, len(node), LEAF)]
    box = np.stack([points[s].max(0) for s in leaves])
    least, largest = np.array([size[s][0] for s in leaves]), np.array([size[s][-1] for s in leaves])
    most_over = np.array([over[s].max() for s in leaves])
    a, b, cut = [], [], False
    for i in range(len(node) - 1):
        reach = most_shared(box, points[i], most_over, over[i]) >= needed(size[i], np.maximum(least, size[i]))
        reach &= (np.arange(len(leaves)) >= i // LEAF) & (largest >= size[i])
        near = np.concatenate([np.arange(leaves[k].start, min(leaves[k].stop, len(node)))
                               for k in np.flatnonzero(reach)] or [np.zeros(0, int)])
        near = near[(near > i) & (root[near] != root[i])]
        bound = most_shared(points[near], points[i], over[near], over[i]) / needed(size[near], size[i]) - 1
        near, bound = near[bound >= 0], bound[bound >= 0]
        if len(near) > most:
            best = np.argsort(-bound, kind="stable")[:most]
            cut, near = True, near[best]
        a.append(np.full(len(near), node[i]))
        b.append(node[near])
    return np.concatenate(a), np.concatenate(b), cut


def open_pairs(met: DataFrame, points: DataFrame, roots: DataFrame, most: int) -> DataFrame:
    """(a, b, cut) that the R-trees of runs with several components leave for verification."""
    known = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    left = (known.groupBy("run").agg(F.min("root").alias("lo"), F.max("root").alias("hi"),
                                     F.count(F.lit(1)).alias("size"))
            .filter("lo < hi").select("run", F.ceil(F.col("size") / TILE).cast("int").alias("tiles")))
    # a large run is compared tile by tile, each node going to the tiles that hold its block
    own, other = F.pmod(F.xxhash64("node"), F.col("tiles")), F.col("other")
    tiled = (known.join(left, "run").withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select(F.xxhash64("run", F.least(own, other), F.greatest(own, other)).alias("tile"),
                     "node", "root")
             .join(points, "node"))

    def run(batches):
        rest = None
        for batch in _ended(batches):
            if batch is not None:
                rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                    [rest, pa.Table.from_batches([batch])])
            if rest is None or not len(rest):
                continue
            tile = rest["tile"].to_numpy()
            # the last tile may go on in the next batch
            done = len(tile) if batch is None else int(np.searchsorted(tile, tile[-1]))
            if not done:
                continue
            node, root = (rest[c].to_numpy()[:done] for c in ("node", "root"))
            held = points_of(rest["point"][:done])
            cuts = np.r_[0, np.flatnonzero(np.diff(tile[:done])) + 1, done]
            rest = rest.slice(done).combine_chunks()
            for i, j in zip(cuts, cuts[1:]):
                if j - i > 1:
                    a, b, cut = search_run(node[i:j], root[i:j], held[i:j], most)
                    if len(a):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(np.full(len(a), cut))],
                            ["a", "b", "cut"])

    return (tiled.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "a bigint, b bigint, cut boolean"))


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component) of every row of ``docs``.

    Two texts link when their shingle sets have a Jaccard similarity of 0.75 or more;
    ``component`` is the smallest id reachable by links, the row's own included. A text
    without words (or null) has no shingles and links with nothing, so its component is
    its own id. Rows that repeat an id are separate texts; a null id stays and never names
    a component unless no other id is in it. Nodes are 64-bit fingerprints of shingle sets.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    total = docs.count()
    prints = stored(fingerprints(docs, max(1, total // ORDER_SAMPLE)), "prints")
    common, share = common_shingles(prints)
    met = stored(runs(docs, common, share), "runs")
    points = stored(prints.select("node", "point", "outline").join(met.select("node").distinct(), "node", "left_semi")
                    .dropDuplicates(["node"]), "points")
    # every run first links its nodes to two of its own, which joins most groups of near copies
    ends = met.groupBy("run").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    pairs = (met.join(ends, "run").select("node", F.explode(F.array("lo", "hi")).alias("end"))
             .filter("node != end").select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b"))
             .distinct())
    # one partner is enough for now; the search below finds what stays apart
    tried = stored(best_pairs(rated(pairs, points).filter("margin >= 0"), ["b"], 1), "pairs")
    links = stored(verify(tried, docs), "links")
    roots, most = components(links), PARTNERS
    while True:
        found = stored(open_pairs(met, points.select("node", "point"), roots, most), "pairs")
        # refuted pairs are not compared again
        fresh = stored(rated(found.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), points), "pairs")
        likely, refuted = fresh.filter("margin >= 0"), fresh.filter("margin < 0").select("a", "b")
        # two components need one link, so the likeliest pairs of each two are verified first
        sides = likely
        for end in ("a", "b"):
            sides = sides.join(roots.toDF(end, f"root_{end}"), end, "left").withColumn(
                f"root_{end}", F.coalesce(f"root_{end}", end))
        sides = sides.withColumns({"lo": F.least("root_a", "root_b"), "hi": F.greatest("root_a", "root_b")})
        pairs = stored(best_pairs(sides, ["lo", "hi"], most // PARTNERS), "pairs")
        tried = tried.union(refuted)
        left = likely.count() > pairs.count() or not found.filter("cut").isEmpty()
        if not pairs.isEmpty():
            new = stored(verify(pairs, docs), "links")
            tried = tried.union(pairs)
            if not new.isEmpty():
                links = links.union(new)
                roots = components(links)
        if not left:
            break
        most *= 16
    named = prints.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.filter("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return named.join(least, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest id.

    Of equal rows one stays. Texts without words have no duplicates. Only the keys of
    dropped rows are joined, so the texts move only when those keys are many.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("digest")).alias("key"))
    groups = similar_groups(keyed.select("key", F.col("row")[text_col].alias("text")), "key", "text")
    first = F.col("component") == F.col("key")
    gone = stored(groups.filter(~first).select("key.*").distinct(), "dropped")
    again = stored(groups.filter(first & (F.col("n_shingles") > 0)).groupBy("key").count()
                   .filter("count > 1").select("key.*"), "repeated")

    def same(keys: DataFrame):
        return keyed["key.id"].eqNullSafe(keys["id"]) & (keyed["key.digest"] == keys["digest"])

    kept = keyed.join(gone, same(gone), "left_anti")
    if not again.isEmpty():
        equal = keyed.join(again, same(again), "left_semi").join(gone, same(gone), "left_anti")
        kept = kept.join(again, same(again), "left_anti").unionByName(equal.dropDuplicates(["key"]))
    return kept.select("row.*")
