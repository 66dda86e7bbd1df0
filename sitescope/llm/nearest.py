"""Exact top-k search by inner product with a KD-tree per shard of vectors.

Each shard holds a tree built by median splits, kept as its leaves with tight bounding
boxes. A box bounds the score of everything in it. Blocks of queries meet one shard
first; the k-th score found there travels with them to all other shards, where only
boxes that can still beat it are opened, the most promising first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

SHARD = 16_384
BLOCK = 4_096
LEAF = 128


def kd_order(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row order, leaf offsets) of median splits along each node's widest side."""
    order, cuts, open_nodes = np.arange(len(vectors)), [0], [(0, len(vectors))]
    while open_nodes:
        first, last = open_nodes.pop()
        if last - first <= LEAF:
            cuts.append(last)
            continue
        own = order[first:last]
        side = int(np.ptp(vectors[own], axis=0).argmax()) if vectors.shape[1] else 0
        middle = (last - first) // 2
        if vectors.shape[1]:
            order[first:last] = own[np.argpartition(vectors[own, side], middle)]
        open_nodes += [(first, first + middle), (first + middle, last)]
    return order, np.unique(cuts)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: by floating point where every sum stays below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2.0 ** 53:
        return np.rint(a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best(score: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of each line's k best scores, ties to the smaller id, then row."""
    return np.lexsort((np.broadcast_to(rows, score.shape), np.broadcast_to(ids, score.shape), -score), axis=1)[:, :k]


#: Below any score.
NONE = -(1 << 62)


def search_shard(queries: np.ndarray, own: np.ndarray, bound: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores, ids, rows) of each query's k best vectors that reach its ``bound``; NONE fills up.

    ``own`` is the query's row, which it must not find.
    """
    order, cuts = kd_order(vectors)
    vectors, ids, rows = vectors[order], ids[order], rows[order]
    low, high = (f.reduceat(vectors, cuts[:-1], axis=0).astype(np.float64) for f in (np.minimum, np.maximum))
    q = queries.astype(np.float64)
    reach = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    reach += 1e-9 * np.abs(reach) + 0.5  # rounding never closes a box
    turn = np.argsort(-reach, axis=1)
    score = np.full((len(q), k), NONE)
    found = np.full((len(q), k), NONE)
    place = np.full((len(q), k), -1)
    kth, done, step = bound.copy(), 0, 1
    while done < len(cuts) - 1:
        now = turn[:, done: done + step]  # the next most promising boxes, ever more at a time
        line, column = np.nonzero(np.take_along_axis(reach, now, 1) >= kth[:, None])
        if not len(line):
            break
        leaf = now[line, column]
        by_leaf = np.argsort(leaf, kind="stable")
        edges = np.flatnonzero(np.diff(leaf[by_leaf], prepend=-1, append=-1))
        for i, j in zip(edges, edges[1:]):
            who, box = line[by_leaf[i:j]], slice(cuts[leaf[by_leaf[i]]], cuts[leaf[by_leaf[i]] + 1])
            new = product(queries[who], vectors[box])
            new[(rows[box] == own[who, None]) | (new < kth[who, None])] = NONE
            some = (new > NONE).any(1)
            who, new = who[some], new[some]
            if not len(who):
                continue
            all_scores = np.hstack([score[who], new])
            all_ids = np.hstack([found[who], np.broadcast_to(ids[box], new.shape)])
            all_rows = np.hstack([place[who], np.broadcast_to(rows[box], new.shape)])
            top = best(all_scores, all_ids, all_rows, k)
            score[who], found[who], place[who] = (np.take_along_axis(x, top, 1) for x in (all_scores, all_ids, all_rows))
            kth[who] = np.maximum(kth[who], score[who, k - 1])
        done += step
        step *= 2
    return score, found, place


def pack(vectors: DataFrame) -> DataFrame:
    """(size, n, asked, ids, rows, cells): up to SHARD vectors of equal length in one row.

    ``vectors`` has id, row, asked and vector; null, empty and non-finite ones are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def flush(size: int) -> pa.RecordBatch:
            ids, rows, asked, cells = (np.concatenate(x) for x in zip(*held.pop(size)))
            return pa.RecordBatch.from_pylist([{"size": size, "n": len(ids), "ids": ids.tobytes(), "rows": rows.tobytes(),
                                                "asked": asked.tobytes(), "cells": cells.tobytes()}], schema)

        for batch in batches:
            column = batch.column("vector")
            size = np.asarray(pc.list_value_length(column).fill_null(0))
            flat = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
            start = np.concatenate([[0], np.cumsum(size)])[:-1]
            for width in np.unique(size[size > 0]):
                at = np.flatnonzero(size == width)
                cells = np.floor(256 * flat[start[at, None] + np.arange(width)])
                fine = np.isfinite(cells).all(1)
                at, cells = at[fine], cells[fine].astype(np.int64)
                held.setdefault(int(width), []).append((
                    np.asarray(batch.column("id").fill_null(np.iinfo(np.int64).max))[at].astype(np.int64),
                    np.asarray(batch.column("row"))[at], np.asarray(batch.column("asked").fill_null(False)).astype(bool)[at], cells))
                if sum(len(x[0]) for x in held[width]) >= SHARD:
                    yield flush(width)
        for width in list(held):
            yield flush(width)

    schema = pa.schema([("size", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()), ("rows", pa.binary()),
                        ("asked", pa.binary()), ("cells", pa.binary())])
    return vectors.mapInArrow(run, "size long, n long, ids binary, rows binary, asked binary, cells binary")


def top_k(vectors: DataFrame, asked: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the k highest inner products of each ``asked`` row.

    Components are scaled to floor(256 * x). Every other row with a vector of the same
    length is a candidate; ties go to the smaller id. Null vectors and those with null or
    non-finite components take no part. Rows that repeat an id are separate.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
                          asked.alias("asked"), F.col(vector_col).alias("vector"))
    shards = stored(pack(rows).withColumn("shard", F.monotonically_increasing_id()), "shards")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                mask = np.frombuffer(r["asked"], bool)
                cut = lambda name: np.frombuffer(r[name], np.int64).reshape(len(mask), -1)[mask]
                if mask.any():
                    yield pa.RecordBatch.from_pylist([{"size": r["size"], "n": int(mask.sum()), "ids": cut("ids").tobytes(),
                                                       "rows": cut("rows").tobytes(), "cells": cut("cells").tobytes()}])

    kind = "size long, n long, ids binary, rows binary, cells binary"
    picked = stored(shards.select("size", "n", "ids", "rows", "asked", "cells").mapInArrow(pick, kind), "queries")
    joined = lambda name: F.expr(f"aggregate(parts, cast('' as binary), (a, x) -> concat(a, x.{name}))").alias(f"q_{name}")
    # a hash deals the queries into blocks of about BLOCK, so no task sees them all
    n_blocks = picked.groupBy("size").agg(F.ceil(F.sum("n") / BLOCK).alias("n_blocks"))
    blocks = stored(
        picked.join(F.broadcast(n_blocks), "size").withColumn("block", F.pmod(F.xxhash64("rows"), "n_blocks"))
        .groupBy("size", "block").agg(F.collect_list(F.struct("ids", "rows", "cells")).alias("parts"))
        .select("size", "block", *[joined(x) for x in ("ids", "rows", "cells")]), "blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                value = lambda name: np.frombuffer(r[name], np.int64)
                bound = value("bound") if r.get("bound") else np.full(len(value("q_ids")), NONE + 1)
                score, ids, place = search_shard(value("q_cells").reshape(-1, r["size"]), value("q_rows"), bound,
                                                 value("cells").reshape(-1, r["size"]), value("ids"), value("rows"), k)
                line, column = np.nonzero(score > NONE)
                kth = np.maximum(score[:, k - 1], NONE + 1)
                yield pa.RecordBatch.from_pylist([{
                    "size": r["size"], "block": r["block"], "shard": r["shard"], "bound": kth.tobytes(),
                    "found": np.stack([value("q_ids")[line], value("q_rows")[line], ids[line, column], place[line, column],
                                       score[line, column]], 1).tobytes()}], schema)

    schema = pa.schema([("size", pa.int64()), ("block", pa.int64()), ("shard", pa.int64()), ("bound", pa.binary()),
                        ("found", pa.binary())])
    result = "size long, block long, shard long, bound binary, found binary"
    # each block starts in one of the larger shards, not all in the same
    home = (blocks.select("size", "block").join(shards.select("size", "shard", "n"), "size").groupBy("size", "block")
            .agg(F.max_by("shard", F.struct(F.floor(F.log2("n")), F.xxhash64("shard", "block"))).alias("shard")))
    first = stored(blocks.join(home, ["size", "block"]).join(shards, ["size", "shard"])
                   .repartition("size", "block").mapInArrow(search, result), "first")
    # every block meets every other shard, one tile per task row
    tiles = (blocks.join(first.select("size", "block", "bound", F.col("shard").alias("home")), ["size", "block"])
             .join(shards.select("size", "shard"), "size").filter("shard != home"))
    rest = (tiles.join(shards, ["size", "shard"]).repartition("size", "block", "shard").mapInArrow(search, result))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "row", "id", "place", "score"]
        for batch in batches:
            for x in batch.column("found"):
                found = np.frombuffer(x.as_py(), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, i].copy()) for i in range(5)], names)

    pairs = first.union(rest).select("found").mapInArrow(
        spread, "query_id long, row long, id long, place long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id", "place")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.when(F.col("id") < 2 ** 63 - 1, F.col("id")).alias(id_col), "score"))
