"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts: runs of words of any length. A context stays if the words
that follow it diverge enough from what its shorter suffix predicts; each token is scored
in the longest state that fits. A state lists the followers it met LEAST_COUNT times or
more with discounted probabilities and leaves the rest to its suffix, down to the counts
of single words.

The tree grows with the corpus, so no process holds it. It is built and applied one context
length at a time: blocks of tokens send their (context, follower) pairs to the parts that
count them, and get back each pair's probability. A branch ends where nothing is left to
gain, or where two lengths in a row bring no new state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import new_folder
from .words import WordHasher, hashed_words, mix

#: Occurrences from which a follower is listed, whatever the size of the corpus.
LEAST_COUNT = 4
#: Bits by which a context must shorten its followers' description to stay.
LEAST_GAIN = 32.0
DISCOUNT = 0.75
END = np.uint64(1)
#: Tokens of a block, unless a single text is longer, and tokens for each part that counts.
BLOCK, PART = 1 << 18, 1 << 18
#: What is known of a token: its context may grow, its context or the next shorter one is a
#: state, the run that it ends is frequent enough to be a context, or so frequent that its
#: followers are dealt over all parts.
GROWS, STATE, OFTEN, HOT, KNOWN = 1, 2, 4, 8, 16
PAIR = np.dtype([("context", "u8"), ("pair", "u8"), ("before", "f8"), ("count", "i4")])
REPLY = np.dtype([("score", "f8"), ("marks", "u1")])
STATISTICS = ["seen", "distinct", "listed", "many", "own", "before", "mass", "other"]


def token_blocks(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes, offsets) of blocks of texts; each text closes with an end token."""
    for first, words, offsets in hashed_words(column, hasher):
        words, offsets = np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))
        start = 0
        while start < len(offsets) - 1:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
            own = offsets[start: stop + 1]
            yield first + start, words[own[0]: own[-1]], own - own[0]
            start = stop


class Asked(NamedTuple):
    """The distinct pairs of a block in the order of their parts, and the tokens they stand for."""

    tokens: np.ndarray
    pair_of: np.ndarray  # index of each token's pair
    pairs: np.ndarray
    parts: np.ndarray
    cuts: np.ndarray  # where the pairs of each part begin, and their end


def ask(block: dict, length: int, parts: int, hot_only: bool = False) -> Asked:
    """The (context, follower) pairs of a block at one context length."""
    words = np.frombuffer(block["words"], np.uint64)[np.frombuffer(block["codes"], np.int32)]
    marks, score = np.frombuffer(block["marks"], np.uint8), np.frombuffer(block["scores"], np.float64)
    offsets = np.frombuffer(block["offsets"], np.int64)
    if length:
        place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
        last = np.concatenate([[0], marks[:-1]])  # of the run that is the context
        wanted = (place >= length) & (marks & GROWS > 0) & (last & OFTEN > 0)
        if hot_only:
            wanted &= last & HOT > 0
        at = np.flatnonzero(wanted)
        hot = last[at] & HOT > 0
    else:
        at, hot = np.arange(len(words)), np.ones(len(words), bool)
    context = np.full(len(at), length, np.uint64)
    for back in range(1, length + 1):
        context = mix(context * np.uint64(0x9E3779B97F4A7C15) + words[at - back])
    pair = mix(context * np.uint64(0x9E3779B97F4A7C15) + words[at])
    _, first, pair_of = np.unique(pair, return_index=True, return_inverse=True)
    learnt = np.repeat(np.frombuffer(block["learnt"], bool), np.diff(offsets))[at]
    out = np.zeros(len(first), PAIR)
    out["context"], out["pair"], out["before"] = context[first], pair[first], score[at[first]]
    out["count"] = np.bincount(pair_of, learnt, len(first))
    part = (np.where(hot[first], out["pair"], out["context"]) >> np.uint64(20)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    return Asked(at, rank[pair_of], out[order], part[order][cuts[:-1]], cuts)


def send(length: int, parts: int, hot_only: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            own = ask(batch.slice(i, 1).to_pylist()[0], length, parts, hot_only)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.parts), pa.array(np.full(len(own.parts), batch["block"][i].as_py())),
                 pa.array([own.pairs[a:b].tobytes() for a, b in zip(own.cuts, own.cuts[1:])], pa.binary())],
                ["part", "block", "pairs"])


def count(pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """(contexts, statistics of each, context of each distinct pair, counts, pair of each row)."""
    _, first, pair_of = np.unique(pairs["pair"], return_index=True, return_inverse=True)
    n = np.bincount(pair_of, pairs["count"], len(first))
    contexts, context = np.unique(pairs["context"][first], return_inverse=True)
    before = pairs["before"][first]
    bits, listed = before * np.log2(10), n >= LEAST_COUNT
    add = lambda x: np.bincount(context, x, len(contexts))
    found = np.stack([add(n), add(n > 0), add(n * listed), add(listed),
                      add(np.where(listed, n * np.log2(np.maximum(n - DISCOUNT, 0.1)), 0)),
                      add(n * bits * listed), add(10.0 ** before * listed), add(n * bits * ~listed)], 1)
    return contexts, found, context, n, pair_of


def summarise(table: pa.Table) -> pa.Table:
    """A part's share of the statistics of its contexts."""
    contexts, found, *_ = count(np.frombuffer(b"".join(table["pairs"].to_pylist()), PAIR))
    return pa.table([pa.array(contexts.view(np.int64)), *map(pa.array, found.T.copy())], ["context", *STATISTICS])


def answer(length: int, hot: dict[int, list[float]], often: float, table: pa.Table) -> pa.Table:
    """The score and marks of each pair that the blocks sent to one part."""
    sent = table["pairs"].to_pylist()
    pairs = np.frombuffer(b"".join(sent), PAIR)
    contexts, found, context, n, pair_of = count(pairs)
    if hot:
        for i in np.flatnonzero(np.isin(contexts.view(np.int64), np.fromiter(hot, np.int64))):
            found[i] = hot[int(contexts.view(np.int64)[i])]
    seen, distinct, listed, many, own, before, mass, other = found.T
    out = np.zeros(len(pairs), REPLY)
    marks = OFTEN * (n >= LEAST_COUNT) + HOT * (n > often) + KNOWN * (n > 0)
    if length:
        seen = np.maximum(seen, 1)
        left = np.maximum(1 - (listed - DISCOUNT * many) / seen, 1e-9) / np.maximum(1 - mass, 1e-9)
        own = own - listed * np.log2(seen)
        state = (many > 0) & (own - before + (seen - listed) * np.log2(left) >= LEAST_GAIN)
        # what the followers still cost bounds the gain of all longer contexts
        cost = -np.where(state, own + (seen - listed) * np.log2(left), before) - other
        marks = marks + STATE * state[context] + GROWS * ((many > 0) & (cost >= LEAST_GAIN))[context]
        share = np.log10(np.maximum(n - DISCOUNT, 0.1) / seen[context])
        is_state, is_listed = state[context][pair_of], (n >= LEAST_COUNT)[pair_of]
        out["score"] = np.where(is_state, np.where(is_listed, share[pair_of], pairs["before"] + np.log10(left)[context][pair_of]),
                                pairs["before"])
    else:
        marks = marks + STATE + GROWS
        out["score"] = (np.log10(n + 1) - np.log10(seen + distinct + 1)[context])[pair_of]
    out["marks"] = marks[pair_of]
    cuts = np.cumsum([0, *(len(x) // PAIR.itemsize for x in sent)])
    return pa.table({"block": table["block"], "part": table["part"],
                     "replies": pa.array([out[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def receive(length: int, parts: int, blocks: pa.Table, replies: pa.Table) -> pa.Table:
    """The block with the scores and marks that its pairs got."""
    block = blocks.to_pylist()[0]
    own = ask(block, length, parts)
    got = np.frombuffer(b"".join(replies.sort_by("part")["replies"].to_pylist()), REPLY)[own.pair_of]
    old = np.frombuffer(block["marks"], np.uint8)
    score, marks = np.frombuffer(block["scores"], np.float64).copy(), old & ~np.uint8(GROWS)
    score[own.tokens] = got["score"]
    new = got["marks"]
    if length > 1:  # two lengths in a row without a new state end the branch
        new = np.where((new | old[own.tokens]) & STATE > 0, new, new & ~np.uint8(GROWS))
    marks[own.tokens] = new
    block |= {"scores": score.tobytes(), "marks": marks.tobytes(), "growing": int((marks & GROWS > 0).sum()),
              "hot": int((marks & HOT > 0).sum())}
    if not length:
        begin = np.frombuffer(block["offsets"], np.int64)[:-1]
        block |= {"base": np.add.reduceat(score, begin).tobytes(),
                  "known": np.add.reduceat((marks & KNOWN > 0).astype(np.int64), begin).tobytes()}
    return pa.Table.from_pylist([block], blocks.schema)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, learnt, n_tokens, n_known, train_tokens, base_score, score) of each row.

    The rows where ``learn`` is true make the model. ``score`` is the log10 probability of
    the whole text with its end, ``base_score`` that by single words alone; ``n_known``
    counts tokens met in learning. A null or empty text is the end token only. With
    nothing to learn from, every token has probability 1.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.coalesce(learn, F.lit(False)).alias("learnt"))
    kind = source.schema["id"].dataType.simpleString()
    shape = (f"block long, ids array<{kind}>, learnt binary, offsets binary, words binary, codes binary, scores binary, "
             "marks binary, base binary, known binary, tokens long, growing long, hot long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, block = WordHasher(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, tokens, offsets in token_blocks(batch.column("text"), hasher):
                words, codes = np.unique(tokens, return_inverse=True)
                texts, n = len(offsets) - 1, len(tokens)
                ids = batch.column("id").slice(start, texts)
                cells = {"learnt": np.asarray(batch.column("learnt").slice(start, texts)).astype(bool), "offsets": offsets.astype(np.int64),
                         "words": words, "codes": codes.astype(np.int32), "scores": np.zeros(n), "marks": np.zeros(n, np.uint8),
                         "base": np.zeros(0), "known": np.zeros(0)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, texts], pa.int32()), ids),
                     *(pa.array([x.tobytes()], pa.binary()) for x in cells.values()), pa.array([n]), pa.array([n]), pa.array([n])],
                    ["block", "ids", *cells, "tokens", "growing", "hot"])
                block += 1

    def write(blocks: DataFrame) -> tuple[DataFrame, str]:
        path = new_folder(spark, "blocks")
        blocks.write.parquet(path)
        return spark.read.schema(blocks.schema).parquet(path), path

    blocks, path = write(source.mapInArrow(read, shape))
    total = blocks.agg(F.sum("tokens")).first()[0] or 0
    parts = max(64, total // PART)
    length, growing, hot, learnt = 0, total, total, 0
    while growing:
        common = {}
        if hot:  # at most as many contexts as parts
            shares = (blocks.mapInArrow(partial(send, length, parts, True), "part long, block long, pairs binary")
                      .groupBy("part").applyInArrow(summarise, ", ".join(["context long", *(f"{x} double" for x in STATISTICS)])))
            common = {r[0]: list(r[1:]) for r in shares.groupBy("context").agg(*[F.sum(x) for x in STATISTICS]).collect()}
        if not length:
            learnt = int(sum(x[0] for x in common.values()))
        replies = (blocks.mapInArrow(partial(send, length, parts, False), "part long, block long, pairs binary")
                   .groupBy("part").applyInArrow(lambda table: answer(length, common, total / parts, table), "block long, part long, replies binary"))
        old = path
        blocks, path = write(blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
            lambda own, got: receive(length, parts, own, got), shape))
        folder = spark._jvm.org.apache.hadoop.fs.Path(old)  # written above and replaced
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        growing, hot = blocks.agg(F.sum("growing"), F.sum("hot")).first()
        length += 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                cell = lambda name, kind: np.frombuffer(batch[name][i].as_py(), kind)
                offsets = cell("offsets", np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, pa.array(cell("learnt", bool)), pa.array(np.diff(offsets)), pa.array(cell("known", np.int64)),
                     pa.array(np.full(len(offsets) - 1, learnt)), pa.array(cell("base", np.float64)),
                     pa.array(np.add.reduceat(cell("scores", np.float64), offsets[:-1]))],
                    ["id", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.mapInArrow(add_up, f"id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double").withColumnRenamed("id", id_col)
