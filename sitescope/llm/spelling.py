"""Groups the spelling variants of a corpus: words that differ by one letter.

Spark counts the words. Two words one edit apart agree in their first or in their last
half, so words meet in groups that share a half. There a bidirectional FM-index over the
delimited words serves two search schemes: match one half exactly, then extend across the
other and allow one error on the way. One direction of the index reads the words forwards
(first half exact), the other backwards (last half exact). A search state is an interval
of suffix ranks, and all words of one length move through the index together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import stored

#: Letters: A-Z, a-z and U+00C0 to U+00FF, so every letter is one byte of Latin-1.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word's form occurs at least so many times as often as the word.
RATIO = 2
#: Letters under one index; a group of words is never split.
INDEX_LETTERS = 1 << 18
DELIMITER = 10


class RankIndex:
    """Suffix-rank intervals over words, each preceded by a delimiter, read in one direction.

    The text is a cycle, so the delimiter before a word also ends the word before it.
    """

    def __init__(self, words: list[bytes]) -> None:
        text = np.frombuffer(b"".join(b"\n" + w for w in words), np.uint8)
        self.starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
        backwards = np.ascontiguousarray(text[::-1])
        order = self._sorted_rotations(backwards)
        last = backwards[order - 1].astype(np.int64)
        self.size = len(text)
        # rows of the last column, by letter and row: a binary search in them is a backward step
        self.steps = np.sort(last * (self.size + 1) + np.arange(self.size))
        self.order = order
        self.letters = np.setdiff1d(np.unique(text), [DELIMITER]).astype(np.int64)

    @staticmethod
    def _sorted_rotations(text: np.ndarray) -> np.ndarray:
        n, width = len(text), 7
        twice = np.concatenate([text, np.resize(text, width)]).astype(np.int64)
        key = np.zeros(n, np.int64)
        for i in range(width):
            key = key << 8 | twice[i: i + n]
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.zeros(n, np.int64)
            rank[order[1:]] = np.cumsum(np.diff(key[order]) != 0)
            if rank[order[-1]] == n - 1 or width >= 2 * n:
                return order
            key = rank * n + np.roll(rank, -(width % n))
            width *= 2

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches that go on with ``letter``."""
        first = np.asarray(letter, np.int64) * (self.size + 1)
        return np.searchsorted(self.steps, first + low), np.searchsorted(self.steps, first + high)

    def word_before(self, rank: np.ndarray) -> np.ndarray:
        """Number of the word that ends at the delimiter of each suffix rank."""
        at = self.size - 1 - self.order[rank]
        return (np.searchsorted(self.starts, at) - 1) % len(self.starts)


def search(index: RankIndex, patterns: np.ndarray, exact: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(pattern, word) of all words one edit from a pattern, agreeing in ``exact`` first letters.

    The longer word of each pair has ``longest`` letters. An edit counts at the first
    letter that differs, so each pair comes up once.
    """
    count, length = patterns.shape
    patterns = patterns.astype(np.int64)
    low, high = index.extend(DELIMITER, np.zeros(count, np.int64), np.full(count, index.size))
    for i in range(exact):
        low, high = index.extend(patterns[:, i], low, high)
    own = np.arange(count)
    query, lo, hi = (np.zeros(0, np.int64) for _ in range(3))  # states that have used their error

    def other_letters(own, low, high, skip):
        """States after one letter more that is not the pattern's next one."""
        query, letter = np.repeat(own, len(index.letters)), np.tile(index.letters, len(own))
        lo, hi = index.extend(letter, np.repeat(low, len(index.letters)), np.repeat(high, len(index.letters)))
        keep = lo < hi
        if skip is not None:
            keep &= letter != np.repeat(skip, len(index.letters))
        return query[keep], lo[keep], hi[keep]

    def joined(*states):
        return tuple(np.concatenate(x) for x in zip(*states))

    for i in range(exact, length + 1):
        letter = patterns[own, i] if i < length else None
        if length < longest:  # the word has a letter more
            query, lo, hi = joined((query, lo, hi), other_letters(own, low, high, letter))
        if i == length:
            break
        lo, hi = index.extend(patterns[query, i], lo, hi)
        query, lo, hi = (x[lo < hi] for x in (query, lo, hi))
        if length == longest:  # another letter here, or one less
            less = (np.ones(len(own), bool) if i + 1 == length else patterns[own, i + 1] != letter)
            query, lo, hi = joined((query, lo, hi), other_letters(own, low, high, letter),
                                   (own[less], low[less], high[less]))
        low, high = index.extend(letter, low, high)
        own, low, high = (x[low < high] for x in (own, low, high))
    lo, hi = index.extend(DELIMITER, lo, hi)
    found = lo < hi
    return query[found], index.word_before(lo[found])


def near_words(words: list[bytes], exact: int, longest: int, forwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """(word, near word) by position, for distinct words of ``longest`` letters or one less.

    Forwards: pairs that agree in their first ``exact`` letters. Backwards: pairs that agree
    in as many last letters and not in the first ones.
    """
    index = RankIndex(words if forwards else [w[::-1] for w in words])
    lengths = np.array([len(w) for w in words])
    pairs = [np.zeros((0, 2), np.int64)]
    for length in (longest - 1, longest):
        rows = np.flatnonzero(lengths == length)
        if len(rows):
            letters = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), length)
            query, near = search(index, letters if forwards else letters[:, ::-1], exact, longest)
            pairs.append(np.stack([rows[query], near], 1))
    word, near = np.concatenate(pairs).T
    if not forwards:
        _, head = np.unique([w[:exact] for w in words], return_inverse=True)
        word, near = word[head[word] != head[near]], near[head[word] != head[near]]
    return word, near


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n_near, form_n, form) of the words of each run of groups; rows come sorted by group."""
    held: list[pa.Table] = []
    letters = 0

    def flush(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        longest, forwards = (rows[c].to_numpy() for c in ("longest", "forwards"))
        cuts = np.flatnonzero((np.diff(longest) != 0) | (forwards[1:] != forwards[:-1])) + 1
        for i, j in zip(np.r_[0, cuts], np.r_[cuts, len(rows)]):
            names = rows["word"][i:j].to_pylist()
            n = rows["n"][i:j].to_numpy()
            word, near = near_words([w.encode("latin-1") for w in names], int(longest[i]) // 2,
                                    int(longest[i]), bool(forwards[i]))
            if not len(word):
                continue
            by_name = np.empty(len(names), np.int64)  # Latin-1 sorts like code points
            by_name[np.argsort(np.array(names, object))] = np.arange(len(names))
            order = np.lexsort((by_name[near], -n[near], word))
            word, near = word[order], near[order]
            first = np.r_[0, np.flatnonzero(np.diff(word)) + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[k] for k in word[first]]), pa.array(np.diff(np.r_[first, len(word)])),
                 pa.array(n[near[first]]), pa.array([names[k] for k in near[first]])],
                ["word", "n_near", "form_n", "form"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held.append(table)
        letters += sum(map(len, batch.column("word").to_pylist()))
        if letters > INDEX_LETTERS:
            rows = pa.concat_tables(held)
            group = rows["bunch"].to_numpy()
            done = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
            if done:
                yield from flush(rows.slice(0, done))
                held, letters = [rows.slice(done)], 0
    if held:
        rows = pa.concat_tables(held)
        if len(rows):
            yield from flush(rows)


def lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def count_words(runs: DataFrame) -> DataFrame:
    """(word, n) of the column ``word``: those long and frequent enough to have variants."""
    return (runs.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= LEAST_COUNT))


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one row per maximal run of letters, lower-cased, as ``word`` instead of the text."""
    return docs.select(*[c for c in docs.columns if c != text_col],
                       F.explode(F.regexp_extract_all(lower(F.col(text_col)), F.lit(LETTERS), 0)).alias("word"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of a table of distinct words and their counts ``n``.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. The most
    frequent of them (ties: the smallest) is the word's form if it occurs at least twice as
    often; ``root`` is where following forms ends, the word itself without one. Words hold
    letters of Latin-1 only, and at least five of them; null words are left out.
    """
    words = words.filter("word is not null").select("word", F.col("n").cast("long").alias("n"))
    length = F.length("word")
    # for the pairs whose longer word has ``longest`` letters: one half of ``longest`` letters is equal
    sides = (words.withColumn("longest", F.explode(F.array(length, length + 1)))
             .withColumn("forwards", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("half", F.expr("if(forwards, left(word, longest div 2), right(word, longest div 2))"))
             .withColumn("bunch", F.xxhash64("longest", "forwards", "half")).drop("half"))
    near = (sides.repartition("bunch").sortWithinPartitions("longest", "forwards", "bunch")
            .mapInArrow(_best, "word string, n_near bigint, form_n bigint, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    enough = -F.col("best.less") >= RATIO * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "spelling")
    return found.join(follow(found.filter("form is not null").select("word", F.col("form").alias("root"))),
                      "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                             "n", "n_near", "form_n")


def follow(steps: DataFrame) -> DataFrame:
    """(word, root): the ends of all chains of ``steps``; each round doubles the steps taken."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return steps
