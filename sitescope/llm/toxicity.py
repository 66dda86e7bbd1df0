"""Toxicity scores from a support vector machine on a gapped-subsequence string kernel.

Two strings are as similar as the three-letter subsequences they share, each gap costing
a factor. Insults with inserted characters therefore stay close to the plain ones. The
machine is fitted in the span of a few landmark words (Nyström), on the sentences of a
bounded sample of labelled documents. As the kernel's features are finite, the fitted
machine is one weight per subsequence, and scoring a text is a few array passes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks

GAPS = [(a, b) for a in range(3) for b in range(3)]
DECAY = 0.8
#: Bytes of a window; a sentence is as toxic as its worst window.
WINDOW = 12
#: Labelled documents of each class that a fit reads at most.
SAMPLE = 3_000
LANDMARKS = 64
ROUNDS = 4
#: A telling stem is in this share of toxic texts, and that much more often than in clean ones.
LEAST_SHARE, LEAST_RATIO = 0.01, 15
#: Weight of clean windows against toxic ones in the final verdict.
CAUTION = 20.0
#: Response from which a window is judged.
GATE = -0.3
#: In a landmark: any one character, which belongs to no subsequence.
ANY = b"\0"
WORD = re.compile(rb"[^\x20\t-\r]+")
SENTENCE = re.compile(rb"[^.!?\n]+")


def letter_codes() -> np.ndarray:
    """A code below 64 for each byte: 0 white space, 1-26 letters, then digits and the rest."""
    code = 37 + np.arange(256) % 27
    code[[9, 10, 11, 12, 13, 32]] = 0
    code[48:58] = np.arange(27, 37)
    code[65:91] = code[97:123] = np.arange(1, 27)
    return code.astype(np.int32)


CODES = letter_codes()


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """(index of the subsequence that starts at each position, weight) for each pair of gaps."""
    padded = np.concatenate([codes, np.zeros(6, np.int32)])
    n = len(codes)
    first = codes << 12
    for a, b in GAPS:
        yield (first | padded[1 + a: 1 + a + n] << 6 | padded[2 + a + b: 2 + a + b + n],
               DECAY ** (a + b))


def responses(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's response to the window that starts at each byte."""
    at = np.zeros(len(data), np.float32)
    for index, weight in subsequences(CODES[data]):
        at += weights[index] * np.float32(weight)
    total = np.concatenate([[0.0], np.cumsum(at, dtype=np.float64)])
    return total[np.minimum(np.arange(len(data)) + WINDOW, len(data))] - total[:-1]


def separated(stem: bytes, fill: bytes = ANY) -> bytes:
    """The stem after a blank, with a character between all letters."""
    return b" " + fill.join(stem[i: i + 1] for i in range(len(stem)))


def _features(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(indices, weights) of the subsequences of windows, one row per string.

    Index 0, three blanks, stands for no subsequence.
    """
    codes = np.full((len(strings), WINDOW + 6), -(1 << 18), np.int64)
    for i, s in enumerate(strings):
        own = np.frombuffer(s[: WINDOW + 6], np.uint8)
        codes[i, : len(own)] = np.where(own == ANY[0], codes[i, : len(own)], CODES[own])
    first = np.arange(WINDOW)
    index = [(codes[:, first] << 12) + (codes[:, first + 1 + a] << 6) + codes[:, first + 2 + a + b] for a, b in GAPS]
    weight = np.repeat([DECAY ** (a + b) for a, b in GAPS], WINDOW).astype(np.float32)
    return np.maximum(np.concatenate(index, 1), 0), weight


def _margin_fit(x: np.ndarray, y: np.ndarray, clean_weight: float = 1.0, penalty: float = 1e-2) -> np.ndarray:
    """Weights (last: bias) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    balance = np.where(y > 0, len(y) / max(1, 2 * (y > 0).sum()), clean_weight * len(y) / max(1, 2 * (y < 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        near = y * (x @ w) < 1
        own = x[near] * balance[near, None]
        new = np.linalg.solve(own.T @ x[near] + penalty * np.eye(len(w)), own.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def telling_stems(toxic: Sequence[bytes], clean: Sequence[bytes], most: int = LANDMARKS) -> list[bytes]:
    """Words and word beginnings that tell toxic texts from clean ones, the most telling first.

    A stem counts once per text, and only between neighbours not seen yet, so copies of a
    text add nothing.
    """
    held = []
    for texts in (toxic, clean):
        count, seen = Counter(), set()
        for t in texts:
            words = [w.strip(b".,;:!?\"'()") for w in WORD.findall(t.lower())]
            new = set(zip([b"", *words], words, [*words[1:], b""])) - seen
            count.update({w[:n] for _, w, _ in new for n in range(4, min(len(w), 10) + 1)})
            seen |= new
        held.append(count)
    sizes = [len(toxic) + 1, len(clean) + 1]
    ratio = lambda w: (held[0][w] / sizes[0]) / ((held[1][w] + 0.5) / sizes[1])
    gain = {w: n * np.log(ratio(w)) for w, n in held[0].items()
            if n >= max(5, LEAST_SHARE * sizes[0]) and ratio(w) > LEAST_RATIO}
    out: list[bytes] = []
    for w in sorted(gain, key=lambda w: (-gain[w], -len(w), w)):
        if not any(w.startswith(x) or x.startswith(w) for x in out):
            out.append(w)
    return out[:most]


class Span:
    """The span of landmark windows in the kernel's feature space (Nyström).

    ``apart`` are further landmarks for likeness alone. They share a subsequence with a
    window only where its gaps are the same too.
    """

    def __init__(self, marks: Sequence[bytes], apart: Sequence[bytes] = ()) -> None:
        index, weight = _features(marks)
        spaced = _features(apart)[0]
        self.known = np.unique(np.concatenate([index, spaced]))
        self.row = np.full(1 << 18, len(self.known), np.int32)  # the last row stays zero
        self.row[self.known] = np.arange(len(self.known))
        table = np.zeros((len(self.known) + 1, len(marks)))
        for m, own in enumerate(index):
            np.add.at(table[:, m], self.row[own], weight)
        table[self.row[0]] = 0
        self.whole = (table / np.maximum((table ** 2).sum(0), 1e-9)).astype(np.float32)
        self.gap = np.repeat(np.arange(len(GAPS)), WINDOW) * len(table)
        exact = np.zeros((len(GAPS) * len(table), len(apart)))
        for m, own in enumerate(spaced):
            np.add.at(exact[:, m], (self.row[own] + self.gap)[own > 0], weight[own > 0])
        self.exact = (exact / np.maximum((exact ** 2).sum(0), 1e-9)).astype(np.float32)
        table /= np.sqrt((table ** 2).sum(0)) + 1e-9
        values, vectors = np.linalg.eigh(table.T @ table)
        self.base = (table @ (vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3]))).astype(np.float32)

    def _against(self, strings: Sequence[bytes], table: np.ndarray, gap: np.ndarray | int = 0) -> np.ndarray:
        index, weight = _features(strings)
        return np.concatenate([np.einsum("nkm,k->nm", table[self.row[part] + gap], weight, optimize=True)
                               for part in np.array_split(index, len(index) // 500 + 1)])

    def project(self, strings: Sequence[bytes]) -> np.ndarray:
        """Coordinates of each string's window."""
        return self._against(strings, self.base)

    def likeness(self, strings: Sequence[bytes]) -> np.ndarray:
        """Fourth power of the share of each landmark that a window holds; partial likeness hardly counts."""
        held = np.hstack([self._against(strings, self.whole), self._against(strings, self.exact, self.gap)])
        return np.minimum(held, 1.2) ** 4

    def weights(self, w: np.ndarray) -> np.ndarray:
        """A linear machine on the coordinates as one weight per subsequence."""
        out = np.zeros(1 << 18, np.float32)
        out[self.known] = self.base[:-1] @ w
        return out


class Machine(NamedTuple):
    """A linear machine that finds suspicious windows, and one on likeness that judges them."""

    weights: np.ndarray
    bias: float
    span: Span | None = None
    judge: np.ndarray | None = None

    def margins(self, data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Margin of the worst window of each text; texts begin at ``start``, blanks between them."""
        found = responses(data, self.weights) + self.bias
        worst = np.minimum(np.maximum.reduceat(found, start), -0.01)
        at = np.flatnonzero(found > GATE)
        if len(at) and self.span is not None:
            for part in np.array_split(at, len(at) // 100_000 + 1):
                windows = [data[i: i + WINDOW + 6].tobytes() for i in part]
                judged = self.span.likeness(windows) @ self.judge[:-1] + self.judge[-1]
                np.maximum.at(worst, np.searchsorted(start, part, "right") - 1, judged)
        return worst


def fit(toxic: Sequence[bytes], clean: Sequence[bytes]) -> Machine:
    """The machine learnt from the sentences of labelled texts.

    A label belongs to a whole text. Its witnesses are the sentence windows at stems that
    mark toxic texts, also with characters put between the letters, against sentence
    starts of clean texts. Each round adds the windows of clean texts that look worst,
    both as examples and as landmarks.
    """
    stems = telling_stems(toxic, clean)
    if not stems or not clean:
        return Machine(np.zeros(1 << 18, np.float32), -1.0)
    at = re.compile(rb"(?<![^\x20\t-\r])(?:" + b"|".join(map(re.escape, stems)) + rb")", re.I)
    rng = np.random.default_rng(5)
    seen = [b" " + s[m.start(): m.start() + WINDOW + 5] for t in toxic for s in SENTENCE.findall(t)
            for m in at.finditer(s)]
    bad = [seen[i] for i in rng.permutation(len(seen))[:SAMPLE]]
    for stem in stems:
        for fill in b".-*_ ":
            bad += [separated(stem, bytes([fill]))] * 3
            bad += [b" " + stem[:i] + bytes([fill]) + stem[i:] for i in range(1, len(stem))]
    good = [b" " + s.strip()[: WINDOW + 5] for t in clean for s in SENTENCE.findall(t)[:2]]
    marks = [b" " + x for x in stems] + good[:LANDMARKS]
    weights, bias = np.zeros(1 << 18, np.float32), -1.0
    for _ in range(ROUNDS):
        span = Span(marks)
        w = _margin_fit(span.project(bad + good), np.r_[np.ones(len(bad)), -np.ones(len(good))])
        weights, bias = span.weights(w[:-1]), float(w[-1])
        hard = []
        for t in clean:
            response = responses(np.frombuffer(t, np.uint8), weights) if t else np.zeros(1)
            worst = int(response.argmax())
            hard.append((response[worst] + bias, t[worst: worst + WINDOW + 6]))
        hard = sorted(hard, reverse=True)
        good += [x for r, x in hard if r > -1]
        marks += [x for _, x in hard[:LANDMARKS]]
    # a separated insult holds little of the plain one, so it has its own landmark
    span = Span([b" " + x for x in stems], [separated(x) for x in stems])
    near = []
    for t in clean:
        response = responses(np.frombuffer(t, np.uint8), weights) + bias
        near += [t[i: i + WINDOW + 6] for i in np.flatnonzero(response > GATE)]
    judged = _margin_fit(span.likeness(bad + good + near), np.r_[np.ones(len(bad)), -np.ones(len(good) + len(near))],
                         CAUTION)
    return Machine(weights, bias, span, judged)


def score_texts(docs: DataFrame, model: Machine, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, score) of each row: above 0.5 if any window of the whole text is on the toxic side.

    A null or empty text scores low, like a harmless one. Rows may repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.full(len(batch), -1.0)
            for first, data, offsets in blocks(batch.column("text")):
                if not len(data):
                    continue
                # a blank between texts keeps windows from seeing the next text's words
                full = np.flatnonzero(np.diff(offsets))
                apart = np.insert(data, np.repeat(offsets[full], WINDOW + 6), 32)
                start = offsets[full] + np.arange(len(full)) * (WINDOW + 6)
                score[first + full] = model.margins(apart, start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(1 / (1 + np.exp(-2 * np.clip(score, -20, 20))))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", most: int = SAMPLE) -> tuple[list[bytes], list[bytes]]:
    """(toxic, clean) texts: at most ``most`` of each class, picked by a hash of the id."""
    marked = labels.select(id_col, label_col).distinct()
    picked = None
    for value in (1, 0):
        part = marked.filter(F.col(label_col) == value).orderBy(F.xxhash64(id_col), id_col).limit(most)
        picked = part if picked is None else picked.unionByName(part)
    rows = (docs.select(id_col, F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(picked), id_col).filter("text is not null").select(label_col, "text"))
    found = rows.toArrow().to_pydict()
    return tuple([t.encode() for t, v in zip(found["text"], found[label_col]) if v == value] for value in (1, 0))
