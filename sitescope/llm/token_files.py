"""Token ids of a corpus in compressed files that answer queries without being unpacked.

Each file holds one shard, a run of documents in id order, as a wavelet matrix: one bit
plane per bit of the ids, each stably sorted by the bits above. With running counts of
ones, any token can be read, and any id counted or located, in a few steps per plane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .chunks import ChunkEncoder, groups, split
from .store import stored

#: Tokens from which a shard is closed; documents are never divided.
SHARD = 1 << 21
STEP = 64  # bytes of a plane between two running counts


class WaveletMatrix:
    """Bit planes of a sequence of ids, the highest bit first."""

    def __init__(self, n: int, planes: list[np.ndarray]) -> None:
        self.n, self.planes = n, planes  # packed bits
        ones = [np.bitwise_count(p) for p in planes]
        self.counts = [np.concatenate([[0], np.cumsum(np.add.reduceat(x, np.arange(0, len(x), STEP)))])
                       if len(x) else np.zeros(1, int) for x in ones]
        self.zeros = [n - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, rest = [], ids.astype(np.uint32)
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (rest >> np.uint32(bit) & np.uint32(1)).astype(bool)
            planes.append(np.packbits(ones))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(ids), planes)

    def _rank(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        bits, byte = self.planes[plane], i >> 3
        block = byte // STEP
        ones = int(self.counts[plane][block]) + int(np.bitwise_count(bits[block * STEP: byte]).sum())
        return ones + (int(bits[byte]) >> (8 - (i & 7))).bit_count() if i & 7 else ones

    def _select(self, plane: int, k: int, one: bool) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(plane, middle + 1)
            if (ones if one else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._rank(plane, i)
            bit = int(self.planes[plane][i >> 3]) >> (7 - (i & 7)) & 1
            value, i = value << 1 | bit, zeros + ones if bit else i - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        first = 0
        if token >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._rank(plane, first), self._rank(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                first, end = zeros + a, zeros + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``."""
        first, last = self._range(token, self.n if end is None else end)
        return last - first

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of ``token``."""
        first, last = self._range(token, self.n)
        if not 0 <= k < last - first:
            raise IndexError(f"token {token} has {last - first} occurrences")
        i = first + k
        for plane in reversed(range(len(self.planes))):
            one = bool(token >> (len(self.planes) - 1 - plane) & 1)
            i = self._select(plane, i - self.zeros[plane] if one else i, one)
        return i

    def tokens(self) -> np.ndarray:
        """All ids in order, merging the planes from the last to the first."""
        out = np.zeros(self.n, np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            merged = np.empty_like(out)
            merged[~ones], merged[ones] = out[:zeros], out[zeros:] | np.uint32(1 << bit)
            out = merged
        return out


def encoder(definition: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Encodes texts with a ``tokenizers`` definition whose words begin with their blank."""
    tokenizer = Tokenizer.from_str(definition)
    encode = ChunkEncoder(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def run(texts: list[str]) -> list[np.ndarray]:
        return encode([[(" " if i else "") + x for i, x in enumerate(split(t))] if t else [] for t in texts])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text, append the id ``end``, and write the shards to ``path``.

    Documents are in ascending order of ``id_col`` (null first); rows that repeat an id
    follow each other. A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()
    width = 2 if max(end, Tokenizer.from_str(vocabulary).get_vocab_size() - 1) < 1 << 16 else 4  # bytes of an id on the way
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary)  # of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, form = encoder(definition.value), f"<u{width}"
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for first, part in groups(texts):
                ids = [np.append(x, end).astype(form).tobytes() for x in run(part)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(part)), pa.array(ids, pa.binary())],
                                                 ["id", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, names, held = TaskContext.get().partitionId(), 0, [], []

        def flush() -> pa.RecordBatch:
            nonlocal before, names, held
            ids = np.frombuffer(b"".join(held), f"<u{width}")
            matrix = WaveletMatrix.build(ids)
            row = {"part": part, "before": before, "n": len(ids), "docs": names, "lengths": [len(x) // width for x in held],
                   "planes": [p.tobytes() for p in matrix.planes]}
            before, names, held = before + len(ids), [], []
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                names.append(name)
                held.append(ids)
                size += len(ids) // width
                if size >= SHARD:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    encoded = stored(source.mapInArrow(encode, f"id {kind}, ids binary"), "encoded")
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64()),
                        ("docs", pa.list_(pa.from_numpy_dtype(np.int64) if kind == "bigint" else pa.int32() if kind == "int" else pa.string())),
                        ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
    (encoded.repartitionByRange("id").sortWithinPartitions("id", "ids")
     .mapInArrow(pack, f"part int, before long, n long, docs array<{kind}>, lengths array<long>, planes array<binary>")
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document of the shards in ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # one row for each writing task
    ends = shards.groupBy("part").agg(F.sum("n").alias("size"))
    starts = ends.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    kind = shards.schema["docs"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                n, planes, at = (batch.column(c)[i].as_py() for c in ("n", "planes", "start"))
                ids = WaveletMatrix(n, [np.frombuffer(p, np.uint8) for p in planes]).tokens().astype("<u4")
                docs, lengths = batch.column("docs")[i].values, np.asarray(batch.column("lengths")[i].values)
                edges = np.concatenate([[0], np.cumsum(lengths)])
                offsets = pa.py_buffer((edges * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(edges[:-1] + at),
                     pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])],
                    ["id", "start", "ids"])

    return (shards.join(F.broadcast(starts), "part").withColumn("start", F.col("offset") + F.col("before"))
            .select("n", "planes", "start", "docs", "lengths")
            .mapInArrow(unpack, f"id {kind}, start long, ids binary").withColumnRenamed("id", id_col))


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(token, n) over all shards in ``path``, counted on the bit planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, planes in zip(batch.column("n").to_pylist(), batch.column("planes").to_pylist()):
                matrix = WaveletMatrix(n, [np.frombuffer(p, np.uint8) for p in planes])
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(
                    [matrix.count(t) for t in tokens], pa.int64())], ["token", "n"])

    return (spark.read.parquet(path).select("n", "planes").mapInArrow(run, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))
