"""SentencePiece models on the tokenizers library: encoding, decoding and a parity check.

The model's protocol buffer is read field by field. Its normaliser, the marker that
stands for a blank, the pieces with their scores and the byte fallback are rebuilt as a
``tokenizers`` pipeline, whose batches run on several threads.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import ChunkEncoder, groups, split

MARK = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, BYTE = 2, 6  # piece types
THREADS = 2


class Model(NamedTuple):
    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trim: bool  # drop leading, trailing and repeated blanks


def fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        wire = key & 7
        if wire == 0:
            value = varint()
        elif wire == 2:
            size = varint()
            value, at = data[at: at + size], at + size
        else:
            size, form = (4, "<f") if wire == 5 else (8, "<d")
            (value,), at = struct.unpack_from(form, data, at), at + size
        yield key >> 3, value


def parse_model(data: bytes) -> Model:
    pieces, trainer, normaliser = [], {}, {}
    for number, value in fields(data):
        if number == 1:
            piece = dict(fields(value))
            pieces.append((piece.get(1, b"").decode(), piece.get(2, 0.0), piece.get(3, 1)))
        elif number == 2:
            trainer = dict(fields(value))
        elif number == 3:
            normaliser = dict(fields(value))
    return Model(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
                 bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))


def build_tokenizer(model: Model):
    """The model as a ``tokenizers.Tokenizer`` for text whose blanks are already marks."""
    from tokenizers import Tokenizer, decoders, models, normalizers

    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.kind == BPE:
        ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        # every way to join two pieces into a third, the best-scored result first
        joins = [(-score, ids[text], ids[text[:i]], ids[text[i:]], text[:i], text[i:])
                 for text, score, kind in model.pieces if kind == 1
                 for i in range(1, len(text)) if text[:i] in ids and text[i:] in ids]
        core = models.BPE(ids, [x[-2:] for x in sorted(joins)], unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    out = Tokenizer(core)
    if model.charsmap:
        out.normalizer = normalizers.Precompiled(model.charsmap)
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return out


class Codec:
    """Encodes and decodes whole texts; one lives in each task."""

    def __init__(self, data: bytes, threads: int = THREADS) -> None:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        self.model = parse_model(data)
        tokenizer = build_tokenizer(self.model)
        self.normalizer, tokenizer.normalizer = tokenizer.normalizer, None
        self.encode_chunks = ChunkEncoder(
            lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        self.bytes = [bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARK, " ").encode()
                      for text, _, kind in self.model.pieces]

    def normal(self, text: str) -> str:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        if self.model.trim:
            text = " ".join(x for x in text.split(" ") if x)
        return text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each normalised text."""
        lead = MARK if self.model.dummy_prefix else ""
        chunked = []
        for text in texts:
            parts = split(text) if text else []
            chunked.append([(MARK if i else lead) + x.replace(" ", MARK) for i, x in enumerate(parts)])
        return self.encode_chunks(chunked)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join([self.bytes[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                     threads: int = THREADS) -> DataFrame:
    """(id, ids, n_tokens, restored) of each row of ``docs``.

    ``restored`` tells whether decoding gives back the normalised text. A null text
    counts as empty and has no ids. Rows may repeat; ids may be null.
    """
    with open(model_path, "rb") as f:
        data = docs.sparkSession.sparkContext.broadcast(f.read())  # the model file, of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(data.value, threads)
        for batch in batches:
            texts = [codec.normal(x or "") for x in batch.column("text").to_pylist()]
            for first, part in groups(texts):
                ids = codec.encode(part)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(part)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(np.diff(offsets).astype(np.int64)),
                     pa.array([codec.decode(x) == t for x, t in zip(ids, part)], pa.bool_())],
                    ["id", "ids", "n_tokens", "restored"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>, n_tokens bigint, restored boolean")
            .withColumnRenamed("id", id_col))
