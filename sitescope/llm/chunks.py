"""Token ids of long texts from the ids of their space-separated chunks.

Neither word-level nor piece-level merges cross a single blank between two other
characters, so a text's ids are those of its chunks in a row. Words repeat, so each task
keeps the ids it has seen and sends only new chunks to the tokenizer, as one batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
ODD_BLANKS = re.compile(r"\s\s|^ | $")


def split(text: str) -> list[str]:
    """Parts of ``text`` between single blanks; longer runs of white space stay inside a part."""
    return SINGLE_BLANK.split(text) if ODD_BLANKS.search(text) else text.split(" ")


class ChunkEncoder:
    """Encodes texts given as chunks; remembers up to ``room`` chunks."""

    def __init__(self, encode_batch: Callable[[list[str]], Iterable[list[int]]], room: int = 1 << 18) -> None:
        self.encode_batch, self.room = encode_batch, room
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[list[str]]) -> list[np.ndarray]:
        new = list(set().union(*texts).difference(self.known))
        for chunk, ids in zip(new, self.encode_batch(new)):
            self.known[chunk] = np.array(ids, np.int32).tobytes()
        ids = self.known.__getitem__
        out = [np.frombuffer(b"".join(map(ids, x)), np.int32) for x in texts]
        if len(self.known) > self.room:  # the frequent ones came early, so the latest go
            for chunk in new:
                del self.known[chunk]
        return out


def groups(texts: list[str], size: int = 1 << 20) -> Iterable[tuple[int, list[str]]]:
    """(index of the first, texts) of runs of texts with about ``size`` characters."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size or i == len(texts) - 1:
            yield first, texts[first: i + 1]
            first, held = i + 1, 0
