"""Sub-word ids of whole text columns, encoding each distinct chunk of text once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, compress, repeat

import numpy as np


class ChunkEncoder:
    """Encodes lists of chunks through ``encode``, which gets chunks that are not remembered.

    Correct for every tokenizer whose ids of a text are those of its chunks in a
    row.  Remembers about ``limit`` chunks.  When they are full, it keeps those used
    most since the last time, so common chunks stay and rare ones make room.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 1 << 18):
        self.encode, self.limit = encode, limit
        self.index: dict[str, int] = {}
        self.starts, self.counts, self.uses = np.zeros((3, 1024), np.int64)
        self.pool = np.zeros(4096, np.int32)
        self.used = 0

    def _ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return take_runs(self.pool, self.starts, self.counts, at)

    def _find(self, chunks: list[str]) -> np.ndarray:
        """The number of each chunk, -1 if it is not remembered."""
        return np.fromiter(map(self.index.get, chunks, repeat(-1)), np.int64, len(chunks))

    def _make_room(self) -> None:
        names = list(self.index)
        kept = np.argsort(-self.uses[: len(names)], kind="stable")[: self.limit // 2]
        self.pool, self.counts = self._ids(kept)
        self.starts, self.uses = np.cumsum(self.counts) - self.counts, np.zeros(len(kept), np.int64)
        self.index = {names[i]: place for place, i in enumerate(kept.tolist())}
        self.used = len(self.pool)

    def _learn(self, chunks: list[str]) -> None:
        found = self.encode(chunks)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))
        first, last, end = len(self.index), len(self.index) + len(chunks), self.used + len(ids)
        if last > len(self.starts):
            self.starts, self.counts, self.uses = [np.r_[x, np.zeros(last, np.int64)] for x in (self.starts, self.counts, self.uses)]
        if end > len(self.pool):
            self.pool = np.r_[self.pool, np.zeros(end, np.int32)]
        self.counts[first:last] = counts
        self.starts[first:last] = self.used + np.cumsum(counts) - counts
        self.pool[self.used:end] = ids
        self.used = end
        self.index.update(zip(chunks, range(first, last), strict=True))

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each chunk has."""
        at = self._find(chunks)
        if (at < 0).any():
            new = set(compress(chunks, (at < 0).tolist()))
            if len(self.index) + len(new) > self.limit:
                self._make_room()
                new = set(chunks).difference(self.index)
                at[:] = -1
            self._learn(list(new))
            unknown = at < 0
            at[unknown] = self._find(list(compress(chunks, unknown.tolist())))
        self.uses[: len(self.index)] += np.bincount(at, minlength=len(self.index))
        return self._ids(at)


def take_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` with the numbers ``at`` in a row, and how long each is."""
    counts = counts[at]
    shift = starts[at] - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())], counts


def row_offsets(counts: np.ndarray, chunks_per_row: Sequence[int]) -> np.ndarray:
    """Where each row's ids begin, and the end of the last."""
    return np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum(chunks_per_row, dtype=np.int64)]]
