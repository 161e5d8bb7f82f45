"""Words of whole text columns as numpy arrays, with rolling hashes over runs of words.

A word is a run of bytes other than ASCII white space.  All hashes are
polynomials modulo the prime 2**61 - 1 taken from running sums, so the hash of any
run of words costs one subtraction, whatever its length.  (Modulo a power of two
there are short texts that collide for every base.)  Sums run over one piece of a
text after the other, so a long text needs little more memory than its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are taken together until they hold this many bytes of text; one longer text stands alone.
SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Values summed at once.
PIECE = 1 << 15

PRIME = (1 << 61) - 1
BASE = 0x9E3779B97F4A7C15
POINT = BASE % PRIME
INVERSE = pow(POINT, -1, PRIME)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


HALF, LOW = np.uint64(31), np.uint64((1 << 31) - 1)


def reduced(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME."""
    x = (x >> np.uint64(61)) + (x & np.uint64(PRIME))
    return np.minimum(x, x - np.uint64(PRIME))  # below PRIME the difference wraps to a large value


def times(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """a * b modulo PRIME for factors below it, from products of their 31-bit halves."""
    a_high, a_low, b_high, b_low = a >> HALF, a & LOW, b >> HALF, b & LOW
    middle = a_low * b_high + a_high * b_low
    return reduced(((a_high * b_high) << np.uint64(1)) + (middle >> np.uint64(30))
                   + ((middle & np.uint64((1 << 30) - 1)) << HALF) + a_low * b_low)


@lru_cache(maxsize=8)
def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo PRIME."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.r_[out, times(out, np.uint64(pow(base, len(out), PRIME)))]
    return out[:size]


@lru_cache(maxsize=1)
def _point_halves() -> tuple[np.ndarray, np.ndarray]:
    return powers(POINT, PIECE) >> HALF, powers(POINT, PIECE) & LOW


def _terms(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """piece[i] * POINT**i as upper and lower parts, small enough to be summed over a piece."""
    if piece.dtype == np.uint8:  # bytes are so small that their products need no reduction
        piece = np.add(piece, 1, dtype=np.uint64)
        return tuple(piece * half[: len(piece)] for half in _point_halves())
    terms = times(reduced(piece), powers(POINT, PIECE)[: len(piece)])
    return terms >> HALF, terms & LOW


def _sums_below(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place the sum of values[i] * POINT**i over all i below it, modulo PRIME."""
    order = np.argsort(places, kind="stable")
    cuts = np.searchsorted(places[order], np.arange(0, len(values) + PIECE, PIECE), "right")
    out = np.zeros(len(places), np.uint64)
    high, low = np.zeros(PIECE + 1, np.uint64), np.zeros(PIECE + 1, np.uint64)
    total, shift = 0, 1
    for i, begin in enumerate(range(0, len(values), PIECE)):
        piece = values[begin: begin + PIECE]
        for sums, terms in zip((high, low), _terms(piece), strict=True):
            np.cumsum(terms, out=sums[1: len(piece) + 1])
        here = order[cuts[i]: cuts[i + 1]]
        at = np.r_[places[here] - begin, len(piece)]
        sums = reduced(times(reduced(high[at]), np.uint64(1 << 31)) + low[at])
        sums = reduced(times(sums, np.uint64(shift)) + np.uint64(total))
        out[here] = sums[:-1]
        total, shift = int(sums[-1]), shift * pow(POINT, PIECE, PRIME) % PRIME
    return out


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each pair, equal for equal runs wherever they stand.

    ``values`` are hashes, or the bytes of a text.
    """
    begun, ended = np.split(_sums_below(values, np.r_[starts, ends]), 2)
    moved = times(reduced(ended + np.uint64(PRIME) - begun), powers(INVERSE, PIECE)[starts % PIECE])
    if len(values) > PIECE:
        moved = times(moved, powers(pow(INVERSE, PIECE, PRIME), 1 << (len(values) // PIECE).bit_length())[starts // PIECE])
    return mix(moved + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i has the words first[i] .. first[i + 1] - 1
    offsets: np.ndarray  # and the bytes offsets[i] .. offsets[i + 1] - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty) and its row offsets."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, fold: np.ndarray | None = None) -> Words:
    """Words of a string column; ``fold`` replaces each byte first, and every offset stays."""
    data, offsets = text_bytes(column)
    data = data if fold is None else fold[data]
    solid = ~SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[edges] = solid[edges]
    closes[:-1] &= ~solid[1:]
    closes[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, run_hashes(data, starts, ends), np.searchsorted(starts, offsets), offsets)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Re-cut Arrow batches so that each holds about SLICE_BYTES of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(lo, hi - lo)
