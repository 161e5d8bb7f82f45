"""Order-independent text fingerprints that can be updated in place.

A text is the multiset of its paragraphs, long ones taken sentence by sentence.
Every part is hashed to a vector, and a fingerprint is the sum of these vectors:

* WIDE words modulo 2**64, uniformly random, which decide equality;
* SIGNS lanes modulo 2**32 with a random +1 or -1 each, from which the size of the
  difference between two texts can be read;
* the number of parts, modulo 2**64.

Adding a part to a text adds its vector, and removing it subtracts the vector, so
``combine`` updates a fingerprint without the rest of its text.  Fingerprints are
the vector's little-endian bytes in base64.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.wordhash import BASE, mix, run_hashes, slices, text_bytes

WIDE, SIGNS = 4, 256

ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte ranges of all parts: up to a line feed, a sentence's end before a space, or the text's end."""
    last = data == 0x0A
    last[:-1] |= ENDS[data[:-1]] & (data[1:] == 0x20)
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return np.r_[0, ends[:-1]][: len(ends)], ends


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The summed vectors of each text: uint64 words with the count last, and int32 lanes."""
    data, offsets = text_bytes(column)
    starts, ends = _parts(data, offsets)
    value = run_hashes(data, starts, ends)
    words = np.stack([*(mix(value + np.uint64(k * BASE % (1 << 64))) for k in range(1, WIDE + 1)), np.ones_like(value)], axis=1)
    bits = np.stack([mix(value ^ np.uint64((k * BASE + 1) % (1 << 64))) for k in range(101, 101 + SIGNS // 64)], axis=1)
    lanes = np.unpackbits(bits.astype("<u8").view(np.uint8), axis=1).astype(np.int8) * 2 - 1
    first = np.searchsorted(starts, offsets)
    filled = np.flatnonzero(np.diff(first))
    out = np.zeros((len(column), WIDE + 1), np.uint64), np.zeros((len(column), SIGNS), np.int32)
    if len(filled):
        for total, each in zip(out, (words, lanes), strict=True):
            total[filled] = np.add.reduceat(each, first[filled], axis=0, dtype=total.dtype)
    return out


def _text(words: np.ndarray, lanes: np.ndarray) -> list[str]:
    joined = np.hstack([words.astype("<u8").view(np.uint8), lanes.astype("<i4").view(np.uint8)])
    return [base64.b64encode(x).decode() for x in joined]


def _vector(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    return np.ascontiguousarray(raw[:, : 8 * (WIDE + 1)]).view("<u8"), np.ascontiguousarray(raw[:, 8 * (WIDE + 1):]).view("<i4")


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column named in ``columns`` under the name given there.

    Null and empty texts share the fingerprint of no parts.  An existing column of
    the new name is replaced.
    """
    df = df.drop(*columns.values())
    names = [*df.columns, *columns.values()]
    kept = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            new = [pa.array(_text(*vectors(batch.column(c))), pa.string()) for c in columns]
            yield pa.record_batch([*map(batch.column, kept), *new], names=names)

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *[T.StructField(c, T.StringType()) for c in columns.values()]]))


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How much two fingerprints' texts have in common: 1 for equal ones, about 0 for unrelated ones.

    Twice the inner product of the texts' part counts over the sum of their squares,
    which is the share of common parts where no part repeats.  Estimated from the
    lanes, with a standard error of at most about 0.09.
    """
    (words_a, x), (words_b, y) = _vector(a), _vector(b)
    x, y = x.astype(float), y.astype(float)
    score = 2 * (x * y).sum(axis=1) / np.maximum(np.square(x).sum(axis=1) + np.square(y).sum(axis=1), 1)
    return pd.Series(np.where((words_a == words_b).all(axis=1), 1.0, np.clip(score, 0, 1)))


def combine(fingerprint: str, added: str | None = None, removed: str | None = None) -> str:
    """``fingerprint`` after the parts behind ``added`` came in and those behind ``removed`` went."""
    words, lanes = _vector(pd.Series([fingerprint]))
    for other, sign in ((added, 1), (removed, -1)):
        if other is not None:
            w, x = _vector(pd.Series([other]))
            words, lanes = words + w if sign > 0 else words - w, lanes + np.int32(sign) * x
    return _text(words, lanes)[0]
