"""Packing of tokenized documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so the packing problem of any
corpus fits a table of that many rows: how many pieces have each length.  It is
solved on the driver by bin completion, and every repeated filling is planned once.
The pieces themselves never leave the executors: each looks up its place by its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from furrow.llm.chunks import ChunkEncoder, row_offsets, take_runs
from furrow.llm.storage import documents, stored
from furrow.llm.wordhash import slices

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Letters that no Unicode rule joins or splits, and ASCII marks but for those in contractions and special tokens.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:;=?@\[-`{}~"
#: Chunks that need neither normalising, except for their case, nor splitting.
SIMPLE = re.compile(f"[{LETTERS}]*|[{MARKS}]*")
#: Chunks that are encoded as one text.
TOGETHER = 1000
#: Pieces of one length whose ranks are counted in one task.
RANKED = 200_000
#: Steps of the search over fillings: for one sequence, and for the whole plan.
FILLING_STEPS, PLAN_STEPS = 500, 20_000

Filling = tuple[tuple[int, int], ...]  # (length, how many) pairs


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    """An encoder of chunks without spaces and line ends for a lower-casing word BPE file.

    Many chunks go to the tokenizer as one text, each followed by a line end, which is
    made a token of its own: what stands between such tokens is encoded by itself.
    """
    whole, simple = Tokenizer.from_file(path), Tokenizer.from_file(path)
    simple.normalizer = normalizers.Lowercase()
    simple.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for tokenizer in (whole, simple):
        tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
    line_end = whole.token_to_id("\n")

    def encode_with(tokenizer: Tokenizer, chunks: list[str]) -> Iterator[list[int]]:
        for first in range(0, len(chunks), TOGETHER):
            text = "\n".join([*chunks[first: first + TOGETHER], ""])
            ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            begin = 0
            for end in np.flatnonzero(np.array(ids) == line_end).tolist():
                yield ids[begin:end]
                begin = end + 1

    def encode(chunks: list[str]) -> list[list[int]]:
        is_simple = [SIMPLE.fullmatch(c) is not None for c in chunks]
        found = encode_with(simple, list(compress(chunks, is_simple)))
        others = encode_with(whole, [c for c, plain in zip(chunks, is_simple, strict=True) if not plain])
        return [next(found if plain else others) for plain in is_simple]

    return ChunkEncoder(encode)


def _chunks(texts: pa.Array) -> pa.ListArray:
    """Each text (null: empty) cut at spaces and line ends, and between a letter and a mark, where no token reaches across."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    return pc.split_pattern(pc.replace_substring_regex(texts, f"([{LETTERS}])([{MARKS}])", r"\1 \2"), " ")


def _tokenizer(path: str, capacity: int, end_id: int, keep_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        for batch in slices(batches):
            split = _chunks(batch.column("text"))
            chunks = split.flatten().dictionary_encode()
            ids, counts = encode(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
            ids, counts = take_runs(ids, np.cumsum(counts) - counts, counts, chunks.indices.to_numpy())
            cuts = row_offsets(counts, split.value_lengths().to_numpy())
            ids = np.insert(ids, cuts[1:], end_id)
            cuts = cuts + np.arange(len(cuts))
            size = np.diff(cuts)
            n = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, size[row] - start)
            begin = cuts[row] + start
            view = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(view[4 * a: 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, length, np.array(crc, np.int64)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(np.r_[begin, cuts[-1]].astype(np.int32), ids))
                names.append("ids")
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    return pieces


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    A null or empty text is the end id alone.  ``keep_ids`` adds the ids themselves.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_tokenizer(vocabulary, capacity, end_id, keep_ids), schema)


def _best_fit(counts: Counter, capacity: int) -> list[tuple[Filling, int]]:
    """Fill around the largest length with the largest that fits, again and again."""
    counts, lengths, plan = Counter(counts), sorted(counts), []
    while lengths:
        filling, room, below = Counter(), capacity, len(lengths)
        while below := bisect_right(lengths, room, 0, below):
            length = lengths[below - 1]
            filling[length] = min(counts[length], room // length)
            room -= length * filling[length]
            below -= 1
        plan.append(_take(counts, lengths, tuple(filling.items())))
    return plan


def _take(counts: Counter, lengths: list[int], filling: Filling) -> tuple[Filling, int]:
    """Use ``filling`` as often as the counts allow."""
    times = min(counts[x] // k for x, k in filling)
    for x, k in filling:
        counts[x] -= k * times
        if not counts[x]:
            del lengths[bisect_right(lengths, x) - 1]
    return filling, times


def _give_back(counts: Counter, lengths: list[int], filling: Filling, times: int) -> None:
    for x, k in filling:
        if not counts[x]:
            insort(lengths, x)
        counts[x] += k * times


def _fillings(counts: Counter, lengths: list[int], capacity: int, most_waste: int) -> list[Filling]:
    """Undominated fillings around the largest length, least waste first.

    Each length is tried with every number of copies that fits.  A filling is
    dominated when a piece still fits, or when one of its pieces could give way to
    a larger one: the other filling then leaves no harder rest.
    """
    largest = lengths[-1]
    found: dict[Filling, int] = {}
    steps = 0

    def left(low: int, high: int, used: dict[int, int]) -> bool:
        """Whether a piece longer than ``low`` and up to ``high`` is unused."""
        return any(counts[x] > used.get(x, 0) for x in lengths[bisect_right(lengths, low): bisect_right(lengths, high)])

    def extend(chosen: list[tuple[int, int]], room: int, below: int) -> bool:
        nonlocal steps
        steps += 1
        fits = bisect_right(lengths, room, 0, below)
        if not fits:
            used = dict(chosen)
            if room <= most_waste and not left(0, room, used) and not any(left(x, x + room, used) for x, _ in chosen[1:]):
                found[tuple(chosen)] = room
                return room == 0
            return False
        for at in range(fits - 1, -1, -1):
            x = lengths[at]
            for k in range(min(counts[x], room // x), 0, -1):
                if extend([*chosen, (x, k)], room - k * x, at) or steps > limit:
                    return True
        return False

    most = min(counts[largest], capacity // largest)
    limit = FILLING_STEPS // most  # an equal share for each number of the largest
    for own in range(most, 0, -1):
        steps = 0
        extend([(largest, own)], capacity - own * largest, len(lengths) - 1)
    return sorted(found, key=lambda f: (found[f], sum(k for _, k in f)))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Filling, int]]:
    """Fillings, and how many sequences get each, that use up ``counts`` (length: pieces).

    Branch and bound over bin completions.  The best-fit plan is the first incumbent;
    a branch ends when its waste already costs as many sequences as the incumbent,
    and the search ends at the bound that no packing can beat, or after PLAN_STEPS.
    """
    counts = Counter({x: n for x, n in counts.items() if n})
    total = sum(x * n for x, n in counts.items())
    fewest = -(-total // capacity)
    best = _best_fit(counts, capacity)
    size = lambda plan: sum(times for _, times in plan)
    lengths, plan, waste, steps = sorted(counts), [], [0], 0
    slack = lambda: (size(best) - 1) * capacity - total  # what a better plan may waste
    branches = [iter(_fillings(counts, lengths, capacity, slack()))] if lengths else []
    while branches and size(best) > fewest and steps < PLAN_STEPS:
        steps += 1
        filling = next(branches[-1], None)
        if filling is None:
            branches.pop()
            if plan:
                _give_back(counts, lengths, *plan.pop())
                waste.pop()
            continue
        plan.append(_take(counts, lengths, filling))
        waste.append(waste[-1] + plan[-1][1] * (capacity - sum(x * k for x, k in filling)))
        if waste[-1] <= slack() and lengths:
            branches.append(iter(_fillings(counts, lengths, capacity, slack() - waste[-1])))
            continue
        if not lengths and size(plan) < size(best):
            best = list(plan)
        _give_back(counts, lengths, *plan.pop())
        waste.pop()
    return best


def _places(plan: list[tuple[Filling, int]]) -> np.ndarray:
    """Columns length, first rank, pieces a sequence, first sequence, offset; by length and rank."""
    rows, taken, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for x, k in filling:
            rows.append((x, taken[x], k, sequence, offset))
            taken[x] += k * times
            offset += k * x
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def _seat(places: np.ndarray):
    """A function of (length, rank) columns; the pieces' other columns, such as long lists of ids, need not pass through Python."""
    length, first, each, sequence, offset = places
    order = (length << 44) + first

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def seat(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(order, (size << 44) + rank, "right") - 1
        turn = rank - first[at]
        return pa.StructArray.from_arrays([pa.array(sequence[at] + turn // each[at]), pa.array(offset[at] + turn % each[at] * size)], names=["sequence_id", "offset"])

    return seat


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece (doc_id, piece, length, ...) a sequence_id and its offset there.

    Every piece gets a place, also repeated rows; sequences are filled from offset 0
    without gaps.  No piece may be longer than ``capacity``.
    """
    pieces = stored(pieces, "pieces")
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``capacity`` rows
    places = _places(plan_sequences(histogram, capacity))
    parts = 1 + sum(histogram.values()) // RANKED
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    turn = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("turn", turn).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("turn") - 1)
    kept = [c for c in pieces.columns if c != "part"]
    return ranked.select(*kept, _seat(places)("length", "rank").alias("seat")).select(*kept, "seat.sequence_id", "seat.offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(token_pieces(documents(spark, data_dir), vocabulary))
