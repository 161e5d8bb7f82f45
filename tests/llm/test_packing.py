"""Tokens against the tokenizer itself, and packings against exhaustive search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from furrow.llm.packing import VOCABULARY, _encoder, _tokenizer, pack, plan_sequences, token_pieces

VOCABULARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

# texts invented for the test
TEXTS = ["The quick, brown fox... jumps!", "", None, "Éçole DÉJÀ vu; straße ΣΊΣΥΦΟΣ İstanbul", "it's  we'll\tdon't\r\nnew\x1cline wide", "a<|endoftext|>b <|startoftext|>",
         "é ́x Å 12345 x86_64 ,.,. .", "word " * 9000, "日本語 テキスト 🙂🙂", "AB., ab.,"]


def test_pieces_match_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY_FILE)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, length int")
    got = {(r.doc_id, r.piece): r for r in token_pieces(docs, VOCABULARY_FILE, keep_ids=True).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for p in range(0, len(ids), 4096):
            part, r = ids[p:p + 4096], got.pop((i, p // 4096))
            assert (r.start, r.length, r.ids) == (p, len(part), part)
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert not got


def encoded(texts):
    """Each text's ids; none is cut."""
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    return [ids for part in _tokenizer(VOCABULARY_FILE, 1 << 20, 1, True)([batch]) for ids in part.column("ids").to_pylist()]


def test_any_mixture_of_letters_marks_and_spaces_matches_the_tokenizer():
    tokenizer, rng = Tokenizer.from_file(VOCABULARY_FILE), random.Random(5)
    parts = [*"aZéßÿªµİẞΣжH日7²_'’.,;:!?()<>|=%&#~`^@[]\\{}\"$*+-/…«» \n\t\r\v\x1c\x85\xa0\u3000\xad\u0301\u0331\u0338\u200b\0🙂",
             " ", " ", "the", "Fox", "'s", "'LL", "'re", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(5000)]
    for text, ids in zip(texts, encoded(texts), strict=True):
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text


def test_a_word_is_tokenized_once_whatever_mark_follows():
    _encoder.cache_clear()
    encoded(["fox fox, fox. fox; fox! fox?\nfox) fox: école école, école."])
    assert sum("fox" in chunk or "école" in chunk for chunk in _encoder(VOCABULARY_FILE).index) == 2


def fewest(items, capacity):
    """The optimum, by trying every sequence for every item."""
    @cache
    def place(at, rooms):
        if at == len(items):
            return len(rooms)
        return min(place(at + 1, tuple(sorted([*rooms[:i], r - items[at], *rooms[i + 1:]]))) for i, r in [*enumerate(rooms), (len(rooms), capacity)] if r >= items[at])
    return place(0, ())


def test_plans_are_whole_and_optimal_on_small_cases():
    rng = random.Random(3)
    for _ in range(60):
        items = tuple(sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True))
        plan = plan_sequences(Counter(items), 20)
        used = Counter()
        for filling, times in plan:
            assert sum(x * k for x, k in filling) <= 20
            for x, k in filling:
                used[x] += k * times
        assert used == Counter(items)
        assert sum(times for _, times in plan) == fewest(items, 20)
    assert plan_sequences({}, 20) == []
    # full sequences that take fewer copies of a length than fit
    assert sum(times for _, times in plan_sequences({3: 4, 2: 4}, 10)) == 2
    assert sum(times for _, times in plan_sequences({1400: 100, 1348: 200})) == 100
    large = {x: rng.randint(1, 50_000) for x in range(2, 4097)}
    assert sum(t for _, t in plan_sequences(large, 4096)) <= 1.01 * sum(x * n for x, n in large.items()) / 4096


def test_sequences_have_no_gaps(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 300), 0, rng.choice([1, 1, 7, 30, 64, rng.randint(1, 64)])) for _ in range(700)] + [(None, 0, 5)]
    packed = pack(spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint"), 64).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in packed) == Counter(rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r[2] for r in rows) / 64 + 1
    assert pack(spark.createDataFrame([], "doc_id bigint, piece int, length bigint")).collect() == []
