"""Licence notices in texts, by patience alignment with templates.

A text and a template are aligned on the words that occur once in both: the longest
increasing run of these anchors stands, and the gaps between them are aligned in
the same way.  The share of a template's words that find a partner is its coverage.

Where to align is found in two ways.  Most passages hold a minimum of a template's
word pairs unbroken and close to their places, so whole texts are first searched for
runs of these pairs.  Inserted words break pairs and shift places, so the rest is
then searched for stretches that hold enough of a template's words at all.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.license_texts import DECISIVE, NOTICES, TEXTS
from furrow.llm.storage import documents
from furrow.llm.wordhash import Words, run_hashes, slices, words_of

COVERAGE = 0.8
#: A passage is at most so many times as long as its template.
LONGEST = 2
FOUND = "doc_id bigint, license string, coverage double, start int, end int"

#: Letters in lower case, digits and non-ASCII bytes; anything else parts words.
FOLD = np.full(256, 0x20, np.uint8)
FOLD[0x30:0x3A], FOLD[0x61:0x7B], FOLD[0x80:] = np.arange(0x30, 0x3A), np.arange(0x61, 0x7B), np.arange(0x80, 0x100)
FOLD[0x41:0x5B] = FOLD[0x61:0x7B]


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first, in which the second rises too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile: pile + 1] = [b]
        ends[pile: pile + 1] = [i]
    run, at = [], ends[-1] if ends else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Positions (in text, in template) of the words that a patience alignment pairs up."""
    matched = []
    waiting = [(0, len(text), 0, len(template))]
    while waiting:
        a, a_end, b, b_end = waiting.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = [Counter(text[a:a_end]), Counter(template[b:b_end])]
        place = {w: i for i, w in enumerate(template[b:b_end], b) if once[1][w] == 1}
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(text[a:a_end], a) if once[0][w] == 1 and w in place])
        for i, j in anchors:
            waiting.append((a, i, b, j))
            matched.append((i, j))
            a, b = i + 1, j + 1
        if anchors:
            waiting.append((a, a_end, b, b_end))
    return sorted(matched)


class Templates:
    """Templates as word hashes, with an index of their word pairs."""

    def __init__(self, texts: dict[str, str], decisive: dict[str, str]):
        words = words_of(pa.array(list(texts.values()), pa.string()), FOLD)
        self.names = list(texts)
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        size = np.diff(words.first)
        phrases = words_of(pa.array([decisive.get(name, "") for name in texts], pa.string()), FOLD)
        #: where each template has its decisive words
        self.decisive = [self._place(w, phrases.hashes[a:b]) for w, a, b in zip(self.words, phrases.first[:-1], phrases.first[1:], strict=True)]
        #: word pairs that stay whole when a template's words go missing one by one, up to what COVERAGE allows
        self.least = np.maximum(1, size - 1 - 2 * np.floor((1 - COVERAGE) * size + 1e-9)).astype(int)
        self.needed = np.ceil(COVERAGE * size - 1e-9).astype(int)
        self.vocabulary = np.unique(np.concatenate(self.words)) if self.words else np.zeros(0, np.uint64)
        self.holds = [np.isin(self.vocabulary, w) for w in self.words]
        #: words that can be the first to match, as only so many before them may be missing
        self.opens = [np.isin(self.vocabulary, w[: len(w) - n + 1]) for w, n in zip(self.words, self.needed, strict=True)]
        pairs = [(int(h), t, i) for t, w in enumerate(self.words) for i, h in enumerate(run_hashes(w, np.arange(len(w) - 1), np.arange(2, len(w) + 1)))]
        pairs.sort()
        self.pairs = np.array([p[0] for p in pairs], np.uint64)
        self.places = np.array([p[1:] for p in pairs], np.int64).reshape(-1, 2)

    @staticmethod
    def _place(words: np.ndarray, phrase: np.ndarray) -> range:
        for i in range(len(words) - len(phrase) + 1):
            if (words[i: i + len(phrase)] == phrase).all():
                return range(i, i + len(phrase))
        raise ValueError("a template lacks its decisive words")

    def fits(self, template: int, matched: list[tuple[int, int]]) -> bool:
        """Whether an alignment covers enough of a template, and its decisive words side by side."""
        places = {j: i for i, j in matched}
        decisive = self.decisive[template]
        beside = all(places.get(j, -1) == places.get(decisive[0], -2) + n for n, j in enumerate(decisive))
        return len(matched) >= self.needed[template] and beside

    def runs(self, pairs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(template, first, last) of each passage with enough of a template's word pairs in their places.

        A pair's place in the text less its place in the template is nearly the same
        for all pairs of one passage, as only missing or added words shift it.
        """
        low, high = (np.searchsorted(self.pairs, pairs, side) for side in ("left", "right"))
        hits = np.flatnonzero(high > low)
        if not len(hits):
            return
        count = (high - low)[hits]
        at = np.repeat(hits, count)
        entry = np.repeat(low[hits] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        template, place = self.places[entry].T
        key = (template << 40) + (1 << 32) + at - place  # by template, then by where the template would begin
        order = np.argsort(key, kind="stable")
        key, at, template = key[order], at[order], template[order]
        size = np.array([len(w) for w in self.words])
        count = np.searchsorted(key, key + size[template] // 5, "right") - np.arange(len(key))
        enough = np.flatnonzero(count >= self.least[template])
        i = 0
        while i < len(enough):
            rivals = enough[i: np.searchsorted(enough, enough[i] + count[enough[i]])]
            best = int(rivals[count[rivals].argmax()])
            end = best + int(count[best])
            yield int(template[best]), int(at[best:end].min()), int(at[best:end].max()) + 1
            i = int(np.searchsorted(enough, end))


    def stretches(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(template, places) of all words from which on enough of a template's words stand close together."""
        if not len(self.vocabulary):
            return
        entry = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[entry] == hashes)
        entry = entry[known]
        for t, needed in enumerate(self.needed):
            own = np.flatnonzero(self.holds[t][entry])
            at = known[own]
            near = np.flatnonzero(at[needed - 1:] - at[: max(0, len(at) - needed + 1)] < LONGEST * len(self.words[t]))
            near = near[self.opens[t][entry[own[near]]]]
            if len(near):
                yield t, at[near]


def _ends(text: list[int], template: Counter, needed: int) -> list[int]:
    """Where ``text`` has given as many words of ``template`` as it can, and where it first had enough; empty if it never has."""
    left, had, ends = Counter(template), 0, []
    for i, word in enumerate(text, 1):
        if left[word] > 0:
            left[word] -= 1
            had += 1
            if had >= needed:
                ends = [i, *ends[-1:]]
    return ends


def _spread_passages(templates: Templates, words: Words, taken: dict[int, list[tuple[int, int]]]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(template, alignment) of passages with words inserted anywhere, outside the ranges ``taken`` by each template."""
    for template, places in templates.stretches(words.hashes):
        wanted, needed = templates.words[template].tolist(), templates.needed[template]
        counts, ranges, done = Counter(wanted), sorted(taken.get(template, [])), 0
        for first in places.tolist():
            after = bisect_right(ranges, (first, len(words.hashes)))
            if first < done or after and first < ranges[after - 1][1]:
                continue
            end = min(first + LONGEST * len(wanted), int(words.first[np.searchsorted(words.first, first, "right")]), *[r[0] for r in ranges[after: after + 1]])
            text = words.hashes[first:end].tolist()
            matched = max((align(text[:n], wanted) for n in _ends(text, counts, needed)), key=len, default=[])
            if templates.fits(template, matched):
                matched = [(first + i, j) for i, j in matched]
                done = matched[-1][0] + 1
                yield template, matched


def _scanner(texts: dict[str, str], decisive: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(texts, decisive)
        for batch in slices(batches):
            words = words_of(batch.column("text"), FOLD)
            n = len(words.hashes)
            pairs = run_hashes(words.hashes, np.arange(max(0, n - 1)), np.arange(2, n + 1)) if n > 1 else np.zeros(0, np.uint64)
            borders = words.first[1:-1]
            pairs[borders[(borders > 0) & (borders < n)] - 1] = 0  # a pair lies within one text
            rows, found, taken = [], [], defaultdict(list)

            def add(template: int, matched: list[tuple[int, int]]) -> None:
                row = int(np.searchsorted(words.first, matched[0][0], "right")) - 1
                text = words.data[words.offsets[row]: words.ends[matched[-1][0]]]
                begin = words.starts[matched[0][0]] - words.offsets[row]
                lead = (text & 0xC0) != 0x80  # one for each code point
                rows.append(row)
                found.append((templates.names[template], len(matched) / len(templates.words[template]), int(lead[:begin].sum()), int(lead.sum())))

            for template, first, last in templates.runs(pairs):
                row = int(np.searchsorted(words.first, first, "right")) - 1
                if last >= words.first[row + 1]:
                    continue
                wanted = templates.words[template]
                # words beside the passage may belong to it, but in a row of notices they are the next one's
                matched = []
                for margin in (0, 2 + len(wanted) // 5):
                    a, b = max(words.first[row], first - margin), min(words.first[row + 1], last + 1 + margin)
                    tried = [(a + i, j) for i, j in align(words.hashes[a:b].tolist(), wanted.tolist())]
                    matched = max(matched, tried, key=len)
                    if len(matched) == len(wanted):
                        break
                if templates.fits(template, matched):
                    taken[template].append((matched[0][0], matched[-1][0] + 1))
                    add(template, matched)
            for template, matched in _spread_passages(templates, words, taken):
                add(template, matched)
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            types = (pa.string(), pa.float64(), pa.int32(), pa.int32())
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                                  names=["doc_id", "license", "coverage", "start", "end"])

    return run


def find_licenses(docs: DataFrame, templates: dict[str, str], decisive: dict[str, str] = DECISIVE) -> DataFrame:
    """One row for each passage that covers at least COVERAGE of a template: (doc_id, license, coverage, start, end).

    Other words may stand anywhere in a passage, in all as many as the template has.
    Offsets count code points, ends are exclusive.  Case and punctuation don't
    matter.  The words that ``decisive`` names for a template must stand in the passage as
    they do there.  Passages that fit several templates are listed for each; texts without a
    passage, null texts among them, have no row.  Templates need two words or more.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_scanner(templates, decisive), FOUND)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return find_licenses(documents(spark, data_dir), NOTICES | TEXTS)
