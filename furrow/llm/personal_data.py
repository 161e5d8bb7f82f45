"""Personal data in texts, learned from labelers that vote instead of from labelled rows.

Patterns find candidate spans.  Those of the four BASE formats are personal data by
their form.  Numbers and names are not, so several labelers vote on every candidate:
its format, gazetteers, and the words around it.  Expectation-maximisation over the
counts of all vote patterns estimates how reliable each labeler is and how likely
each pattern means personal data.  With these likelihoods as labels, a logistic
regression on the traits of a span decides about numbers and names.

Texts are read once.  What the models learn from is counted by Spark over all spans
into a table that cannot outgrow len(KINDS) * 3**len(LABELERS) * 2**len(TRAITS) rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.storage import documents, stored
from furrow.llm.wordhash import slices

#: In the order in which equal starts are listed.  Spans of the first four always stay.
KINDS = ["email", "ip", "card", "phone", "number", "name"]
BASE = KINDS[:4]
EMAIL, IP, CARD, PHONE, NUMBER, NAME = range(len(KINDS))

# An address is found from its @, so that long runs of letters are read only once.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}+")
PHONE_DIGITS = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GROUPED_DIGITS = re.compile(r"(?<![\w.,+-])\(?[0-9]{2,4}\)?(?:[\x20.-][0-9]{2,4}){2,4}(?![\w-])")
TITLES = r"mrs?|ms|dr|prof|herr|frau|señora?|madame|monsieur|mme"
CAPITALS = re.compile(rf"(?<!\w)(?!(?i:{TITLES})\x20)[A-ZÀ-Þ][a-zß-ÿ]+(?:\x20[A-ZÀ-Þ][a-zß-ÿ]+){{1,2}}(?!\w)")

GIVEN_NAMES = set("""
Alice Ana Andrea Andreas Anna Antonio Carlos Carmen Charles Christine Claire Claudia Daniel David Elena Elizabeth Emily
Emma Francisco Françoise Friedrich George Hans Heinrich Helen Isabel Jacques James Javier Jean Jennifer John José Juan
Julia Karl Katharina Klaus Laura Louis Lucía Luis Manuel Marco Maria María Marie Mark Martin Mary Michael Michel Miguel
Monika Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sofia Sophie
Stefan Susan Thomas Ursula Wilhelm William Wolfgang
""".split())
#: Capitalised words that open other names than people's.
OTHER_NAMES = set("""
Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September
October November December New North South East West United Saint The This That These Der Die Das El La Los Las Le Les
""".split())
FOR_CUE = re.compile(rf"\b(?:{TITLES}|tel|phone|mobile|fax|call|contact|e-?mail|name|signed|author|passport|ssn|dni|telefon|teléfono|téléphone|nombre|nom)\b\W*$", re.I)
AGAINST_CUE = re.compile(r"(?:\b(?:order|invoice|version|isbn|figure|table|page|chapter|serial|part|total|item|university|street|city|river|company)\b|[$€£#§])\W*$", re.I)
#: Characters before a span in which cues are looked for.
BEFORE = 24

LABELERS = ["format", "gazetteer", "words before"]
TRAITS = ["cue", "other cue", "labelled", "three groups or words", "brackets", "known word", "calendar"]
SPANS = "array<struct<start: int, rank: int, end: int, votes: int, traits: int>>"


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _local_start(text: str, low: int, at: int) -> int:
    """Where the run of local-part characters before ``at`` begins, but not before ``low``."""
    width = 64
    while True:
        part = text[max(low, at - width): at]
        rest = len(part.rstrip(LOCAL_PART))
        if rest or at - width <= low:
            return at - len(part) + rest
        width *= 4


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank, end) of all e-mail and network addresses, payment cards and international phone numbers."""
    found, free = [], 0
    for match in AT_DOMAIN.finditer(text) if "@" in text else ():
        start = _local_start(text, free, match.start())
        if start < match.start():
            free = match.end()
            found.append((start, EMAIL, free))
    for match in ADDRESS.finditer(text):
        if all(len(part) < 4 and int(part or "0") < 256 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append((match.start(), IP, match.end()))
    for match in CARD_DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if len(digits) < 20 and _luhn(digits):
            found.append((match.start(), CARD, match.end()))
    for match in PHONE_DIGITS.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), PHONE, match.end()))
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Base spans, and grouped numbers and capitalised names apart from these; sorted."""
    found = sorted(base_spans(text))
    taken = [(start, end) for start, _, end in found]
    for pattern, rank in ((GROUPED_DIGITS, NUMBER), (CAPITALS, NAME)):
        place = 0
        for match in pattern.finditer(text):
            while place < len(taken) and taken[place][1] <= match.start():
                place += 1
            apart = place == len(taken) or taken[place][0] >= match.end()
            if apart and (rank == NAME or 7 <= sum(map(str.isdigit, match[0])) <= 13):
                found.append((match.start(), rank, match.end()))
    return sorted(found)


def judge(text: str, start: int, rank: int, end: int) -> tuple[int, int]:
    """The labelers' votes (digits to base 3: 0 against, 1 none, 2 for) and the traits (bits) of a span."""
    span, before = text[start:end], text[max(0, start - BEFORE): start]
    words = re.split(r"[\x20.()-]+", span.strip("()"))
    cue, other = bool(FOR_CUE.search(before)), bool(AGAINST_CUE.search(before))
    calendar = rank == NUMBER and bool(re.fullmatch(r"(?:19|20)\d\d[.\x20-]\d\d[.\x20-]\d\d|\d\d[.\x20-]\d\d[.\x20-](?:19|20)\d\d", span))
    known = rank == NAME and words[0] in GIVEN_NAMES
    if rank == NUMBER:
        form = -1 if calendar or len(set(map(len, words))) == 1 else int(bool(re.fullmatch(r"\(?\d{3}\)?[\x20.-]\d{3}[\x20.-]\d{4}|\d{3}-\d{2}-\d{4}", span)))
    else:
        form = int(rank != NAME)
    listed = int(known) - (rank == NAME and bool(OTHER_NAMES & set(words)))
    votes = sum((vote + 1) * 3**i for i, vote in enumerate((form, listed, int(cue) - int(other))))
    traits = (cue, other, before.rstrip()[-1:] in (":", "=") if before else False, len(words) > 2, "(" in span, known, calendar)
    return votes, sum(bit << i for i, bit in enumerate(traits))


def label_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``labelled``: every candidate span of ``text`` with its votes and traits.

    Offsets count code points, ends are exclusive.  Null and empty texts have none.  All
    other columns and repeated rows stay; a column named labelled is replaced.  A name
    without a vote from any labeler is no candidate.
    """
    docs = docs.drop("labelled")
    schema = T.StructType([*docs.schema.fields, T.StructField("labelled", T._parse_datatype_string(SPANS))])
    names, undecided = ["start", "rank", "end", "votes", "traits"], sum(3**i for i in range(len(LABELERS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, sizes = [], [0]
            for text in pc.fill_null(batch.column("text"), "").to_pylist():
                judged = [(*span, *judge(text, *span)) for span in candidates(text)]
                rows += [r for r in judged if r[1] != NAME or r[3] != undecided]
                sizes.append(len(rows))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            each = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], names)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), each)], names=schema.names)

    return docs.mapInArrow(run, schema)


def estimate(rank: np.ndarray, votes: np.ndarray, count: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: the chance that each vote pattern means personal data, and the labelers' reliabilities.

    ``votes`` has a row of votes (0 against, 1 none, 2 for) for each pattern, ``count``
    how many spans share it.  A labeler's reliability is the share of its votes that are
    right; that it has no vote says nothing, as it may not know the kind.  Before any
    span is seen, votes are taken to be right four times out of five.
    """
    right, wrong = 8.0, 2.0
    reliability = np.full(votes.shape[1], right / (right + wrong))
    share = np.full(len(KINDS), 0.5)
    chance = np.full(len(count), 0.5)
    for _ in range(steps):
        odds = (votes - 1) @ np.log(reliability / (1 - reliability)) + np.log(share[rank] / (1 - share[rank]))
        before, chance = chance, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        agreed = count @ ((votes == 2) * chance[:, None] + (votes == 0) * (1 - chance[:, None]))
        reliability = (agreed + right) / (count @ (votes != 1) + right + wrong)
        share = (np.bincount(rank, count * chance, len(KINDS)) + 1) / (np.bincount(rank, count, len(KINDS)) + 2)
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance, reliability


def _features(rank: np.ndarray, traits: np.ndarray) -> np.ndarray:
    bits = traits[:, None] >> np.arange(len(TRAITS)) & 1
    return np.hstack([rank[:, None] == np.arange(len(KINDS)), bits]).astype(float)


def _regression(x: np.ndarray, chance: np.ndarray, count: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression on rows that are personal data with a given chance (Newton's method)."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (count * (chance - guess)) - weights
        bend = (x.T * (count * guess * (1 - guess))) @ x + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def learn_spans(labelled: DataFrame) -> list[float]:
    """How likely a span is personal data, for every kind and combination of traits; see ``keep_personal``.

    Learned from all spans of ``labelled``.  Without any, only base spans are likely.
    """
    spans = labelled.select(F.explode("labelled").alias("s")).groupBy("s.rank", "s.votes", "s.traits").agg(F.count("*").alias("n"))
    counted = np.array(spans.collect(), np.int64).reshape(-1, 4)  # bounded, as stated above
    counted = counted[np.lexsort(counted.T)]
    rank, votes, traits, count = counted.T
    chance, _ = estimate(rank, votes[:, None] // 3 ** np.arange(len(LABELERS)) % 3, count)
    every = np.arange(len(KINDS) << len(TRAITS))
    x = _features(every >> len(TRAITS), every % (1 << len(TRAITS)))
    likely = 1 / (1 + np.exp(-(x @ _regression(_features(rank, traits), chance, count))))
    likely[: len(BASE) << len(TRAITS)] = 1.0
    return likely.tolist() if len(count) else [float(r < len(BASE)) for r in every >> len(TRAITS)]


def keep_personal(labelled: DataFrame, likely: list[float], least: float = 0.5) -> DataFrame:
    """``labelled`` with ``personal``, an array of (start, rank, end), in place of its labelled spans.

    rank is the kind's place in KINDS.  Holds all base spans, and the others that are at
    least so likely.
    """
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in likely)), ",").cast("array<double>")
    sure = lambda s: F.get(table, F.shiftleft(s["rank"], len(TRAITS)) + s["traits"]) >= least
    spans = F.transform(F.filter("labelled", sure), lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    return labelled.withColumn("personal", spans).drop("labelled")


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: spans of each base format, a digest of their places, and the places of all personal data."""
    labelled = stored(label_spans(documents(spark, data_dir).select("doc_id", "text")).drop("text"), "labelled-spans")
    found = keep_personal(labelled, learn_spans(labelled))
    count = lambda rank: F.size(F.filter("personal", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE)],
        F.sha2(_listed(F.filter("personal", lambda s: s["rank"] < len(BASE))), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))
