"""Near-copies by ProbMinHash over weighted word shingles.

A text is the multiset of its runs of five words, a run's weight being how often
it occurs.  The probability Jaccard similarity of two texts is the chance that
their signatures agree in one register: sum over common shingles d of
1 / sum over all shingles e of max(x[e] / x[d], y[e] / y[d]).  For texts that
repeat no shingle this is the ordinary Jaccard similarity of their shingle sets.

Each shingle sends a Poisson process of arrivals at a rate equal to its weight,
and each arrival goes to a random register, which keeps the earliest.  A shingle
stops as soon as its next arrival is later than all registers of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.components import components, nearby_lowest
from furrow.llm.storage import documents, stored
from furrow.llm.wordhash import BASE, mix, run_hashes, slices, words_of

SHINGLE = 5
SIMILARITY = 0.8
#: 16 bands of 4 registers: a pair at 0.8 meets in some band with probability 0.9998.
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
#: Texts compared at once, where a band holds texts that are still apart.
BLOCK = 512


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, weight) of each distinct shingle, by row and hash; 1 to 4 words are one shingle."""
    words = words_of(column)
    size = np.diff(words.first)
    last = np.repeat(words.first[1:], size)
    at = np.arange(len(last))
    row = np.repeat(np.arange(len(size)), size)
    whole = (at + SHINGLE <= last) | (at == words.first[row])
    at, row, last = at[whole], row[whole], last[whole]
    value = run_hashes(words.hashes, at, np.minimum(at + SHINGLE, last))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (value[1:] != value[:-1])]) if len(row) else row
    return row[new], value[new], np.diff(np.r_[new, len(row)])


def signatures(rows: int, row: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """ProbMinHash signatures, one line of REGISTERS shingle hashes per row; zeros for rows without shingles."""
    earliest = np.full(rows * REGISTERS, np.inf)
    winner = np.zeros(rows * REGISTERS, np.uint64)
    time = np.zeros(len(row))
    step = 0
    while len(row):
        step += 1
        draw = mix(value + np.uint64(step * BASE % (1 << 64)))
        time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weight
        register = row * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = time == earliest[register]
        winner[register[won]] = value[won]
        more = time < earliest.reshape(rows, REGISTERS).max(axis=1)[row]
        row, value, weight, time = row[more], value[more], weight[more], time[more]
    return winner.reshape(rows, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's band hashes; a row without words has none."""
    for batch in slices(batches):
        row, value, weight = shingles(batch.column("text"))
        kept, row = np.unique(row, return_inverse=True)
        lines = signatures(len(kept), row, value, weight)
        starts = np.arange(0, lines.size, ROWS)
        bands = run_hashes(lines.ravel(), starts, starts + ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(kept))
        cuts = np.zeros(batch.num_rows + 1, np.int32)
        cuts[kept + 1] = BANDS
        bands = pa.ListArray.from_arrays(np.cumsum(cuts, dtype=np.int32), bands.view(np.int64))
        yield pa.record_batch([batch.column("node"), batch.column("tag"), bands], names=["node", "tag", "bands"])


def similarity(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted shingle sets (sorted hashes, weights)."""
    common, i, j = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    a, b = x[1][i].astype(float), y[1][j].astype(float)
    order = np.argsort(a / b, kind="stable")
    a, b = a[order], b[order]
    ratio = a / b
    # shingles with a larger or equal ratio count by x, the others by y; those of one side only always by that side
    from_ = np.searchsorted(ratio, ratio, "left")
    above = x[1].sum() - np.r_[0, np.cumsum(a)][from_]
    below = y[1].sum() - b.sum() + np.r_[0, np.cumsum(b)][from_]
    return float((1 / (above / a + below / b)).sum())


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sides = []
        for name in ("text", "other_text"):
            row, value, weight = shingles(batch.column(name))
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            sides.append([(value[lo:hi], weight[lo:hi]) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)])
        score = pa.array([similarity(x, y) for x, y in zip(*sides, strict=True)], pa.float64())
        yield pa.record_batch([batch.column("a"), batch.column("b"), score], names=["a", "b", "similarity"])


NODE = "struct<no_id: boolean, doc_id: bigint, text_key: bigint>"


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough."""
    pairs = pairs.join(texts.select(F.col("node").alias("a"), "text"), "a")
    pairs = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("other_text")), "b")
    scored = pairs.select("a", "b", "text", "other_text").mapInArrow(_verified, f"a {NODE}, b {NODE}, similarity double")
    return stored(scored.where(F.col("similarity") >= SIMILARITY).select("a", "b"), "links")


def _shares(row: np.ndarray, column: np.ndarray, weight: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """A dense matrix of weights; ``row`` and ``column`` say where each one belongs."""
    out = np.zeros((rows, columns), np.float32)
    out[row, column] = weight
    return out


def _candidates(left: list, right: list) -> np.ndarray:
    """Index pairs whose similarity can reach the threshold.

    With c and d the shares of their weight that two texts have in common, the
    similarity is at most c * d / (c + d - c * d), and equal to it where no shingle repeats.
    The shares are matrix products over the shingles that occur on both sides.
    """
    sides = []
    for texts in (left, right):
        size = [len(v) for v, _ in texts]
        sides.append((np.repeat(np.arange(len(texts)), size), np.concatenate([v for v, _ in texts]), np.concatenate([w / w.sum() for _, w in texts])))
    common = np.intersect1d(sides[0][1], sides[1][1])
    c, d = np.zeros((2, len(left), len(right)), np.float32)
    for lo in range(0, len(common), 4096):
        part = common[lo: lo + 4096]
        (x, has_x), (y, has_y) = [
            (_shares(row[k], at[k], weight[k], n, len(part)), _shares(row[k], at[k], 1, n, len(part)))
            for (row, value, weight), n in zip(sides, (len(left), len(right)), strict=True)
            for at in [np.minimum(np.searchsorted(part, value), len(part) - 1)] for k in [part[at] == value]]
        c += x @ has_y.T
        d += has_x @ y.T
    return np.argwhere(c * d >= (SIMILARITY - 1e-4) * (c + d - c * d) - 1e-9)


def _across(group: pa.Table) -> pa.Table:
    """Links between the two blocks of texts in ``group``, as many as join what they can join.

    Works on components, so that two texts already joined are not compared.
    """
    batch = group.combine_chunks()
    row, value, weight = shingles(batch.column("text").combine_chunks() if batch.num_rows else pa.array([], pa.string()))
    cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
    sets = [(value[lo:hi], weight[lo:hi]) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
    side = batch.column("side").to_numpy()
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)  # side 2: a block against itself
    name = np.unique(batch.column("component_key").to_numpy(), return_inverse=True)[1]
    a, b = [], []
    if len(left) and len(right):
        for i, j in _candidates([sets[k] for k in left], [sets[k] for k in right]):
            i, j = left[i], right[j]
            if name[i] != name[j] and similarity(sets[i], sets[j]) >= SIMILARITY:
                name[name == name[i]] = name[j]
                a.append(i)
                b.append(j)
    node = batch.column("node")
    return pa.table({"a": node.take(pa.array(a, pa.int64())), "b": node.take(pa.array(b, pa.int64()))})


def _links_across(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of a band (band, node, component) that lie in different components.

    Each band is cut into blocks of about BLOCK texts: large components into blocks
    of their own, small ones pooled.  Every two blocks that can hold different
    components meet in one task, which returns links only, never the pairs.
    """
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("size"))
    pool = F.when(F.col("size") >= BLOCK, F.col("component"))
    sizes = stored(sizes.select("band", "component", pool.alias("pool"), "size"), "component-sizes")
    pools = stored(sizes.groupBy("band", "pool").agg(F.ceil(F.sum("size") / BLOCK).alias("blocks")), "pools")
    placed = members.join(sizes.drop("size"), ["band", "component"])
    part = pools.select("band", F.col("pool").alias("pool_"), "blocks")
    placed = placed.join(part.withColumnRenamed("band", "band_"), (F.col("band") == F.col("band_")) & F.col("pool").eqNullSafe(F.col("pool_")))
    block = F.struct("pool", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("part"))
    placed = stored(placed.select("band", "node", F.xxhash64("component").alias("component_key"), block.alias("block")), "blocks")
    block = pools.select("band", "pool", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part")).select("band", F.struct("pool", F.col("part").cast("bigint").alias("part")).alias("block"))
    meeting = block.join(block.select("band", F.col("block").alias("other")), "band").where("block <= other and (block.pool is null or not block.pool <=> other.pool)")
    meeting = stored(meeting.select("band", "block", "other", F.xxhash64("band", "block", "other").alias("meeting")), "block-pairs")
    itself = F.col("block") == F.col("other")
    seats = meeting.select("band", "block", "meeting", F.when(itself, 2).otherwise(0).alias("side")).unionByName(
        meeting.where(~itself).select("band", F.col("other").alias("block"), "meeting", F.lit(1).alias("side")))
    seated = stored(placed.join(seats, ["band", "block"]).select("meeting", "side", "node", "component_key"), "seats")
    return stored(seated.join(texts, "node").groupBy("meeting").applyInArrow(_across, f"a {NODE}, b {NODE}"), "links")


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_id, is_first) of every row: texts linked by a similarity of 0.8 or more share a class.

    Links chain, and a class is named by its smallest doc_id.  Equal texts always
    share a class, also null or wordless ones; apart from that, texts without words
    have no near-copies.  Texts of one to four words are one shingle.  A class whose
    rows all lack a doc_id has a null class_id.  text_key tells rows of a repeated
    doc_id apart.  is_first marks one text of each class, under one doc_id: the
    smallest doc_id, and there the smallest text_key.

    Equal texts count once.  The texts of a band are first compared with the most
    central of them only, which joins most of a large group without pairing it up.
    Groups that still meet in a band after that are compared block by block.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    texts = docs.select(key.alias("node"), F.hash("text").alias("tag"), "text")
    rows = stored(texts.mapInArrow(_bands, f"node {NODE}, tag int, bands array<bigint>"), "signatures")
    same_text = [F.col("node.text_key").alias("text_key"), "tag"]
    copies = stored(rows.groupBy(*same_text).agg(F.min("node").alias("first")), "copies")

    members = rows.join(copies.select(F.col("first").alias("node")), "node", "left_semi").select("node", F.explode("bands").alias("band"))
    members = stored(members, "members")
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band", "size"), "bands")
    members = stored(members.join(sizes, "band"), "shared-bands")
    texts = stored(texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "text").dropDuplicates(["node"]), "candidates")
    # the text that meets most others stands in the middle of its group
    central = stored(members.groupBy("node").agg(F.sum("size").alias("met")), "met")
    centres = stored(members.join(central, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("centre")).select("band", F.col("centre.node").alias("centre")), "centres")
    pairs = members.join(centres, "band").where("node != centre").select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    links = _links(stored(pairs, "pairs"), texts)
    groups = stored(nearby_lowest(links), "groups")

    apart = stored(members.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")), "members")
    mixed = stored(apart.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band"), "mixed-bands")
    more = _links_across(stored(apart.join(mixed, "band"), "apart"), texts)
    classes = stored(components(links.unionByName(more)), "classes")

    named = stored(copies.join(classes, copies["first"] == classes["node"], "left").select("text_key", "tag", F.coalesce("component", "first").alias("class_node")), "class-names")
    named = rows.select("node", *same_text).join(named, ["text_key", "tag"])
    return named.select("node.doc_id", "text_key", F.col("class_node.doc_id").alias("class_id"), F.col("node").eqNullSafe(F.col("class_node")).alias("is_first"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-copies, named by the class's smallest doc_id."""
    return near_copies(documents(spark, data_dir)).select("doc_id", "class_id")
