"""SentencePiece ids with the source bytes behind every piece.

A text is first normalised through the model's compiled character map: a trie of
source strings, of which the longest that matches at a position is replaced.  Each
normalised byte remembers where its source began, so every piece maps back to a
byte range of the original text, whatever the map has changed, joined or dropped.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from furrow.llm.chunks import ChunkEncoder, row_offsets
from furrow.llm.storage import documents
from furrow.llm.wordhash import slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
SEGMENT = re.compile(" +[^ ]*")
ENCODED = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"


class CharacterMap:
    """Longest-prefix replacement with source alignment.

    ``compiled`` is the model's map: the size of a double-array trie, the trie
    itself, and the NUL-terminated replacements that its values point to.
    """

    def __init__(self, compiled: bytes, merge_spaces: bool):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]
        self.merge_spaces = merge_spaces

    def _longest(self, source: bytes, at: int) -> tuple[int, int]:
        """(length, replacement) of the longest entry that ``source`` continues with at ``at``; (0, 0) if none."""
        found = (0, 0)
        unit = self.trie[0]
        node = (unit >> 10) << ((unit & 0x200) >> 6)
        for end in range(at, len(source)):
            node ^= source[end]
            unit = self.trie[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit & 0x100:
                found = (end + 1 - at, self.trie[node] & 0x7FFFFFFF)
        return found

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and the source offset of each of its bytes and of its end (None: all equal)."""
        if not self.trie and not self.merge_spaces and SPACE not in text:
            return text, None
        source, at = text.encode(), 0
        out, origin = bytearray(), []
        while at < len(source):
            length, value = self._longest(source, at) if self.trie else (0, 0)
            if length:
                new = self.replacements[value: self.replacements.index(b"\0", value)]
            else:
                length = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                new = source[at: at + length]
            new = new.replace(SPACE.encode(), b" ")
            if self.merge_spaces and (not out or out.endswith(b" ")):
                new = new.lstrip(b" ")
            out += new
            origin += [at] * len(new)
            at += length
        if self.merge_spaces:
            while out.endswith(b" "):
                out.pop()
                at = origin.pop()
        return out.decode(), np.array([*origin, at], np.int32)


@dataclass
class PieceModel:
    """A BPE model with byte fallback that puts a space before the text and never joins across a word's end."""

    normalise: CharacterMap
    encode: ChunkEncoder
    widths: np.ndarray  # normalised bytes behind each id
    end_id: int


def _segments(text: str) -> list[str]:
    """The parts that start at each run of spaces, without their first space; a space goes before the text."""
    if not text:
        return []
    text = " " + text
    return [s[1:] for s in SEGMENT.findall(text)] if "  " in text else text[1:].split(" ")


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    model = model_format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    normalise = CharacterMap(rules.precompiled_charsmap, rules.remove_extra_whitespaces)
    pieces = [p.piece for p in model.pieces]
    if not (model.trainer_spec.byte_fallback and rules.add_dummy_prefix and rules.escape_whitespaces) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError("only models with byte fallback, a space before the text and spaces at the start of pieces are supported")
    rules.precompiled_charsmap, rules.remove_extra_whitespaces = b"", False  # texts come normalised
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    space = processor.piece_to_id(SPACE)

    def encode(segments: list[str]) -> list[list[int]]:
        return [ids if segment else [space] for segment, ids in zip(segments, processor.encode(segments, num_threads=1), strict=True)]

    kinds = model_format.ModelProto.SentencePiece
    widths = [{kinds.BYTE: 1, kinds.CONTROL: 0}.get(p.type, len(p.piece.replace(SPACE, " ").encode())) for p in model.pieces]
    return PieceModel(normalise, ChunkEncoder(encode), np.array(widths), processor.eos_id())


def _encoder(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in slices(batches):
            texts = [model.normalise(t or "") for t in batch.column("text").to_pylist()]
            segments = [_segments(t) for t, _ in texts]
            ids, counts = model.encode([s for x in segments for s in x])
            cuts = row_offsets(counts, [len(x) for x in segments])
            reach = np.r_[0, np.cumsum(model.widths[ids])]
            ends = reach[1:] - np.repeat(reach[cuts[:-1]] + 1, np.diff(cuts))  # the space before the text has no source
            starts = np.maximum(ends - model.widths[ids], 0)
            sizes = np.zeros(len(texts), np.int64)
            for i, (text, origin) in enumerate(texts):
                part = slice(cuts[i], cuts[i + 1])
                if origin is None:
                    sizes[i] = ends[cuts[i + 1] - 1] if text else 0
                else:
                    starts[part], ends[part], sizes[i] = origin[starts[part]], origin[ends[part]], origin[-1]
            offsets = pa.array((cuts + np.arange(len(cuts))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.insert(x, cuts[1:], last).astype(np.int32))) for x, last in ((ids, model.end_id), (starts, sizes), (ends, sizes))]
            yield pa.record_batch([batch.column("doc_id"), *lists], names=["doc_id", "ids", "starts", "ends"])

    return run


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, starts, ends): each text's piece ids and an end id, with their UTF-8 byte ranges in it.

    A piece of a null or empty text: the end id alone.  Pieces of a character that
    was split into bytes, or replaced by several, share its source range's bounds.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_encoder(model), ENCODED)


def _decoder(path: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_file=path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                ids = part.column("ids")
                flat, cuts = ids.values.to_numpy(), ids.offsets.to_numpy()
                texts = [processor.decode(flat[a:b].tolist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch([*[part.column(c) for c in names], pa.array(texts, pa.string())], names=[*names, "decoded"])

    return run


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded): the text that the ids of each row stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(model, ["doc_id", "ids"]), "doc_id bigint, ids array<int>, decoded string")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of ids, and SHA-256 digests of the ids and of the text decoded from them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode_pieces(encode_pieces(documents(spark, data_dir), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
