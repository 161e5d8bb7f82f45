"""Piece ids and texts against the sentencepiece library, and the character map against its normaliser."""

import os

from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from furrow.llm.pieces import MODEL, CharacterMap, decode_pieces, encode_pieces

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

# texts invented for the test
TEXTS = ["The quick fox.\nNext  line ", "", None, " ", "   ", " lead", "trail ", "a▁b ▁", "日本語 🙂 Éçole\t12345", "x\x00y </s> <unk> <0x41>", "long words " * 4000, "\n", "  two  spaces   each "]


def test_ids_texts_and_source_ranges(spark):
    processor = SentencePieceProcessor(model_file=MODEL_FILE)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids int")
    encoded = encode_pieces(docs, MODEL_FILE)
    decoded = {r.doc_id: r.decoded for r in decode_pieces(encoded, MODEL_FILE).collect()}
    for r in encoded.collect():
        text = TEXTS[r.doc_id] or ""
        want = [*processor.encode(text), processor.eos_id()]
        assert r.ids == want
        assert decoded[r.doc_id] == processor.decode(want)
        source = text.encode()
        assert [*r.ends[:-1], r.starts[-1]] == [*r.starts[1:], len(source)][: len(r.ids)] if text else r.ends == [0]
        for k, (i, a, b) in enumerate(zip(r.ids[:-1], r.starts, r.ends)):
            if not processor.is_byte(i) and "▁" not in text:
                piece = processor.id_to_piece(i).replace("▁", " ")
                assert source[a:b].decode() == (piece if k else piece[1:])


def test_character_map_matches_the_library():
    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = model_format.ModelProto()
    model.ParseFromString(normalizer.serialized_model_proto())
    normalise = CharacterMap(model.normalizer_spec.precompiled_charsmap, merge_spaces=True)
    for text in ["ＡＢＣ ﬁ é  ①", "plain", "", "  a \t b  ", "ẹ́ ㌔ Å", "ｶﾞ ½ …​ x", "　"]:
        want, offsets = normalizer.normalize(text, with_offsets=True)
        got, origin = normalise(text)
        assert ("▁" + got.replace(" ", "▁") if got else "") == want
        first = [len(got[:i].encode()) for i in range(len(got) + 1)]
        assert [len(text.encode()[: origin[i]].decode()) for i in first[:-1]] == list(offsets[1:-1]) if got else True
