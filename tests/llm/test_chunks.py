"""The chunk encoder: right ids whatever it remembers, and bounded memory."""

from furrow.llm.chunks import ChunkEncoder


def test_ids_stay_right_when_rare_chunks_make_room():
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        return [[ord(c) for c in x] for x in chunks]

    encoder = ChunkEncoder(encode, limit=8)
    for n in range(50):
        chunks = ["often", "often", "", f"rare{n}", f"once{n}", "often"]
        ids, counts = encoder(chunks)
        assert ids.tolist() == [ord(c) for x in chunks for c in x]
        assert counts.tolist() == [len(x) for x in chunks]
        assert len(encoder.index) <= 8
    assert asked.count("often") == 1


def test_more_chunks_at_once_than_are_remembered():
    encoder = ChunkEncoder(lambda chunks: [[len(x)] * 2 for x in chunks], limit=4)
    for _ in range(3):
        chunks = ["x" * n for n in range(30)]
        assert encoder(chunks)[0].tolist() == [n for n in range(30) for _ in range(2)]
    assert encoder([])[0].tolist() == []
