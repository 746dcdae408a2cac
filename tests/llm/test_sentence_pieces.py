"""SentencePiece ids and texts against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shoplake.llm.common import session
from shoplake.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_and_decode_pieces, encode_pieces
from shoplake.llm.tokens import tokenizer_file

# Made up for the tests: spaces, signs of the model itself, scripts and characters outside the vocabulary.
PARTS = ["a", "b", "the", "ing", "'s", "▁", " ", "  ", "\n", "\t", "\r", "\0", "é", "́", "日", "😀", "<s>", "</s>", "<0x0A>", "　", "�", "!!"]
TEXTS = [None, "", " ", "  a  b \n", "word " * 3000, "q" * 3000, "日本" * 500, " " * 1001, "x\n\ny"]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_documents_equal_the_library(spark, model):
    library, rng = SentencePieceProcessor(model_file=model), random.Random(3)
    texts = TEXTS + ["".join(rng.choices(PARTS, k=rng.randrange(20))) for _ in range(3000)]
    rows = [(k, t, [k]) for k, t in enumerate(texts)] + [(None, "no id", None), (0, "same id", None)]
    docs = session(spark).createDataFrame(rows, "doc_id long, text string, ids array<int>").repartition(3)
    got = encode_and_decode_pieces(docs, model, checked=False).collect()
    assert sorted(map(str, got)) == sorted(map(str, decode_pieces(encode_pieces(docs, model), model).collect()))
    want = {(i, tuple(ids), library.decode(ids)) for i, t, _ in rows for ids in [library.encode(t or "")]}
    assert {(r.doc_id, tuple(r.ids), r.text) for r in got} == want
    assert len(got) == len(rows)
    assert encode_pieces(docs.limit(0), model).collect() == []


def test_any_ids_decode_like_the_library(model):
    encoder, rng = PieceEncoder(model), random.Random(5)
    for _ in range(5000):
        ids = [rng.randrange(rng.choice([3, 300, 32000])) for _ in range(rng.randrange(8))]
        assert encoder.decode(ids) == encoder.model.decode(ids)
        plain = encoder.decode_plain(pa.array([[], ids, ids], pa.list_(pa.int32())).slice(1))
        assert plain is None or plain.to_pylist() == [encoder.decode(ids)] * 2


def test_a_differing_chunk_stops_a_checked_run(model):
    encoder = PieceEncoder(model)
    assert len(list(encoder.encode(["right and wrong", " ", ""], checked=True))) == 3
    merged = encoder.merged
    encoder.merged = lambda chunk: [*chunk] if chunk == "▁amiss" else merged(chunk)
    assert list(encoder.encode(["right and wrong"], checked=True))
    with pytest.raises(ValueError, match="amiss"):
        list(encoder.encode(["right amiss"], checked=True))


def test_long_chunks_merge_like_short_ones(model):
    encoder, rng = PieceEncoder(model), random.Random(7)
    for _ in range(500):
        chunk = "".join(rng.choices("▁thein", k=rng.randrange(1, 90)))
        assert encoder.merged(chunk) == encoder.merged_long(chunk)
