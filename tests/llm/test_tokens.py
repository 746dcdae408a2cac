"""Tokenization and packing against the tokenizers library and plain versions."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.bin_completion import best_fit, complete_bins, lower_bound, pack_documents
from shoplake.llm.bpe import decode_documents, encode_and_decode, encode_documents
from shoplake.llm.common import session
from shoplake.llm.token_matrix import OPEN_ROWS, best_fit_rows, settled, token_matrix
from shoplake.llm.tokens import rank_encoder, tokenizer_file

# Made up for the tests: white space, contractions, marks and scripts that are easy to split wrongly.
TEXTS = [
    None, "", " ", "  a  b\n\n  c \n", "it's we'll'll I'D 12 34x", "aaaaaaaaaaa aaa aaaa", "x<|endoftext|>y <|endoftext|>  z",
    "\x1ca\x1cb ,\x1c,", "é́ é ,́ ﬁ Ǆ İI ΑΣ ς", "​日本語 한국어 👩‍👩‍👧", "\xa0\xa0 a\x85b", "'s 's don't,", "a\x01b \x01 c", "a　b",
    "<|ENDOFTEXT|>", "a <|EndOfText|>b C", "A <|endoftext|>B <|startoftext|>", "foo,bar. Foo, FOO! x²,", "word " * 5000, "q" * 3000,
]


def library(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frame(spark, texts):
    rows = [(k, t, k) for k, t in enumerate(texts)]
    return session(spark).createDataFrame(rows, "doc_id long, text string, length long").repartition(3)


def test_pair_index_equals_the_library(spark):
    path, tokenizer = tokenizer_file("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    got = encode_and_decode(frame(spark, TEXTS), path).collect()
    assert got == decode_documents(encode_documents(frame(spark, TEXTS), path), path).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == tokenizer.decode(ids, skip_special_tokens=False) == (TEXTS[r.doc_id] or "")


def test_packed_pieces_rebuild_each_document(spark):
    tokenizer, size = library("word_bpe_49k.json"), 64
    texts = TEXTS + TEXTS[3:9] * 4
    got = pack_documents(frame(spark, texts), tokenizer_file("word_bpe_49k.json"), size).collect()
    pieces = {(r.doc_id, r.piece): r for r in got}
    total = 0
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        total += len(ids)
        for piece, at in enumerate(range(0, len(ids), size)):
            r, part = pieces.pop((doc, piece)), ids[at : at + size]
            assert (r.start, r.length, r.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= -(-total // size) + 1
    assert pack_documents(frame(spark, TEXTS).limit(0), tokenizer_file("word_bpe_49k.json"), size).collect() == []


def fewest_bins(lengths, size):
    """The least number of bins, by trying every place for every piece."""
    best = [len(lengths)]

    def place(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(lengths):
            best[0] = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= lengths[k]}.values():
            place(k + 1, [*rooms[:i], rooms[i] - lengths[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, size - lengths[k]])

    place(0, [])
    return best[0]


@pytest.mark.parametrize("seed", range(40))
def test_bin_completion_is_complete_and_near_the_optimum(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 30])
    lengths = sorted((rng.randint(1, size) for _ in range(rng.randint(0, 11))), reverse=True)
    counts = np.bincount(lengths, minlength=size + 1) if lengths else np.zeros(size + 1, dtype=np.int64)
    fewest = fewest_bins(lengths, size)
    assert lower_bound(counts) <= fewest
    for plan in (best_fit(counts), complete_bins(counts)):
        assert sorted((x for filling, n in plan for x in filling * n), reverse=True) == lengths
        assert all(sum(filling) <= size for filling, _ in plan)
    assert sum(n for _, n in plan) <= fewest


def test_bin_completion_tries_fillings_of_several_short_pieces():
    counts = np.bincount([11, 9, 9, 6, 3, 2, 2], minlength=22)
    assert sum(n for _, n in best_fit(counts)) == 3
    assert sum(n for _, n in complete_bins(counts)) == 2


def test_segment_tree_fits_as_tightly_as_a_plain_search():
    rng = random.Random(2)
    for _ in range(200):
        width = rng.randint(1, 40)
        lengths = [rng.randint(1, width) for _ in range(rng.randint(0, 60))]
        rows, rooms = best_fit_rows(lengths, width), []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else width) - length)
        assert sorted(k for row in rows for k in row) == list(range(len(lengths)))
        assert sorted(width - sum(lengths[k] for k in row) for row in rows) == sorted(rooms)


def test_matrix_rows_rebuild_each_document(spark):
    path, width = tokenizer_file("byte_bpe_50k.tiktoken"), 128
    encoder, found = rank_encoder(path), {}
    for r in token_matrix(frame(spark, TEXTS), path, width).collect():
        ids = np.frombuffer(r.input_ids, "<u2")
        assert len(ids) == width and r.cu_seqlens[0] == 0
        assert r.position_resets == [b for b in r.cu_seqlens if b < width]
        assert (ids[r.cu_seqlens[-1] :] == 50256).all()
        for doc, at, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            found[doc, at] = ids[a:b].tolist()
    for doc, text in enumerate(TEXTS):
        whole = [i for (_, _), part in sorted((k, v) for k, v in found.items() if k[0] == doc) for i in part]
        assert whole == [*encoder.encode_ordinary(text or ""), 50256]


def test_matrix_rows_are_filled_across_batches(spark):
    docs = frame(spark, ["a"] * 640).coalesce(1)  # two ids each
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = token_matrix(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 128).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    assert [r.cu_seqlens[-1] for r in rows] == [128] * 10


def test_rows_that_nothing_fills_do_not_pile_up():
    lengths = [1100] * 3000 + [2048, 900, 40]
    done, waiting = settled(best_fit_rows(lengths, 2048), lengths, 2048)
    assert sorted(k for row in done + waiting for k in row) == list(range(len(lengths)))
    assert len(waiting) == OPEN_ROWS and all(row == [row[0]] and lengths[row[0]] == 1100 for row in waiting)
    assert settled([[0]], [5], 8) == ([], [[0]])
