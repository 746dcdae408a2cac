"""Byte-pair encoding and decoding of whole documents with a pair occurrence index."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.common import session
from shoplake.llm.tokens import BYTE_LEVEL_SPLIT, SPACE, byte_letters, tokenizer_file

_SPLIT = regex.compile(BYTE_LEVEL_SPLIT)
_CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: A task encodes about so many characters together, which keeps the index of pairs long.
BLOCK_CHARS = 20_000_000
#: Distinct chunks that are remembered from one block to the next at most.
CACHE_CHUNKS = 400_000
_DEAD = -1


class PairIndexBpe:
    """Encodes all distinct words of a block at once.

    An index maps each mergeable pair to all its positions in the block. The active
    pair of lowest rank is merged at all of them, which ends its list and adds the
    positions of the pairs that it forms to theirs, until no list is left.
    """

    def __init__(self, path: str) -> None:
        self._known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in letters.items()}
        self.first = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.piece = [b""] * self.size
        for token, i in vocab.items():
            self.piece[i] = token.encode() if token in self.special else bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.piece[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        keys = self.left * self.size + self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it has none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.by_key[at], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, by ascending rank over all words together."""
        if not words:
            return []
        # one dead cell before, between and after the words keeps them apart
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)
        starts = np.cumsum(lengths + 1) - lengths
        symbol = self.first[raw]
        symbol[0] = _DEAD
        symbol[starts + lengths] = _DEAD
        place = np.int32 if len(raw) < 1 << 31 else np.int64
        after = np.arange(1, len(raw) + 1, dtype=place)
        after[-1] = len(raw) - 1
        before = np.arange(-1, len(raw) - 1, dtype=place)
        before[0] = 0
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self._ranks(symbol[places], symbol[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, part in zip(ranks[np.r_[0, cuts]].tolist(), np.split(places, cuts), strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(part)

        for start in range(0, len(raw), 1 << 20):
            add(np.arange(start, min(start + (1 << 20), len(raw)), dtype=place))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if len(at) > 1:
                at = np.unique(at)
                if left == right:  # of overlapping pairs, the first, third and so on are merged
                    fresh = np.r_[True, after[at[:-1]] != at[1:]]
                    run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                    at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follower = after[gone]
            symbol[at], symbol[gone] = self.merged[rank], _DEAD
            after[at], before[follower] = follower, at
            add(np.concatenate([before[at], at]))
        ids = symbol.astype("<u4")
        alive = symbol != _DEAD
        counts = np.add.reduceat(alive, starts - 1)  # each word with the dead cell before it
        flat, ends = ids[alive].tobytes(), (np.cumsum(counts) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of whole texts; NULL is empty."""
        if len(self._known) > CACHE_CHUNKS:
            self._known.clear()
        new = set()
        for text in texts:
            new.update(_CHUNK.findall(text or ""))
        new = list(new.difference(self._known))
        self._known.update(zip(new, self._encode_chunks(new), strict=True))
        for text in texts:
            yield b"".join(map(self._known.__getitem__, _CHUNK.findall(text or "")))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        whole = "\n".join(chunks)
        special = any(token in whole for token in self.special)
        words: dict[str, None] = {}
        split: list[str | list[str]] = []  # a chunk of one word stands for itself
        for chunk in chunks:
            if special and self.marks.search(chunk):
                parts = []
                for part in self.marks.split(chunk):
                    parts += [part] if part in self.special else _SPLIT.findall(part)
            else:
                parts = _SPLIT.findall(chunk)
            if len(parts) == 1:
                words[chunk] = None
                split.append(chunk)
            else:
                words.update(dict.fromkeys(parts))
                split.append(parts)
        ids = dict(zip(words, self.encode_words([w.encode() for w in words]), strict=True))
        ids |= {token: np.array([i], dtype="<u4").tobytes() for token, i in self.special.items()}
        return [ids[x] if isinstance(x, str) else b"".join(map(ids.__getitem__, x)) for x in split]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; broken UTF-8 shows as U+FFFD."""
        pieces = map(self.piece.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(pieces).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def pair_index_bpe(path: str) -> PairIndexBpe:
    """One encoder for each Python worker and file."""
    return PairIndexBpe(path)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of whole documents, gathered to about ``BLOCK_CHARS``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        ids += batch.column("doc_id").to_pylist()
        more = batch.column("text").to_pylist()
        texts += more
        size += sum(len(t or "") for t in more)
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _encoded(bpe: PairIndexBpe, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of the documents in ``batches``."""
    for ids, texts in _blocks(batches):
        encoded = bpe.encode(texts)
        for k in range(0, len(ids), 500):
            some = ids[k : k + 500]
            columns = [pa.array(some, pa.int64()), pa.array([next(encoded) for _ in some], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])


def _decoded(bpe: PairIndexBpe, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` of ``doc_id`` and ``ids`` with the ``text`` that the ids stand for."""
    for batch in batches:
        texts = [bpe.decode(x or b"") for x in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of every whole text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit).

    ``tokenizer`` is the path of a byte-level tokenizer file, the same on all machines.
    A NULL or empty text has no ids; ids of rows may be NULL or repeat; other columns
    are ignored.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        lambda batches: _encoded(pair_index_bpe(tokenizer), batches), "doc_id long, ids binary"
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The texts of encoded documents: ``doc_id``, ``ids``, ``text``; NULL ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(pair_index_bpe(tokenizer), batches), "doc_id long, ids binary, text string"
    )


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """:func:`decode_documents` of :func:`encode_documents`, by one Python worker a task instead of two."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = pair_index_bpe(tokenizer)
        return _decoded(bpe, _encoded(bpe, batches))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        both, "doc_id long, ids binary, text string"
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    return encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json")).selectExpr(
        "doc_id",
        "cast(length(ids) / 4 as bigint) n_tokens",
        "sha2(ids, 256) ids_sha256",
        "sha2(cast(text as binary), 256) decoded_sha256",
    )
