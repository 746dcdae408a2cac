"""SentencePiece encoding and decoding of whole documents by a score-ordered agenda."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import batched, groupby, islice
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from shoplake.llm.common import session
from shoplake.llm.tokens import text_groups, tokenizer_file

#: The sign that stands for a space.
SPACE = "▁"
NUMBERS = r"\d_²³¹¼-¾"
LETTER = re.compile(rf"[^\W{NUMBERS}]")
LETTERS_OR_SIGNS = rf"{SPACE}*{LETTER.pattern}+|{SPACE}*(?:[^\w{SPACE}]|[{NUMBERS}])+|{SPACE}+"
#: Distinct chunks that a Python worker remembers before it starts afresh.
CACHE_CHUNKS = 1_500_000
#: Chunks of more characters are merged with a heap.
LONG_CHUNK = 100
#: The cost of joining what no piece joins.
NEVER = float("inf")

# A broken byte is replaced on its own.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceEncoder(dict):
    """Ids of a vocabulary whose pieces arise by merging neighbours (model type BPE).

    It is a table of chunks of normalised text and their ids as bytes, which a chunk
    enters when it is first looked up. A text is cut before each run of spaces, and between
    letters and signs if no piece has both. A new chunk with signs is cut further between
    characters that no piece has side by side.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.model = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(map(model.is_unused, plain)) or sum(map(model.is_byte, range(size))) != 256:
            raise ValueError(f"{path} has unused pieces or lacks some bytes")
        pieces = {model.id_to_piece(i): i for i in plain}
        in_bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {piece: pack("<I", i) for piece, i in pieces.items()}
        self.byte_ids = [pack("<I", i) for i in in_bytes]
        self.cost = {piece: -model.get_score(i) for piece, i in pieces.items()}
        self.joined = {piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)}
        if any("\n" in pair or pair != SPACE * 2 and pair[1] == SPACE for pair in self.joined):
            raise ValueError(f"{path} has pieces that reach across line breaks or beyond a word")
        mixed = any(bool(LETTER.match(a)) != bool(LETTER.match(b)) for a, b in self.joined if a != SPACE)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if mixed else LETTERS_OR_SIGNS)
        self.surface = [b""] * size
        for piece, i in pieces.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(in_bytes):
            self.surface[i] = bytes([byte])
        self.surface[model.unk_id()] = " ⁇ ".encode()
        self.controls = {i for i in range(size) if model.is_control(i)}
        self.is_control = np.array([i in self.controls for i in range(size)])
        # all surfaces, and all again as they are at the start of a text
        opening = [x[model.id_to_piece(i).startswith(SPACE) :] for i, x in enumerate(self.surface)]
        self.surfaces = pa.array(self.surface + opening, pa.binary())

    def __missing__(self, chunk: str) -> bytes:
        joined, cuts = self.joined, []
        if not chunk[1:].isalpha():  # words are seldom cut
            cuts = [k for k, pair in enumerate(map(add, chunk, chunk[1:]), 1) if pair not in joined]
        if cuts:
            found = b"".join([self[chunk[a:b]] for a, b in zip([0, *cuts], [*cuts, None], strict=True)])
        else:
            known = self.ids.get
            found = b"".join([known(symbol) or self.spelt(symbol) for symbol in self.merged(chunk)])
        self[chunk] = found
        return found

    def spelt(self, symbol: str) -> bytes:
        """The ids of the bytes of a character that is no piece."""
        return b"".join(map(self.byte_ids.__getitem__, symbol.encode()))

    def merged(self, chunk: str) -> list[str]:
        """The symbols left when no neighbours form a piece any more.

        The agenda holds the cost of joining each symbol to the next. The cheapest are
        merged first, the leftmost of equals.
        """
        if len(chunk) > LONG_CHUNK:
            return self.merged_long(chunk)
        symbols, cost = [*chunk], self.cost.get
        agenda = [cost(pair, NEVER) for pair in map(add, chunk, chunk[1:])]
        while agenda and (lowest := min(agenda)) != NEVER:
            k = agenda.index(lowest)
            symbols[k] += symbols.pop(k + 1)
            del agenda[k]
            if k:
                agenda[k - 1] = cost(symbols[k - 1] + symbols[k], NEVER)
            if k < len(agenda):
                agenda[k] = cost(symbols[k] + symbols[k + 1], NEVER)
        return symbols

    def merged_long(self, chunk: str) -> list[str]:
        """:meth:`merged` with a heap for the agenda, whose work hardly grows faster than the chunk.

        An entry is a cost, a place and a joint length; one whose symbols have changed since
        no longer has their joint length.
        """
        end, cost = len(chunk), self.cost
        symbols = [*chunk, ""]
        before, after = list(range(-1, end)), list(range(1, end + 2))
        pairs = ((cost.get(chunk[k : k + 2]), k) for k in range(end - 1))
        agenda = [(c, k, 2) for c, k in pairs if c is not None]
        heapify(agenda)
        while agenda:
            _, left, length = heappop(agenda)
            right = after[left]
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            follower = after[left] = after[right]
            before[follower] = left
            for a, b in ((before[left], left), (left, follower)):
                if a >= 0 and b < end:
                    joint = symbols[a] + symbols[b]
                    if joint in cost:
                        heappush(agenda, (cost[joint], a, len(joint)))
        return [s for s in symbols if s]

    def encode(self, texts: list[str], checked: bool = False) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of whole texts; ``checked`` compares them with the library's."""
        if len(self) > CACHE_CHUNKS:
            self.clear()
        known = len(self)
        found = [b"".join(map(self.__getitem__, self.chunks.findall(self.model.normalize(text)))) for text in texts]
        if checked:
            self.check(list(islice(self, known, None)))
        return iter(found)

    def check(self, chunks: list[str]) -> None:
        """Encode chunks by the library, many in one text with a line break before each, and compare the ids."""
        line_break = self["\n"]
        for group in batched(chunks, 200):
            text = "".join(["\n" + chunk for chunk in group])
            wanted = self.model.encode_as_numpy(text).astype("<u4").tobytes()
            if wanted != self[SPACE] + line_break + line_break.join(map(self.__getitem__, group)):
                raise ValueError(f"the library gives other ids for one of {group}")

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space put before every text."""
        # a control sign ends a character's bytes
        runs = (run for control, run in groupby(ids, self.controls.__contains__) if not control)
        text = "".join(b"".join(map(self.surface.__getitem__, run)).decode("utf-8", errors="each_byte") for run in runs)
        first = next((i for i in ids if i not in self.controls), 0)
        return text[1:] if self.model.id_to_piece(first).startswith(SPACE) else text


    def decode_plain(self, ids: pa.ListArray) -> pa.Array | None:
        """:meth:`decode` of many ids at once, or None if they hold control signs, broken characters or NULL."""
        offsets = ids.offsets.to_numpy()
        values = ids.values.to_numpy()[offsets[0] : offsets[-1]].copy()
        if ids.null_count or self.is_control[values].any():
            return None
        offsets = offsets - offsets[0]
        values[offsets[:-1][np.diff(offsets) > 0]] += len(self.surface)  # each text's first id
        try:
            return pc.binary_join(pa.ListArray.from_arrays(offsets, self.surfaces.take(pa.array(values))), b"").cast(pa.string())
        except pa.ArrowInvalid:
            return None


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker and file."""
    return PieceEncoder(path)


def _with_ids(encoder: PieceEncoder, batches: Iterator[pa.RecordBatch], checked: bool) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of the documents in ``batches``."""
    for batch in batches:
        start = 0
        for texts in text_groups(batch.column("text").to_pylist()):
            found = list(encoder.encode(texts, checked))
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), ids], ["doc_id", "ids"])
            start += len(texts)


def _with_texts(encoder: PieceEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` of ``doc_id`` and ``ids`` with the ``text`` that the ids stand for."""
    for batch in batches:
        ids = batch.column("ids")
        texts = encoder.decode_plain(ids)
        if texts is None:
            texts = pa.array((encoder.decode(x or []) for x in ids.to_pylist()), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, texts], ["doc_id", "ids", "text"])


def encode_pieces(docs: DataFrame, model: str, checked: bool = True) -> DataFrame:
    """The ids of every whole text: ``doc_id``, ``ids``.

    ``model`` is the path of a SentencePiece model of type BPE with byte fallback, the
    same on all machines. With ``checked``, the chunks of text that are new in an Arrow batch
    are encoded by the library too, and the job fails where the ids differ. A NULL or empty text has no ids.
    Every row gives one row, repeated rows and missing ids included; other columns are
    ignored, and an empty table gives an empty result.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        lambda batches: _with_ids(piece_encoder(model), batches, checked), "doc_id long, ids array<int>"
    )


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of encoded documents: ``doc_id``, ``ids``, ``text``; NULL ids give an empty text."""
    return encoded.selectExpr("cast(doc_id as bigint) doc_id", "ids").mapInArrow(
        lambda batches: _with_texts(piece_encoder(model), batches), "doc_id long, ids array<int>, text string"
    )


def encode_and_decode_pieces(docs: DataFrame, model: str, checked: bool = True) -> DataFrame:
    """:func:`decode_pieces` of :func:`encode_pieces`, by one Python worker a task instead of two."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        return _with_texts(encoder, _with_ids(encoder, batches, checked))

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(both, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of SentencePiece ids and digests of the ids and of the decoded text of every document."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    return encode_and_decode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).selectExpr(
        "doc_id",
        "cast(size(ids) as bigint) n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) ids_sha256",
        "sha2(cast(text as binary), 256) decoded_sha256",
    )
