"""Token ids of documents as rows of fixed-width binary matrices for training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.common import session
from shoplake.llm.tokens import rank_encoder, text_groups, tokenizer_file


class CapacityTree:
    """Open rows by the room they have left, under a segment tree over all capacities.

    A node holds whether any row below it is open, so the tightest row that fits is
    found in as many steps as the tree is deep.
    """

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node //= 2

    def put(self, row: int, room: int) -> None:
        if room:
            self.rows[room].append(row)
            self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The open row with the least room of at least ``need``, and that room."""
        node = self.leaves + need
        if not self.open[node]:
            while node > 1 and (node % 2 or not self.open[node + 1]):
                node //= 2  # no open row to the right below this parent
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit_rows(lengths: list[int], width: int) -> list[list[int]]:
    """Best fit in order of falling length: the pieces of each row, by their number."""
    tree, rows = CapacityTree(width), []
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = tree.take(lengths[piece])
        if found is None:
            rows.append([])
            found = len(rows) - 1, width
        row, room = found
        rows[row].append(piece)
        tree.put(row, room - lengths[piece])
    return rows


#: Part-filled rows that wait for later documents in a task; the fullest of more are written as they are.
OPEN_ROWS = 1000


def settled(rows: list[list[int]], lengths: list[int], width: int) -> tuple[list[list[int]], list[list[int]]]:
    """Rows to write now, and the emptiest of the others, which may still take more pieces."""
    used = [sum(lengths[k] for k in row) for row in rows]
    order = sorted(range(len(rows)), key=used.__getitem__)
    open_rows = min(OPEN_ROWS, sum(n < width for n in used))
    return [rows[k] for k in order[open_rows:]], [rows[k] for k in order[:open_rows]]


_SCHEMA = pa.schema(
    [
        ("input_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
    ]
)


def token_matrix(docs: DataFrame, ranks: str, width: int = 2048, end_id: int = 50256) -> DataFrame:
    """Pack whole documents into matrix rows of ``width`` ids, one row of the result each.

    ``input_ids`` holds ``width`` little-endian unsigned ids of 16 bits (32 where
    ``end_id`` needs them), filled up with ``end_id``. ``cu_seqlens`` bounds the segments,
    from 0 to the ids in use. ``position_resets`` lists the columns where positions
    start again at 0: the start of each segment, and of the filling if there is any.
    Segment k is the part of document ``doc_ids[k]`` from its token ``doc_starts[k]`` on,
    so cut documents can be put together again.

    ``ranks`` is the path of a byte-level rank file, the same on all machines. A
    document is its text's ids and ``end_id``; one longer than ``width`` is cut into whole
    rows and a rest. A NULL or empty text is ``end_id`` alone, repeated rows are packed
    as often as they come, and other columns are ignored. Documents are packed with
    those of the same task, so no token crosses the network. Full rows are written as
    they come up. The pieces of up to ``OPEN_ROWS`` other rows are packed again with the next
    documents, so a task holds few rows whatever the lengths of its documents.
    """
    kind = "<u2" if end_id < 1 << 16 else "<u4"

    def matrix_row(parts: list[tuple[int | None, int, np.ndarray]]) -> dict:
        bounds = np.cumsum([0, *(len(p[2]) for p in parts)]).tolist()
        filling = np.full(width - bounds[-1], end_id, dtype=kind)
        return {
            "input_ids": np.concatenate([*(p[2] for p in parts), filling]).tobytes(),
            "cu_seqlens": bounds,
            "position_resets": bounds if len(filling) else bounds[:-1],
            "doc_ids": [p[0] for p in parts],
            "doc_starts": [p[1] for p in parts],
        }

    def written(rows: list[list[tuple[int | None, int, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(rows), 500):
            yield pa.RecordBatch.from_pylist([matrix_row(parts) for parts in rows[k : k + 500]], schema=_SCHEMA)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        partial: list[list[tuple[int | None, int, np.ndarray]]] = []
        for batch in batches:
            ids, row = batch.column("doc_id").to_pylist(), 0
            pieces = [piece for parts in partial for piece in parts]
            for group in text_groups(batch.column("text").to_pylist()):
                for text in group:
                    tokens = np.array([*encoder.encode_ordinary(text), end_id], dtype=kind)
                    pieces += [(ids[row], at, tokens[at : at + width].copy()) for at in range(0, len(tokens), width)]
                    row += 1
            lengths = [len(p[2]) for p in pieces]
            done, waiting = settled(best_fit_rows(lengths, width), lengths, width)
            partial = [[pieces[k] for k in members] for members in waiting]
            yield from written([[pieces[k] for k in members] for members in done])
        yield from written(partial)

    schema = (
        "input_ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, doc_starts array<long>"
    )
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(fill, schema)


def document_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 byte-level token ids."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    return token_matrix(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
