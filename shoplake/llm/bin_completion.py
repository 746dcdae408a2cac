"""Packing documents into as few fixed-size sequences as possible.

Only lengths matter for how well documents fill sequences, and there are no more
distinct lengths than a sequence has tokens. So the documents are counted by length
on the cluster, the small table of counts is packed by bin completion, and the
documents then take the places planned for their length, again on the cluster.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.common import session, staged
from shoplake.llm.tokens import tokenizer_file, word_encoder

#: Pieces of one length that are numbered together, about; of a more frequent length several groups are.
GROUP = 50_000

#: A filling of one sequence, longest piece first, and how many sequences are filled so.
Plan = list[tuple[tuple[int, ...], int]]
#: Stands for the end of the fillings to try.
_END = (0,)


def lower_bound(counts: np.ndarray) -> int:
    """No packing of ``counts[length]`` pieces needs fewer bins of size ``len(counts) - 1``.

    For each k, pieces longer than half a bin need one each, and pieces of k to half
    a bin need what room these leave, unless that room is shorter than k.
    """
    size = len(counts) - 1
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    half, best = size // 2, -(-int(total[-1]) // size)
    for k in range(1, half + 1):
        large = number[-1] - number[half]
        joinable = number[size - k] - number[half], total[size - k] - total[half]
        small = total[half] - total[k - 1]
        best = max(best, int(large + max(0, -(-(small - (joinable[0] * size - joinable[1])) // size))))
    return best


def best_fit(counts: np.ndarray) -> Plan:
    """Best fit in order of falling length, for all pieces of a length together."""
    size = len(counts) - 1
    open_bins: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in range(size, 0, -1):
        left, room = int(counts[length]), length
        added: dict[tuple[int, ...], int] = defaultdict(int)
        while left and room < size:
            bins = open_bins.get(room)
            if not bins:
                room += 1
                continue
            filling, number = bins.popitem()
            used = min(left, number)
            if number > used:
                bins[filling] = number - used
            left -= used
            if room - length >= length and used:  # the same length may fit there again
                bins = open_bins[room - length]
                bins[(*filling, length)] += used
                room = length
            else:
                added[(*filling, length)] += used
        for filling, number in added.items():
            open_bins[size - sum(filling)][filling] += number
        each = size // length
        if left >= each:
            open_bins[size - each * length][(length,) * each] += left // each
        if left % each:
            open_bins[size - left % each * length][(length,) * (left % each)] += 1
    return [(filling, number) for bins in open_bins.values() for filling, number in bins.items()]


def _long_fillings(left: list[int], room: int, spare: int, most: int = 24) -> Iterator[tuple[int, ...]]:
    """A few ways to fill ``room`` with long pieces, least waste first.

    After each choice the rest takes the longest piece that fits. This soon leads to a
    good packing, from which the search over all fillings then starts.
    """
    found: dict[tuple[int, ...], int] = {}
    fits = [x for x in range(room, 0, -1) if left[x]]
    for first in fits:
        filling, rest = [first], room - first
        left[first] -= 1
        exact = rest if rest and rest <= first and left[rest] > 0 else 0
        if exact:
            filling.append(exact)
            rest = 0
        else:
            taken = []
            for x in fits:
                while x <= rest and x <= first and left[x] > 0:
                    left[x] -= 1
                    taken.append(x)
                    rest -= x
                if not rest:
                    break
            for x in taken:
                left[x] += 1
            filling += taken
        left[first] += 1
        found.setdefault(tuple(filling), rest)
        if not rest or len(found) >= most:
            break
    yield from sorted(found, key=lambda f: (found[f], len(f))) or [()]


def _fillings(left: list[int], room: int, spare: int) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to fill ``room`` from the pieces ``left``, least waste first.

    A filling is dominated if a piece left over could join it, or take the place of one
    or two of its pieces: the other way is then never worse. Fillings that waste more than
    ``spare`` are left out. None stands for a dead end, so that the caller can count them.
    """
    fits = [x for x in range(room, 0, -1) if left[x]]
    if not fits or fits[0] == room:  # whatever else fits would also fit in place of this piece
        yield (room,) if fits else ()
        return
    for x in fits:
        if 2 * x < room:
            break
        if left[room - x] > (2 * x == room):
            yield x, room - x
    # bit t of reach[k]: some of the pieces from fits[k] on add up to t
    reach, full = [1] * (len(fits) + 1), (2 << room) - 1
    for k in range(len(fits) - 1, -1, -1):
        sums, number, step = reach[k + 1], min(left[fits[k]], room // fits[k]), 1
        while number:
            sums |= sums << min(step, number) * fits[k] & full
            number -= min(step, number)
            step *= 2
        reach[k] = sums
    used: dict[int, int] = {}

    def spared(low: int, high: int) -> bool:
        return any(left[x] > used.get(x, 0) for x in range(low, min(high, room) + 1))

    def fill(k: int, rest: int, waste: int) -> Iterator[tuple[int, ...] | None]:
        if not rest:
            filling = tuple(x for x, n in used.items() for _ in range(n))
            yield None if spared(1, waste) or (not waste and len(filling) == 2) else filling
            return
        dead = True
        for j in range(k, len(fits)):
            x = fits[j]
            if not reach[j] >> rest & 1:
                break
            if x > rest or spared(x + 1, x + waste) or any(spared(x + y, x + y + waste) for y in used):
                continue
            most = min(left[x], rest // x)
            for number in range(1 if most > 1 and spared(2 * x, 2 * x + waste) else most, 0, -1):
                if reach[j + 1] >> (rest - number * x) & 1:
                    dead = False
                    used[x] = number
                    yield from fill(j + 1, rest - number * x, waste)
                    del used[x]
        if dead:
            yield None

    for waste in range(min(spare, room) + 1):
        if reach[0] >> (room - waste) & 1:
            yield from fill(0, room - waste, waste)


def complete_bins(counts: np.ndarray, steps: int = 60_000) -> Plan:
    """Pack ``counts[length]`` pieces by branch and bound over fillings of whole bins.

    The search starts from the best-fit packing, or a better one that long pieces soon
    lead to. It stops at the lower bound, or after ``steps`` steps with the best packing
    found; if it ends before, that is the optimum.
    """
    best = best_fit(counts)
    for fillings in (_long_fillings, _fillings):
        best = _search(counts, best, fillings, steps)
    return best


def _search(counts: np.ndarray, best: Plan, fillings: Callable[..., Iterator[tuple[int, ...] | None]], steps: int) -> Plan:
    """The best packing found in ``steps`` steps, no worse than ``best``.

    Each step takes the longest piece left and fills the bin around it in one of the ways
    that ``fillings`` gives, first as often as the pieces allow, then less often. A branch
    ends where its waste shows that it cannot use fewer bins than the best packing so far.
    """
    size = len(counts) - 1
    total = int((counts * np.arange(size + 1)).sum())
    fewest, least = sum(n for _, n in best), lower_bound(counts)
    left = [int(c) for c in counts]
    lengths = [x for x in range(size, 0, -1) if left[x]]
    trail: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...] | None]]] = []
    closed: set[tuple[int, ...]] = set()  # fillings of the trail that may not be used more often
    waste = bins = 0
    choices: Iterator[tuple[int, ...] | None] | None = None
    while fewest > least and steps > 0:
        steps -= 1
        longest = next((x for x in lengths if left[x]), 0)
        if not longest and bins < fewest:
            best, fewest = [(filling, n) for filling, n, _ in trail], bins
        spare = (fewest - 1) * size - total - waste
        if choices is None and longest and spare >= 0:
            room = size - longest
            others = left[: room + 1]
            if longest <= room:
                others[longest] -= 1
            choices = fillings(others, room, spare)
        filling = next(choices, _END) if choices and longest else _END
        if filling is _END:  # step back: use the last filling once less, or try the next one there
            if not trail:
                break
            filling, number, choices = trail.pop()
            for x in filling:
                left[x] += 1
            waste -= size - sum(filling)
            bins -= 1
            closed.discard(filling)
            if number > 1:
                trail.append((filling, number - 1, choices))
                closed.add(filling)
                choices = None
            continue
        if filling is None or (longest, *filling) in closed:
            continue
        filling = (longest, *filling)
        number = min(left[x] // filling.count(x) for x in set(filling))
        for x in filling:
            left[x] -= number
        waste += number * (size - sum(filling))
        bins += number
        trail.append((filling, number, choices))
        choices = None
    return best


def _places(plan: Plan) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: where each run of places begins, its first sequence, and its offsets."""
    runs: dict[int, list[tuple[int, int, list[int]]]] = defaultdict(list)
    given: dict[int, int] = defaultdict(int)
    sequence = 0
    for filling, number in plan:
        starts = defaultdict(list)
        at = 0
        for x in filling:
            starts[x].append(at)
            at += x
        for x, offsets in starts.items():
            runs[x].append((given[x], sequence, offsets))
            given[x] += number * len(offsets)
        sequence += number
    return {
        x: (np.array([r[0] for r in of]), np.array([r[1] for r in of]), [np.array(r[2]) for r in of])
        for x, of in runs.items()
    }


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give every row of a written table a ``sequence_id`` and an ``offset`` there.

    ``pieces`` has a column ``length`` from 1 to ``size`` and no columns named as the
    new ones. Sequences are filled without gaps. Pieces of one length are numbered in
    salted groups, so that one frequent length is spread over many tasks.
    """
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = number
    places = _places(complete_bins(counts))
    columns = pieces.columns
    salts = [F.when(F.col("length") == int(x), F.lit(1 + int(counts[x]) // GROUP)) for x in np.flatnonzero(counts > GROUP)]
    salt = F.pmod(F.xxhash64(*columns), F.coalesce(*salts, F.lit(1))).alias("_salt")
    salted = pieces.select("*", salt)
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("length", "_salt").count()
    groups = groups.select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_salt").orderBy(*columns)
    ranked = salted.join(staged(groups, "groups"), ["length", "_salt"]).select(
        *columns, (F.col("_before") + F.row_number().over(own) - 1).alias("_rank")
    )

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros((2, len(frame)), dtype=np.int64)
            ranks = frame.pop("_rank").to_numpy()
            for length, rows in frame.groupby("length").indices.items():
                begins, first, offsets = places[length]
                run = np.searchsorted(begins, ranks[rows], side="right") - 1
                for r in np.unique(run):
                    some = rows[run == r]
                    nth = ranks[some] - begins[r]
                    sequence[some] = first[r] + nth // len(offsets[r])
                    offset[some] = offsets[r][nth % len(offsets[r])]
            yield frame.assign(sequence_id=sequence, offset=offset)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{kinds}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """Cut documents of more than ``size`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its whole text's ids and then ``end_id``; a NULL or empty text is
    ``end_id`` alone. All pieces of a document but the last are ``size`` tokens long.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            found = []
            for doc, ids in zip(
                batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True
            ):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    found.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Place every token of every document in sequences of at most ``size`` tokens.

    Returns the pieces of :func:`token_pieces` with their place. Repeated rows and ids
    are packed as often as they come; other columns are ignored; an empty table gives
    an empty result.
    """
    return pack(staged(token_pieces(docs, tokenizer, size), "pieces"), size)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
