"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when their shingle sets overlap enough. Exact filters
first leave out what cannot have a link:

1. Documents with equal sets form one class, of which one stands for all.
2. A pair that is similar enough differs in few shingles, so among the smallest
   hashes of each set the two must share a certain number. Classes that share too few
   of these with any others drop out. This moves a fifth of the shingles, not all.
3. For the classes left, all shingles are counted. A class needs enough shingles that
   occur elsewhere, and one of its rarest must occur in its partner. Classes that
   share a rare shingle meet in a block.

Each block is then searched for sufficient overlap with inverted lists. Links within
a class that is already connected are not looked for.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import having, keyed, session, staged
from shoplake.llm.components import components
from shoplake.llm.text import pieces, shingle_set

#: Classes of a block that are searched together; larger blocks are split.
BLOCK_CLASSES = 600
#: Classes of a split block that take part in all its searches, to connect them.
ANCHORS = 32


def required(size: int, percent: int) -> int:
    """The least overlap that a set of ``size`` has with any similar enough set."""
    return -(-size * percent // 100)


class Groups:
    """Disjoint groups of the numbers 0 to n - 1."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.of[self.of == self.of[a]] = self.of[b]


def overlap_links(sets: list[np.ndarray], queries: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets, found by T-occurrence search.

    Every set holds distinct hashes. For a query of n hashes, a partner occurs in at
    least T of its inverted lists. The L longest lists are set aside; the others are
    merged with a heap, which leaves the sets that occur in T - L of them or more, and
    these are looked up in the long lists by binary search (DivideSkip). Sets that are
    already connected with the query are skipped, so the links form a forest.
    """
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets) if len(sets) else np.zeros(0, dtype=np.int64)
    order = np.argsort(hashes, kind="stable")  # the owners of a hash stay in ascending order
    hashes, owners = hashes[order], np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    keys, begins = np.unique(hashes, return_index=True)
    ends = np.append(begins[1:], len(hashes))
    groups, links = Groups(len(sets)), []
    for query in queries:
        need = required(int(sizes[query]), percent)
        at = np.searchsorted(keys, sets[query])
        lengths = ends[at] - begins[at]
        at = at[np.argsort(lengths, kind="stable")]
        aside = min(need - 1, int(need / (0.001 * math.log2(1 + lengths.max()) + 1)))
        short, long = at[: len(at) - aside], at[len(at) - aside :]
        lists = (owners[begins[k] : ends[k]] for k in short if ends[k] - begins[k] > 1)
        other = groups.of != groups.of[query]
        merged = heapq.merge(*(owned[other[owned]].tolist() for owned in lists))
        found = [(owner, sum(1 for _ in same)) for owner, same in groupby(merged)]
        if not found:
            continue
        near, count = np.array(found).T
        near, count = near[count >= need - aside], count[count >= need - aside]
        for left, k in zip(range(aside, 0, -1), long, strict=True):
            if not len(near):
                break
            owned = owners[begins[k] : ends[k]]
            count = count + (owned[np.minimum(np.searchsorted(owned, near), len(owned) - 1)] == near)
            able = count >= need - left + 1
            near, count = near[able], count[able]
        similar = 100 * count >= percent * (sizes[query] + sizes[near] - count)
        for partner in near[similar].tolist():
            if groups.of[partner] != groups.of[query]:
                groups.join(partner, query)
                links.append((query, partner))
    return links


def _summaries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size and digest of each set, its probes, and how many of them a partner shares."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in pieces(batch.column("text")):
                sizes, digests, probes, shares = [], [], [], []
                for i in range(len(words)):
                    found = shingle_set(words.of(i), width)
                    spare = len(found) - required(len(found), percent)
                    share = min(max(1, spare // 2), len(found))
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    probes.append(found[: spare + share].view(np.int64))
                    shares.append(share)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(words)),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(probes, pa.list_(pa.int64())),
                        pa.array(shares, pa.int32()),
                    ],
                    ["doc_id", "n_shingles", "digest", "probes", "share"],
                )

    schema = "doc_id long, n_shingles long, digest binary, probes array<long>, share int"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(summarise, schema)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in pieces(batch.column("text")):
                sets = [shingle_set(words.of(i), width).view(np.int64) for i in range(len(words))]
                ids = batch.column("doc_id").slice(row, len(words))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(build, "doc_id long, shingles array<long>")


def _least_overlap(size: Column, percent: int) -> Column:
    return F.ceil(size * percent / 100)


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Classes that share a rare shingle, as rows ``block``, ``doc_id``."""
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    seen = staged(each.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1"), "shingles")
    shared = each.join(seen, "shingle").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("seen", "shingle"))).alias("shared"))
    # one more than it may lack; shingles that occur nowhere else are its rarest
    rare = F.col("n") - _least_overlap(F.col("n"), percent) + 1 - (F.col("n") - F.size("shared"))
    marks = shared.select("doc_id", "shared", rare.cast("int").alias("rare")).where("rare > 0")
    marks = staged(marks.select("doc_id", F.explode(F.slice("shared", F.lit(1), F.col("rare"))["shingle"]).alias("shingle")), "marks")
    least = staged(marks.groupBy("shingle").agg(F.min("doc_id").alias("block"), F.count("*").alias("n")).where("n > 1"), "blocks")
    return staged(marks.join(least, "shingle").select("block", "doc_id").distinct(), "members")


def _search(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the rows of each ``block`` and ``part``; ``asks`` marks the queries."""

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("asks", ascending=False)
        if frame["doc_id"].duplicated().any():
            frame["digest"] = [hash(found.tobytes()) for found in frame["shingles"]]  # an id may have several texts
            frame = frame.drop_duplicates(["doc_id", "digest"])
        ids = frame["doc_id"].to_numpy()
        links = overlap_links(list(frame["shingles"]), np.flatnonzero(frame["asks"]).tolist(), percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    return rows.groupBy("block", "part").applyInPandas(search, "a long, b long")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar classes; split blocks are searched in two steps."""
    sizes = members.groupBy("block").agg(F.count("*").alias("size"))
    sizes = staged(sizes.select("*", F.ceil(F.col("size") / BLOCK_CLASSES).cast("int").alias("parts")), "sizes")
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    placed = members.join(sizes, "block").select("*", (spread % F.col("parts")).cast("int").alias("own"))
    anchor = (F.col("parts") > 1) & (spread.cast("double") * F.col("size") < float(ANCHORS << 30))
    parts = F.when(anchor, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    first = placed.select("block", "doc_id", F.explode(parts).alias("part"), F.lit(True).alias("asks"))
    links = staged(_search(first.join(sets, "doc_id"), percent), "found")
    if sizes.where("parts > 1").isEmpty():
        return links
    # Most of a split block is connected now. The rest is searched against all of it.
    group = components(links).select(F.col("node").alias("doc_id"), "component")
    split = placed.where("parts > 1").join(group, "doc_id", "left")
    split = staged(split.withColumn("component", F.coalesce("component", "doc_id")), "split")
    main = split.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", "count").alias("main"))
    split = split.join(staged(main, "main"), "block")
    rest = staged(split.where("component != main").select("block", "doc_id", "parts"), "rest")
    turns = staged(rest.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("turns")), "turns")
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("turns")).cast("int")
    asking = rest.join(turns, "block").select(
        "block", "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("own"), turn.alias("turn"), F.lit(True).alias("asks")
    )
    asked = split.join(turns, "block").select(
        "block", "doc_id", "own", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.lit(False).alias("asks")
    )
    second = asking.unionByName(asked).select("block", "doc_id", F.struct("own", "turn").alias("part"), "asks")
    return links.unionByName(staged(_search(second.join(sets, "doc_id"), percent), "found"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links connect: ``doc_id``, ``n_shingles``, ``component_id``.

    A document's set holds the distinct runs of ``width`` words of its whole text, or all
    its words as one run if they are fewer. Two documents are linked when their sets'
    intersection is at least ``percent`` percent of their union. ``component_id`` is the
    least id that links reach. A text that is NULL or has no words has an empty set and
    no links. Rows that share an id count as one document in links and keep a row each;
    a row without an id takes the component of the texts like it. Other columns are
    ignored; an empty table gives an empty result.
    """
    summaries = staged(_summaries(docs, width, percent), "sets")
    classes = summaries.where("n_shingles > 0").groupBy("digest")
    classes = staged(classes.agg(F.min("doc_id").alias("rep"), F.first("probes").alias("probes"), F.first("share").alias("share")), "classes")
    probes = classes.where("rep is not null").select("rep", "share", F.explode("probes").alias("shingle"))
    seen = staged(probes.groupBy("shingle").count().where("count > 1").select("shingle"), "probes")
    able = probes.join(seen, "shingle", "left_semi").groupBy("rep", "share").count().where("count >= share")
    able = staged(able.select(F.col("rep").alias("doc_id")).distinct(), "able")
    sets = staged(_full_sets(having(docs, able, "doc_id"), width).where("size(shingles) > 0"), "shingles")
    links = _links(_candidates(sets, percent), sets, percent)
    found = components(links).withColumnRenamed("node", "rep")
    named = classes.select("digest", "rep").join(found, "rep", "left")
    named = staged(named.select("digest", F.coalesce("component", "rep").alias("component")), "named")
    return summaries.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """The document with the least id of each group, with all its columns.

    Every row counts as a document of its own. Of rows that share the least id one stays,
    and a row without an id stays only if no other of its group has one. ``stored`` says that
    ``docs`` comes straight from Parquet files, which saves writing it once more.
    """
    rows, key = keyed(docs, stored)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), width, percent)
    groups = staged(groups.select(F.col("doc_id").alias(key), "component_id"), "groups")
    # only groups of several rows have a choice
    several = staged(groups.where(F.col(key) != F.col("component_id")).select("component_id").distinct(), "several")
    members = having(groups, several, "component_id").join(rows.select(key, "doc_id"), key)
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = members.groupBy("component_id").agg(least.alias(key)).select(key)
    single = groups.join(several, "component_id", "left_anti").select(key)
    return having(rows, staged(single.unionByName(kept), "kept"), key).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, width=4, percent=85)
