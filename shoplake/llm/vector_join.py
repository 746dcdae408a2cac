"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one whose cosine is high are close in space, and stay so when they
are projected on a few leading principal directions. Vectors are sorted by the cells of
a grid over these directions, whose cells are as wide as the greatest distance of a
link, and cut into intervals. Pairs of intervals that may hold a link are split
recursively, and what is provably too far apart is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import session, staged
from shoplake.llm.components import components

#: Vectors of an interval, and of the smallest part that the recursion splits it into.
INTERVAL, LEAF = 2000, 250
#: Vectors that the principal directions are taken from at most; any directions give the same links.
SAMPLE = 20_000


def directions(vectors: np.ndarray, number: int = 6) -> np.ndarray:
    """The leading principal directions of some vectors, as orthonormal columns."""
    if len(vectors) < 2:
        return np.eye(vectors.shape[1])[:, :number]
    _, found = np.linalg.eigh(np.cov(vectors, rowvar=False).reshape(vectors.shape[1], -1))
    return found[:, ::-1][:, :number]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # lengths can neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _Join:
    """Counts links between two intervals and connects what they link."""

    def __init__(self, a: np.ndarray, b: np.ndarray, copies: tuple, least: float, axes: np.ndarray, same: bool) -> None:
        self.a, self.b, self.same, self.least = a, b, same, least
        self.reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
        self.at = a @ axes, b @ axes
        self.copies = copies
        self.links = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        self.group = np.arange(len(a) + (0 if same else len(b)))
        self.shift = 0 if same else len(a)

    def run(self, i: int, j: int, k: int, m: int) -> None:
        """Join rows i to j of the first interval with rows k to m of the second."""
        if i >= j or k >= m or (self.same and m <= i):
            return
        a, b = self.at[0][i:j], self.at[1][k:m]
        apart = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
        if apart @ apart > self.reach**2:
            return
        if j - i > LEAF or m - k > LEAF:
            if j - i >= m - k:
                half = (i + j) // 2
                self.run(i, half, k, m)
                self.run(half, j, k, m)
            else:
                half = (k + m) // 2
                self.run(i, j, k, half)
                self.run(i, j, half, m)
            return
        near = self.a[i:j] @ self.b[k:m].T >= self.least
        if self.same:  # each pair once, and no vector with itself
            near &= np.arange(k, m) > np.arange(i, j)[:, None]
        if not near.any():
            return
        self.links[0][i:j] += near @ self.copies[1][k:m]
        self.links[0 if self.same else 1][k:m] += near.T @ self.copies[0][i:j]
        for row in np.flatnonzero(near.any(1)):
            members = self.group[np.append(np.flatnonzero(near[row]) + k + self.shift, row + i)]
            if members.min() != members.max():
                self.group[np.isin(self.group, members)] = members.min()


def _join_intervals(frame: pd.DataFrame, least: float, axes: np.ndarray) -> pd.DataFrame:
    """Link counts of the vectors of one or two intervals, and the group that links put them in."""
    sides = [frame[frame["interval"] == s].sort_values("place") for s in sorted(frame["interval"].unique())]
    first, last = sides[0], sides[-1]
    if int(frame["parts"].iloc[0]) != len(sides):
        raise ValueError("an interval is missing")
    matrices = [_unit(np.stack(s["embedding"].to_numpy()).astype(float)) for s in sides]
    copies = first["copies"].to_numpy(), last["copies"].to_numpy()
    join = _Join(matrices[0], matrices[-1], copies, least, axes, len(sides) == 1)
    join.run(0, len(first), 0, len(last))
    ids = np.concatenate([s["rep"].to_numpy() for s in sides])
    links = join.links[0] if len(sides) == 1 else np.concatenate(join.links)
    return pd.DataFrame({"rep": ids, "links": links, "root": ids[join.group]})[links > 0]


def _grid(vectors: DataFrame, axes: np.ndarray, cell: float) -> DataFrame:
    """Each distinct vector with its grid cells, and its place on the leading directions."""

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                at = _unit(np.stack(frame["embedding"].to_numpy()).astype(float)) @ axes
                yield frame.assign(cells=list(np.floor(at / cell).astype(np.int32)), at=list(at))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(project, f"{kinds}, cells array<int>, at array<double>")


def _links(vectors: DataFrame, least: float) -> DataFrame:
    """Partial link counts and groups of distinct vectors of one length."""
    sample = vectors.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    axes = directions(_unit(np.stack(sample.to_numpy()).astype(float)))
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    sorted_ = _grid(vectors, axes, reach).repartitionByRange("label", "cells", "rep")
    sorted_ = sorted_.sortWithinPartitions("label", "cells", "rep").withColumn("place", F.monotonically_increasing_id())
    sorted_ = staged(sorted_, "grid")
    # a place has its range partition in the upper bits and its row there in the others
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes, before = sorted_.groupBy(part.alias("part")).count().orderBy("part").collect(), 0  # a row for each partition
    starts = []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    offsets = sorted_.sparkSession.createDataFrame(starts, "part long, before long")
    sorted_ = sorted_.withColumn("part", part).join(F.broadcast(offsets), "part")
    interval = F.floor((F.col("before") + row) / INTERVAL)
    sorted_ = sorted_.withColumn("interval", interval)
    box = [f(F.col("at")[k]).alias(f"{name}{k}") for k in range(axes.shape[1]) for name, f in (("lo", F.min), ("hi", F.max))]
    boxes = staged(sorted_.groupBy("label", "interval").agg(*box), "intervals")
    other = boxes.select([F.col(c) if c == "label" else F.col(c).alias(f"{c}_b") for c in boxes.columns])
    gaps = [F.greatest(F.lit(0.0), F.col(f"lo{k}") - F.col(f"hi{k}_b"), F.col(f"lo{k}_b") - F.col(f"hi{k}")) for k in range(axes.shape[1])]
    near = boxes.join(other, "label").where(F.col("interval") <= F.col("interval_b"))
    near = near.where(sum((g * g for g in gaps), F.lit(0.0)) <= reach**2)
    sides = F.array_distinct(F.array("interval", "interval_b"))
    tasks = near.select("label", F.col("interval").alias("a"), F.col("interval_b").alias("b"), sides.alias("sides"))
    tasks = tasks.select("label", "a", "b", F.size("sides").alias("parts"), F.explode("sides").alias("interval"))
    rows = staged(tasks, "tasks").join(sorted_.select("label", "interval", "place", "rep", "copies", "embedding"), ["label", "interval"])
    return rows.groupBy("label", "a", "b").applyInPandas(
        lambda frame: _join_intervals(frame, least, axes), "rep long, links long, root long"
    )


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label by cosine: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked when they have the same label and length and a cosine of at
    least ``least`` in double precision. ``n_links`` counts the other vectors that one is
    linked to, copies included; ``component_id`` is the least id that links reach, and
    ``kept`` marks the vectors with that id. A vector that is NULL, empty or zero, has a
    NULL or non-finite component, or no label has no links. Every row gives one row;
    rows that share an id count as one vector in groups; other columns are ignored.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & sound & F.exists(number, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    distinct = rows.where("usable and vec_id is not null").groupBy("label", "embedding")
    distinct = staged(distinct.agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    lengths = [r[0] for r in distinct.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    found = None
    for n in lengths:
        part = _links(distinct.where(F.size("embedding") == n), least)
        found = part if found is None else found.unionByName(part)
    if found is None:
        own = F.col("vec_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), own.alias("component_id"), own.isNotNull().alias("kept"))
    found = staged(found, "found")
    group = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    counted = distinct.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(group, "rep", "left")
    counted = staged(
        counted.select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
            F.lit(True).alias("usable"),
        ),
        "counted",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(counted, ["label", "embedding", "usable"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors(session(spark).read.parquet(f"{sf_dir}/embeddings.parquet"))
