"""The trie of shared beginnings of conversations, from whole sequences of turns.

Equal conversations collapse into one weighted sequence. Only the turns of one
conversation of each are followed, and only sequences that no other one continues are
leaves. A node's totals come from the weighted sequences and leaves that run through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import rows, staged

ROOT = "root"
WORD = r"[^\x20\x09-\x0D]+"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """The trie node that each turn leads to: ``conv_id``, ``depth``, ``node``, ``parent``, ``words``, ``last``.

    A node is named by 128 bits that the digests of its turns, each taken with its place,
    give together, so that conversations with the same beginning name the same nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("told"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "told")
    placed = told.withColumn("depth", F.row_number().over(order).cast("long"))
    digest = F.md5(F.concat(F.col("depth").cast("string"), F.lit(":"), F.col("told")))
    halves = [F.conv(F.substring(digest, at, 16), 16, -10).cast("long") for at in (1, 17)]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high, low = (F.hex(F.bit_xor(half).over(so_far)) for half in halves)
    named = placed.withColumn("node", F.concat_ws("-", high, low))
    return named.select(
        "conv_id",
        "depth",
        "node",
        F.lag("node", 1, ROOT).over(order).alias("parent"),
        "words",
        F.lead("node").over(order).isNull().alias("last"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the trie of all conversations; returns its nodes and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by ``turn``, missing ones first, then in a fixed order. A missing role or text
    is empty, and turns without a ``conv_id`` belong to no conversation. ``conversations`` may
    name ids (``conv_id``) that have no turns; those end at the root.

    Nodes: ``node``, ``conv_id`` (the smallest one through it), ``depth``, ``parent_conv_id``
    (the same of its parent, NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` in
    its subtree, and ``saved_tokens``: the words that storing each turn of the subtree once
    saves. Ends: ``conv_id`` and ``node``. Without conversations both are empty.
    """
    paths = staged(conversation_paths(turns), "paths")
    ends = paths.where("last").select("conv_id", "node")
    if conversations is not None:
        idle = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(idle.withColumn("node", F.lit(ROOT)))

    # one conversation stands for all that are equal to it
    sequences = staged(ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")
    steps = paths.drop("last").join(sequences.select("conv_id", "weight"), "conv_id")
    top = sequences.selectExpr("conv_id", "0L depth", f"'{ROOT}' node", "cast(null as string) parent", "0L words", "weight")
    steps = staged(steps.unionByName(top), "steps")

    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent").alias("parent"),
        F.max("words").alias("words"),
        F.sum("weight").alias("n_convs"),
    )
    nodes = staged(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))

    # what a node saves is booked on the smallest leaf below it, and summed up from there
    leaves = sequences.join(children, "node", "left_anti").select("conv_id")
    leaf_steps = steps.join(leaves, "conv_id", "left_semi").select("conv_id", "depth", "node")
    leaf_steps = staged(leaf_steps, "leaves")
    booked = (
        leaf_steps.groupBy("node")
        .agg(F.min("conv_id").alias("leaf"))
        .join(nodes, "node")
        .selectExpr("leaf conv_id", "depth", "(n_convs - 1) * words saved")
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    totals = (
        leaf_steps.join(booked, ["conv_id", "depth"], "left")
        .select("node", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"))
        .groupBy("node")
        .agg(F.count("*").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    parents = nodes.selectExpr("node parent", "conv_id parent_conv_id")
    found = nodes.join(totals, "node").join(children, "node", "left").join(parents, "parent", "left")
    return found.select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
    ), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ending conversations, as ascending ids joined by commas: ``node``, ``ends_sha256``.

    The ids are sorted by Spark and hashed as they come, so a list of any length takes no memory.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, group in groupby(rows(batches, ["node", "conv_id"]), lambda row: row[0]):
            digest, comma = sha256(), ""
            for _, conv_id in group:
                digest.update(f"{comma}{conv_id}".encode())
                comma = ","
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(hashed, "node string, ends_sha256 string")
