"""Exact deduplication of documents by content hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import keyed, lower_ascii, session, staged


def group_copies(
    docs: DataFrame,
    text: str = "text",
    keep: Callable[[Column], Column] = F.min,
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Group documents with equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty.
    Documents are grouped by the 128-bit ``digest`` of their text, and ``keep`` picks
    the id that stays, the smallest by default. Groups are reduced before the shuffle,
    so a text with any number of copies costs one row per task. The least and the
    greatest text of a group show whether all its bytes agree. Where they do not, two
    texts share a digest, and the rows of such digests are grouped by the text itself.
    Every input row gives one row, repeated rows and ids included; an empty table
    gives an empty result. ``kept`` is NULL where an id is missing. Other columns are ignored.
    """
    norm = docs.select("doc_id", lower_ascii(F.col(text)).alias("text"))
    norm = norm.select("*", digest(F.col("text")).alias("digest"))
    groups = norm.groupBy("digest").agg(
        keep(F.col("doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
        (F.min("text") == F.max("text")).alias("agrees"),
    )
    groups = staged(groups, "copies")
    marked = norm.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))
    columns = ["doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"]
    out = marked.join(groups.where("agrees"), "digest").select(*columns)
    clashing = groups.where("not agrees").select("digest")
    if clashing.isEmpty():
        return out
    rest = norm.join(clashing, "digest", "left_semi").select("doc_id", "text")
    exact = rest.groupBy("text").agg(keep(F.col("doc_id")).alias("keep_id"), F.count("*").alias("group_size"))
    return out.unionByName(rest.select("*", F.sha2("text", 256).alias("text_sha256")).join(exact, "text").select(*columns))


def drop_copies(docs: DataFrame, keep: Callable[[Column], Column] = F.min, stored: bool = False) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    ``keep`` picks it by id. Where several rows have that id one of them stays, and a row
    without an id stays only if no other of its group has one. ``stored`` says that ``docs``
    comes straight from Parquet files, which saves writing it once more.
    """
    rows, key = keyed(docs, stored)

    def keep_row(row: Column) -> Column:
        return F.coalesce(keep(F.when(row["doc_id"].isNotNull(), row)), keep(row))

    named = rows.select(F.struct("doc_id", key).alias("doc_id"), "text")
    kept = group_copies(named, keep=keep_row).where("kept").select(F.col("doc_id")[key].alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text; of equal texts the one with the largest id stays."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    return group_copies(docs, keep=F.max)
