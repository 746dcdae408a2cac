"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import prepare
from shoplake.sources.tables import new_folder, staged

__all__ = ["new_folder", "staged"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def session(spark: SparkSession) -> SparkSession:
    """Prepare the session, with Arrow batches small enough for long texts."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark


def keyed(df: DataFrame, stored: bool = False) -> tuple[DataFrame, str]:
    """The table with a key for every row, in a column of a new name, which is returned too.

    The table is written once, so that the keys stay. With ``stored`` it comes straight from
    Parquet files; then a row's file and place in it are its key, and nothing is written.
    """
    name = "_row"
    while name in df.columns:
        name += "_"
    if not stored:
        return staged(df.withColumn(name, F.monotonically_increasing_id()), "rows"), name
    path = name + "file"
    files = df.select(F.col("_metadata.file_path").alias(path)).distinct()
    files = staged(files.select(path, F.row_number().over(Window.orderBy(path)).alias(name)), "files")
    placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(name + "at"))
    key = F.shiftleft(F.col(name).cast("long"), 40) + F.col(name + "at")
    return placed.join(files, path).select(*df.columns, key.alias(name)), name


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def remainder(doc_id: Column, modulus: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def rows(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    """The named columns of Arrow batches as Python rows."""
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names), strict=True)


#: Ids that are sent to every executor at most; 8 MB of them.
BROADCAST_IDS = 1_000_000


def having(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``ids``, a written table of one column of that name.

    Up to ``BROADCAST_IDS`` ids go to the rows; more of them meet the rows in a shuffle.
    """
    few = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids.hint("shuffle_hash"), column, "left_semi")
