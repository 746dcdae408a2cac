"""File readers for the three input shapes: headed CSV exports, JSON record
arrays and JSON page envelopes.

Every reader is a distributed Spark read: the driver only lists files.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import exists, list_files
from shoplake.sources.raw import as_text_table

log = logging.getLogger(__name__)

_BOM = "﻿"

#: Takes the first field beyond the header.
_SURPLUS = "_surplus"


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed CSV with every column as string and NA tokens as NULL.

    Quoted fields may hold new lines and doubled quotes, and leading zeros are
    kept. ``multi_line`` files are read one task per file; exports without
    quoted new lines can switch it off so that large files split. A row with
    more fields than the header fails the read; missing fields are NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )
    names = [c.lstrip(_BOM) for c in reader.csv(path).columns]
    fields = [T.StructField(c, T.StringType()) for c in [*names, _SURPLUS]]
    df = reader.schema(T.StructType(fields)).csv(path)
    surplus = F.raise_error(F.lit(f"a row has more than the {len(names)} fields of its header: {path}"))
    df = df.where(F.when(F.col(_SURPLUS).isNotNull(), surplus.cast("boolean")).otherwise(True))
    return as_text_table(df.drop(_SURPLUS))


def _json_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """A strict reader for the layout at hand: one document a file, or one a line.

    It is JSON Lines when the first line with text is a whole object.
    """
    line = F.trim("value")
    first = spark.read.text(path).where(line != "").limit(1)
    whole = first.select(line.startswith("{") & F.try_parse_json("value").isNotNull()).first()
    return spark.read.option("multiLine", not (whole and whole[0])).option("mode", "FAILFAST")


def table_name_from_file(path: str) -> str:
    """Table name of an export: the file stem with every ``_dataset`` removed."""
    stem = re.sub(r"\.csv$", "", path.rsplit("/", 1)[-1])
    return stem.replace("_dataset", "")


def ingest_csv_dir(spark: SparkSession, folder: str, multi_line: bool = True) -> dict[str, DataFrame]:
    """Each ``*.csv`` of a folder, in name order, as its own raw text table.

    A folder without CSV files gives an empty result and a notice, not an
    error.
    """
    paths = list_files(spark, folder, ".csv")
    if not paths:
        log.warning("no CSV files found in %s", folder)
        return {}
    return {table_name_from_file(p): read_csv_raw(spark, p, multi_line) for p in paths}


def read_json_records(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """A JSON array of records (pretty-printed or not) or JSON Lines, one row per
    record. A missing file is skipped with a notice and gives None.

    Malformed input fails the read instead of producing junk rows. With a
    schema, declared fields are read by name; without, columns are inferred.
    """
    if not exists(spark, path):
        log.warning("skipping missing JSON source %s", path)
        return None
    reader = _json_reader(spark, path)
    if schema is not None:
        df = reader.schema(schema).json(path)
        return df.select(*[f.name for f in schema.fields])
    return reader.json(path)


def read_json_envelope(
    spark: SparkSession,
    path: str,
    field: str = "orders",
    element_schema: T.StructType | None = None,
) -> DataFrame:
    """Unwrap ``{meta, orders: [...]}`` documents to one row per element.

    Many page files may sit under ``path``. The envelope is dropped. A missing
    feed is an error.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"marketplace feed not found: {path}")
    reader = _json_reader(spark, path)
    if element_schema is not None:
        envelope = T.StructType([T.StructField(field, T.ArrayType(element_schema))])
        reader = reader.schema(envelope)
    pages = reader.json(path)
    exploded = pages.select(F.explode(field).alias("e"))
    if element_schema is not None:
        return exploded.select(*[F.col("e")[f.name].alias(f.name) for f in element_schema.fields])
    return exploded.select("e.*")
