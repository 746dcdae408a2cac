"""Fault injection: corrupt a keyed table on purpose to rehearse the checks.

Keys are chosen by ranking every distinct key on an MD5 hash of the seed, a
per-fault salt and the key, and keeping the first ``n``. The choice depends
only on the seed and the set of keys, never on row order or partitioning, and
the same rule can be written in any SQL engine. The ranking plans as a
distributed top-k, so the chosen set is at most ``n`` keys and is broadcast
with that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Salts that make the three picks independent of each other.
NULL_SALT = "nulls"
NEGATIVE_SALT = "negatives"
DUPLICATE_SALT = "duplicates"
DRILL_SALT = "drill"


def pick_rank(key: Column, seed: int, salt: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))


def pick_keys(keys: DataFrame, key: str, n: int, seed: int, salt: str) -> DataFrame:
    """The first ``n`` distinct non-NULL keys by seeded hash rank (ties by key)."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return distinct.orderBy(pick_rank(F.col(key), seed, salt), F.col(key)).limit(n)


def _mark(df: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    flagged = F.broadcast(chosen.select(key).withColumn("_picked", F.lit(True)))
    return df.join(flagged, key, "left")


def null_for_keys(df: DataFrame, key: str, column: str, chosen: DataFrame) -> DataFrame:
    """Set ``column`` to NULL in every row whose key is in ``chosen``."""
    marked = _mark(df, chosen, key)
    out = F.when(F.col("_picked"), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column))
    return marked.select(*[out.alias(c) if c == column else F.col(c) for c in df.columns])


def negate_for_keys(df: DataFrame, key: str, column: str, chosen: DataFrame) -> DataFrame:
    """Negate ``column`` where the key is chosen and the value is above zero."""
    marked = _mark(df, chosen, key)
    out = F.when(F.col("_picked") & (F.col(column) > 0), -F.col(column)).otherwise(F.col(column))
    return marked.select(*[out.alias(c) if c == column else F.col(c) for c in df.columns])


def duplicate_for_keys(df: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """Append one exact copy of every row whose key is in ``chosen``."""
    copies = df.join(F.broadcast(chosen.select(key)), key, "left_semi")
    return df.unionByName(copies)


def inject_nulls(df: DataFrame, key: str, column: str, n: int = 15, seed: int = 42) -> DataFrame:
    """NULL ``column`` in all rows of ``n`` seeded pseudo-random keys."""
    return null_for_keys(df, key, column, pick_keys(df, key, n, seed, NULL_SALT))


def inject_negatives(df: DataFrame, key: str, column: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Make ``column`` negative in all rows of ``n`` seeded pseudo-random keys."""
    return negate_for_keys(df, key, column, pick_keys(df, key, n, seed, NEGATIVE_SALT))


def inject_duplicates(df: DataFrame, key: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Append exact copies of the rows of ``n`` seeded pseudo-random keys."""
    return duplicate_for_keys(df, key, pick_keys(df, key, n, seed, DUPLICATE_SALT))


def drill_picks(df: DataFrame, key: str, column: str, n_null: int, n_neg: int, n_dup: int, seed: int) -> dict[str, DataFrame]:
    """Three disjoint key sets for a fault drill.

    Only keys that occur once and whose ``column`` is above zero are eligible,
    so that each fault changes its check's count by exactly its size. One
    ranked list of ``n_null + n_neg + n_dup`` keys is cut into the three sets.
    """
    eligible = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(column).alias("_min"))
        .where((F.col("_rows") == 1) & (F.col("_min") > 0) & (F.col("_min").try_cast("decimal(38,9)") > 0))
        .select(key)
    )
    total = n_null + n_neg + n_dup
    ranked = eligible.orderBy(pick_rank(F.col(key), seed, DRILL_SALT), F.col(key)).limit(total)
    numbered = ranked.select(key, F.row_number().over(_rank_window(key, seed)).alias("_pos"))
    return {
        "nulls": numbered.where(F.col("_pos") <= n_null).select(key),
        "negatives": numbered.where((F.col("_pos") > n_null) & (F.col("_pos") <= n_null + n_neg)).select(key),
        "duplicates": numbered.where(F.col("_pos") > n_null + n_neg).select(key),
    }


def _rank_window(key: str, seed: int) -> Window:
    return Window.orderBy(pick_rank(F.col(key), seed, DRILL_SALT), F.col(key))
