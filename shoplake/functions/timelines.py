"""Looking up neighbouring values in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest(
    df: DataFrame, key: str, order: list[str], value: Column, name: str, later: bool = False, same: bool = False
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the earlier rows that share the ``key``.

    ``order`` starts with the rows' instant and must not leave ties open. With ``later`` it
    is the first value of the later rows instead, and with ``same`` a row's own value counts
    too. Rows without key or instant are left out. Rows are ordered within a day and days within a key,
    so a key that holds many rows is spread over many tasks. Only days with such a value on
    another day are joined back.
    """
    toward = F.desc if later else F.asc
    edge = (F.min if later else F.max)(F.when(F.col("_value").isNotNull(), F.struct(*order, "_value")))
    known = df.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
    dated = known.withColumn("_day", F.to_date(order[0])).withColumn("_value", value)
    in_day = Window.partitionBy(key, "_day").orderBy(*map(toward, order)).rowsBetween(Window.unboundedPreceding, 0 if same else -1)
    by_day = Window.partitionBy(key).orderBy(toward("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "_day").agg(edge.alias("_edge"))
    days = days.select(key, "_day", F.last("_edge", ignorenulls=True).over(by_day)["_value"].alias("_far"))
    days = days.where(F.col("_far").isNotNull())
    near = dated.withColumn("_near", F.last("_value", ignorenulls=True).over(in_day))
    return near.join(days, [key, "_day"], "left").select(*df.columns, F.coalesce("_near", "_far").alias(name))
