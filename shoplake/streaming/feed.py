"""Streaming jobs over the marketplace feed.

Feed pages land as Parquet files in a folder; each job watches that folder
with Structured Streaming and keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off. The jobs are:

* :func:`ingest_feed_stream` appends one raw row per order element to a Parquet
  table. The file sink's commit log makes every page land exactly once.
* :func:`channel_daily_stream` keeps the marketplace rows of the daily channel
  mart up to date, including late orders for days already reported.
* :func:`late_arrivals_stream` counts, per arrival day, elements received and
  those received more than 48 hours after they were placed.
* :func:`watermarked_sales_stream` computes daily sales on event time with a
  watermark and writes each day once, when late data is no longer accepted.

Every starter returns the running :class:`StreamingQuery`. ``trigger`` is a
keyword mapping for ``DataStreamWriter.trigger``; the default processes what
has arrived and stops, which suits a scheduled job, and a long-running job
passes for example ``{"processingTime": "1 minute"}``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.columns import MONEY, count_where, hours_between, money_per, safe_timestamp, surrogate_key
from shoplake.operators.marketplace import LATE_AFTER_HOURS
from shoplake.operators.marts import MARKETPLACE_CHANNEL, kept_marketplace_orders, marketplace_channel_daily
from shoplake.operators.staging import stg_marketplace_orders
from shoplake.plans.models_sql import safe_timestamp_sql
from shoplake.session import is_directory
from shoplake.sources.raw import CHECK_RESULTS_SCHEMA, FEED_SCHEMA, unwrap_feed
from shoplake.sources.tables import replace_table

RUN_AVAILABLE = {"availableNow": True}
# How long the watermarked job waits for late orders before a day is final.
DEFAULT_LATENESS = "7 days"


def watch_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file
    through a glob that matches only its own name."""
    if is_directory(spark, path):
        return path
    head, name = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed pages as a stream, one row per page file row."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))


def read_check_results_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored check results as a stream."""
    reader = spark.readStream.schema(CHECK_RESULTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))


def _writer(df: DataFrame, checkpoint: str, trigger: Mapping[str, object] | None, mode: str):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or RUN_AVAILABLE))


def ingest_feed_stream(
    pages: DataFrame, sink_path: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append every order element of every page to a Parquet table, with the
    page's ``page_id`` and ``fetched_at`` and the micro-batch's write time as
    ``_loaded_at``. A re-sent page is a new page, so its orders land again."""
    rows = unwrap_feed(pages, keep_page=True).withColumn("_loaded_at", F.current_timestamp())
    return _writer(rows, checkpoint, trigger, "append").format("parquet").start(sink_path)


def _replace_each_batch(root: str, database: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, root, database, name)

    return write


def channel_daily_stream(
    pages: DataFrame, root: str, database: str, name: str, checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Keep the marketplace channel's daily rows current as pages arrive.

    A running aggregate per order day lives in the checkpoint's state store;
    after each micro-batch the whole daily result (one row per day, so small)
    replaces the stored table atomically.
    """
    daily = marketplace_channel_daily(stg_marketplace_orders(unwrap_feed(pages)))
    writer = _writer(daily, checkpoint, trigger, "complete")
    return writer.foreachBatch(_replace_each_batch(root, database, name)).start()


def late_arrival_counts(pages: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per UTC arrival day: elements, late elements, unparsed order times and
    the largest delay in hours. Works on a batch or a streaming frame. A day on
    which only empty pages arrived has a row of zeros."""
    elements = pages.select("fetched_at", F.explode_outer("orders").alias("o"))
    delays = elements.select(
        F.to_date("fetched_at").alias("arrival_date"),
        F.col("o").isNotNull().alias("is_order"),
        hours_between("fetched_at", F.expr(safe_timestamp("o.ordered_at"))).alias("delay"),
    )
    return delays.groupBy("arrival_date").agg(
        count_where(F.col("is_order")).alias("arrived"),
        count_where(F.col("delay") > hours).alias("late"),
        count_where(F.col("is_order") & F.col("delay").isNull()).alias("unparsed"),
        F.max("delay").alias("max_delay_hours"),
    )


def late_arrivals_stream(
    pages: DataFrame, root: str, database: str, name: str, checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Maintain :func:`late_arrival_counts` over the feed stream."""
    counts = late_arrival_counts(pages)
    writer = _writer(counts, checkpoint, trigger, "complete")
    return writer.foreachBatch(_replace_each_batch(root, database, name)).start()


def watermarked_daily_sales(pages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Daily marketplace sales on event time with a watermark.

    Orders are kept as the channel mart keeps them and grouped into one-day
    event-time windows of ``ordered_at``. Orders older than the watermark
    (the latest order time seen minus ``lateness``) are no longer accepted,
    and a day's row is final once the watermark passes its end.
    """
    kept = kept_marketplace_orders(stg_marketplace_orders(unwrap_feed(pages)))
    daily = kept.withWatermark("ordered_at", lateness).groupBy(F.window("ordered_at", "1 day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_amount_brl").cast(MONEY).alias("gross_revenue"),
    )
    sales_date = F.to_date(F.col("window.start"))
    return daily.select(
        surrogate_key(sales_date, F.lit(MARKETPLACE_CHANNEL)).alias("sales_id"),
        sales_date.alias("sales_date"),
        F.lit(MARKETPLACE_CHANNEL).alias("channel"),
        "orders",
        "gross_revenue",
        money_per("gross_revenue", "orders").alias("avg_order_value"),
    )


def watermarked_sales_stream(
    pages: DataFrame, sink_path: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Append each finalised day of :func:`watermarked_daily_sales` to a
    Parquet table, exactly once."""
    daily = watermarked_daily_sales(pages, lateness)
    return _writer(daily, checkpoint, trigger, "append").format("parquet").start(sink_path)


# The final state of :func:`late_arrival_counts` stated as plain SQL (DuckDB
# dialect) over the whole feed table, for testing.

LATE_ARRIVALS_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS arrival_date, count(o) AS arrived,
  count(*) FILTER (WHERE delay > {LATE_AFTER_HOURS}) AS late,
  count(*) FILTER (WHERE o IS NOT NULL AND ts IS NULL) AS unparsed,
  max(delay) AS max_delay_hours
FROM (
  SELECT e.fetched_at, e.o, s.ts, (epoch_us(e.fetched_at) - epoch_us(s.ts)) / 3600000000.0 AS delay
  FROM (
    SELECT fetched_at, unnest(CASE WHEN len(orders) > 0 THEN orders ELSE [NULL] END) AS o FROM marketplace_feed
  ) e,
    LATERAL (SELECT {safe_timestamp_sql('e.o.ordered_at')} AS ts) s
) d
GROUP BY 1
"""
