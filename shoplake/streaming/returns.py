"""Daily return on ad spend, kept up to date while orders, lines, feed pages and ad records arrive.

The sources feed one streaming query, so each may run ahead of the others. A micro-batch

1. lands its order and line rows in buckets of the order id, and works out the store
   revenue of those buckets from all their landed rows, so an order and its lines find
   each other whichever came first;
2. stores its own daily sums of ad spend and marketplace revenue;
3. adds up the days from these small tables and replaces the result.

Everything is stored under the number of the micro-batch, so one that is repeated after
a restart replaces its own rows and counts nothing twice. No row is ever too late.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.ads import daily_return_on_ad_spend
from shoplake.operators.marts import STORE_CHANNEL, kept_store_orders, marketplace_channel_daily
from shoplake.operators.orders import int_order_items, int_order_payments, int_orders_enriched
from shoplake.operators.staging import stg_ad_spend, stg_marketplace_orders, stg_order_items, stg_order_payments, stg_orders
from shoplake.sources.raw import AD_SPEND_SCHEMA, FEED_SCHEMA, STORE_COLUMNS, as_text_table, unwrap_feed
from shoplake.sources.tables import replace_buckets, replace_table, scan_buckets, with_loaded_at
from shoplake.streaming.feed import RUN_AVAILABLE, watch_path

BUCKETS = 16
SALES = "sales_date date, channel string, gross_revenue decimal(38,9)"
SPEND = "spend_date date, spend_brl decimal(38,9)"


def _text_schema(table: str) -> str:
    return ", ".join(f"{column} string" for column in STORE_COLUMNS[table])


# Payments say nothing about item revenue, so they are not watched.
SOURCES = {
    "store_orders": _text_schema("store_orders"),
    "store_order_items": _text_schema("store_order_items"),
    "marketplace_feed": FEED_SCHEMA,
    "ad_spend": AD_SPEND_SCHEMA,
}


def read_sources_stream(spark: SparkSession, paths: Mapping[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """All sources as one stream; a row fills the column named like its source."""
    frames = []
    for name, schema in SOURCES.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        frames.append(reader.parquet(watch_path(spark, paths[name])).select(F.struct("*").alias(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


@dataclass(frozen=True)
class ReturnStore:
    """Where the landed rows, the daily sums and the result live."""

    root: str
    database: str
    name: str = "daily_return_on_ad_spend"

    @property
    def parts(self) -> str:
        return f"{self.root.rstrip('/')}/{self.database}.db/{self.name}_parts"


def _bucket(key: str = "order_id") -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


def _store_revenue(spark: SparkSession, store: ReturnStore, buckets: list[int]) -> DataFrame:
    """Revenue by bucket and day, from all landed rows of some buckets."""

    def landed(table: str) -> DataFrame:
        schema = f"{_text_schema(table)}, batch_id int, bucket int"
        rows = spark.read.schema(schema).parquet(f"{store.parts}/{table}").where(F.col("bucket").isin(buckets))
        return as_text_table(rows.select(*STORE_COLUMNS[table]))

    no_payments = spark.createDataFrame([], _text_schema("store_payments"))
    enriched = int_orders_enriched(
        stg_orders(landed("store_orders")),
        int_order_items(stg_order_items(landed("store_order_items"))),
        int_order_payments(stg_order_payments(no_payments)),
    )
    daily = kept_store_orders(enriched).groupBy(_bucket().alias("bucket"), F.col("purchased_date").alias("sales_date"))
    return daily.agg(F.sum("items_value").alias("gross_revenue")).withColumn("channel", F.lit(STORE_CHANNEL))


def return_batch(store: ReturnStore):
    """The ``foreachBatch`` function that lands a micro-batch and updates the days."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def of(source: str) -> DataFrame:
            return batch.where(F.col(source).isNotNull()).select(f"{source}.*")

        touched = set()
        for table in ("store_orders", "store_order_items"):
            folder = f"{store.parts}/{table}/batch_id={batch_id}"
            of(table).withColumn("bucket", _bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
            landed = spark.read.schema(f"{_text_schema(table)}, bucket int").parquet(folder)
            touched |= {row.bucket for row in landed.select("bucket").distinct().collect()}  # at most BUCKETS numbers
        if touched:
            replace_buckets(_store_revenue(spark, store, sorted(touched)), store.root, store.database, f"{store.name}_store")

        spend = stg_ad_spend(with_loaded_at(of("ad_spend"))).groupBy("spend_date").agg(F.sum("spend_brl").alias("spend_brl"))
        spend.write.mode("overwrite").parquet(f"{store.parts}/spend/batch_id={batch_id}")
        feed = marketplace_channel_daily(stg_marketplace_orders(with_loaded_at(unwrap_feed(of("marketplace_feed")))))
        feed.select("sales_date", "channel", "gross_revenue").write.mode("overwrite").parquet(f"{store.parts}/feed/batch_id={batch_id}")

        sales = spark.read.schema(SALES).parquet(f"{store.parts}/feed").select("sales_date", "channel", "gross_revenue")
        sales = sales.unionByName(scan_buckets(spark, store.root, store.database, f"{store.name}_store", SALES))
        spend = spark.read.schema(SPEND).parquet(f"{store.parts}/spend")
        replace_table(daily_return_on_ad_spend(spend, sales), store.root, store.database, store.name)

    return apply


def return_on_ad_spend_stream(
    rows: DataFrame, store: ReturnStore, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Keep the table of :func:`daily_return_on_ad_spend` up to date from :func:`read_sources_stream`."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or RUN_AVAILABLE))
    return writer.foreachBatch(return_batch(store)).start()
