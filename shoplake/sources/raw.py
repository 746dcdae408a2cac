"""Raw tables: the inputs exactly as the loaders land them.

Store exports are text: every column a string, with NA tokens turned into
NULL. Ad spend keeps the JSON types. The marketplace feed is unwrapped from
its page envelope into one row per order. Nothing is filtered or
de-duplicated here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import null_if_na_sql
from shoplake.sources.tables import with_loaded_at

# Source tables exported from the web store as CSV, in load order.
STORE_TABLES = [
    "store_orders",
    "store_customers",
    "store_order_items",
    "store_payments",
    "store_products",
    "store_sellers",
    "category_translation",
]

# Columns the models read from each store export.
STORE_COLUMNS = {
    "store_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "store_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    "store_order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ],
    "store_payments": [
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ],
    "store_products": [
        "product_id", "product_category_name", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "store_sellers": [
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    ],
    "category_translation": [
        "product_category_name", "product_category_name_english",
    ],
}

AD_SPEND_SCHEMA = T.StructType([
    T.StructField("ad_record_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("spend_brl", T.DoubleType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

MARKETPLACE_ORDER_SCHEMA = T.StructType([
    T.StructField("marketplace_order_id", T.StringType()),
    T.StructField("ordered_at", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("gross_amount_brl", T.DoubleType()),
    T.StructField("marketplace_fee_brl", T.DoubleType()),
    T.StructField("shipping_state", T.StringType()),
])

FEED_META_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("currency", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("meta", FEED_META_SCHEMA),
    T.StructField("orders", T.ArrayType(MARKETPLACE_ORDER_SCHEMA)),
])

CHECK_RESULTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("generated_at", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("depends_on", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("execution_time", T.DoubleType()),
])

MARKETPLACE_COLUMNS = [f.name for f in MARKETPLACE_ORDER_SCHEMA.fields]
AD_SPEND_COLUMNS = [f.name for f in AD_SPEND_SCHEMA.fields]


def as_text_table(df: DataFrame) -> DataFrame:
    """Every column as string, with exact NA tokens as NULL."""
    return df.selectExpr(*[null_if_na_sql(c) for c in df.columns])


def unwrap_feed(feed: DataFrame, keep_page: bool = False) -> DataFrame:
    """One row per element of ``orders`` over all pages; empty pages give none.

    The envelope (``meta``) is dropped. With ``keep_page`` the page's
    ``page_id`` and ``fetched_at`` are kept in front of the order fields.
    """
    page_cols = ["page_id", "fetched_at"] if keep_page else []
    exploded = feed.select(*page_cols, F.explode("orders").alias("o"))
    return exploded.select(*page_cols, *[F.col("o")[c].alias(c) for c in MARKETPLACE_COLUMNS])


def unwrap_feed_positions(feed: DataFrame) -> DataFrame:
    """Like :func:`unwrap_feed` with the page and the element's position in it."""
    exploded = feed.select("page_id", "fetched_at", F.posexplode("orders").alias("pos", "o"))
    return exploded.select(
        "page_id", "fetched_at", "pos", *[F.col("o")[c].alias(c) for c in MARKETPLACE_COLUMNS]
    )


class RawTables:
    """The nine raw inputs of the models.

    Each input is given as a DataFrame or as a function that makes one. A
    function is called the first time its table is used, so a job that needs
    three tables never opens the other six.
    """

    NAMES = (
        "store_orders",
        "store_customers",
        "store_order_items",
        "store_payments",
        "store_products",
        "store_sellers",
        "category_translation",
        "ad_spend",
        "marketplace_orders",
    )

    def __init__(self, **frames: DataFrame | Callable[[], DataFrame]):
        missing = set(self.NAMES) - set(frames)
        unknown = set(frames) - set(self.NAMES)
        if missing or unknown:
            raise TypeError(f"raw tables: missing {sorted(missing)}, unknown {sorted(unknown)}")
        self._sources = dict(frames)
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    def replace(self, **frames: DataFrame | Callable[[], DataFrame]) -> "RawTables":
        return RawTables(**{**self._sources, **frames})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.NAMES}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_store_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A store export from a folder of Parquet copies, loaded as raw text."""
    df = read_table(spark, folder, name)
    return as_text_table(df.select(*STORE_COLUMNS[name]))


def read_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "ad_spend")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in AD_SPEND_SCHEMA.fields])


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marketplace_feed")


def read_check_results(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "check_results")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CHECK_RESULTS_SCHEMA.fields])


def raw_from_folder(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> RawTables:
    """The raw tables as the loaders land them, read from a folder of Parquet
    copies of the sources. Ad spend and marketplace orders carry the load
    instant ``loaded_at`` (now, by default) into their staging models."""
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc)
    store = {name: partial(read_store_table, spark, folder, name) for name in STORE_TABLES}
    return RawTables(
        **store,
        ad_spend=lambda: with_loaded_at(read_ad_spend(spark, folder), loaded_at),
        marketplace_orders=lambda: with_loaded_at(unwrap_feed(read_feed(spark, folder)), loaded_at),
    )
