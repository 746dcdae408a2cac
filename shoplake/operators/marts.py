"""Marts: daily sales, sales by channel, the customer dimension and ad
performance, plus two small operational reports.

Status lists and channel labels are parameters; their defaults are the
business rules. Note that the two channels spell the cancelled status
differently, and a NULL status is dropped from sales but counts as spend in
the customer dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import (
    MONEY,
    if_in,
    latest_non_null,
    money_per,
    not_in_or_null,
    ratio,
    surrogate_key,
)

# Direct-store statuses that are not sales.
STORE_EXCLUDED_STATUSES = ["canceled", "unavailable"]
# Marketplace statuses that are not sales.
MARKETPLACE_EXCLUDED_STATUSES = ["cancelled", "returned"]
STORE_CHANNEL = "olist"
MARKETPLACE_CHANNEL = "marketplace"


def kept_store_orders(enriched: DataFrame, excluded: Sequence[str] = STORE_EXCLUDED_STATUSES) -> DataFrame:
    """Enriched rows that count as direct-store sales."""
    return enriched.where(not_in_or_null("order_status", excluded) & F.col("purchased_date").isNotNull())


def kept_marketplace_orders(
    marketplace: DataFrame, excluded: Sequence[str] = MARKETPLACE_EXCLUDED_STATUSES
) -> DataFrame:
    """Staged marketplace rows that count as sales."""
    return marketplace.where(not_in_or_null("status", excluded) & F.col("order_date").isNotNull())


def fct_sales(enriched: DataFrame, excluded: Sequence[str] = STORE_EXCLUDED_STATUSES) -> DataFrame:
    """Per day, direct channel: orders, item and freight revenue, average order value."""
    daily = kept_store_orders(enriched, excluded).groupBy(F.col("purchased_date").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_value").cast(MONEY).alias("items_revenue"),
        F.sum("freight_value").cast(MONEY).alias("freight_revenue"),
    )
    return daily.select(
        "sales_date",
        "orders",
        "items_revenue",
        "freight_revenue",
        money_per("items_revenue", "orders").alias("avg_order_value"),
    )


def _channel_rows(daily: DataFrame, channel: str) -> DataFrame:
    return daily.select(
        surrogate_key("sales_date", F.lit(channel)).alias("sales_id"),
        "sales_date",
        F.lit(channel).alias("channel"),
        "orders",
        "gross_revenue",
        money_per("gross_revenue", "orders").alias("avg_order_value"),
    )


def store_channel_daily(sales: DataFrame) -> DataFrame:
    return _channel_rows(sales.withColumnRenamed("items_revenue", "gross_revenue"), STORE_CHANNEL)


def marketplace_channel_daily(
    marketplace: DataFrame, excluded: Sequence[str] = MARKETPLACE_EXCLUDED_STATUSES
) -> DataFrame:
    daily = kept_marketplace_orders(marketplace, excluded).groupBy(
        F.col("order_date").alias("sales_date")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_amount_brl").cast(MONEY).alias("gross_revenue"),
    )
    return _channel_rows(daily, MARKETPLACE_CHANNEL)


def fct_sales_by_channel(sales: DataFrame, marketplace: DataFrame) -> DataFrame:
    """Per day and channel: orders, gross revenue and average order value.

    The direct channel's days are those of :func:`fct_sales`. The marketplace is
    aggregated on its own before the bag union, so only daily rows are unioned.
    """
    return store_channel_daily(sales).unionByName(marketplace_channel_daily(marketplace))


def customer_order_pairs(customers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Customer rows paired with their orders on equal customer id.

    An inner equi-join: NULL ids never pair, and repeated rows pair again. The
    join key is the per-order customer id, which is close to unique, so the
    join does not suffer from the heavy buyers that share a unique id.
    """
    c = customers.select("customer_id", "customer_unique_id", "city", "state")
    o = enriched.select(
        "customer_id", "order_id", "order_status", "purchased_at", "purchased_date",
        "items_value", "freight_value", "is_delivered_late",
    )
    return c.join(o, "customer_id", "inner")


def dim_customers(
    customers: DataFrame, enriched: DataFrame, excluded: Sequence[str] = STORE_EXCLUDED_STATUSES
) -> DataFrame:
    """One row per customer_unique_id that has at least one order.

    Canceled orders count towards order counts, dates and location; only spend
    leaves them out. Latest city and state are picked independently, each the
    newest non-NULL value. Every aggregate keeps bounded state per group, so a
    buyer with a large share of all orders is combined map-side like any other.
    """
    spent = if_in("order_status", excluded, F.lit(0).cast(MONEY), F.col("items_value"))
    pairs = customer_order_pairs(customers, enriched.withColumn("items_value", spent))
    dim = pairs.groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.min("purchased_at").alias("first_order_at"),
        F.max("purchased_at").alias("last_order_at"),
        F.sum("items_value").cast(MONEY).alias("total_items_spent"),
        latest_non_null("city", "purchased_at").alias("last_city"),
        latest_non_null("state", "purchased_at").alias("last_state"),
    )
    return dim.select(
        "customer_unique_id",
        "order_count",
        "first_order_at",
        "last_order_at",
        "total_items_spent",
        "last_city",
        "last_state",
        (F.col("order_count") > 1).alias("is_repeat_customer"),
    )


def fct_ad_performance(ad_spend: DataFrame) -> DataFrame:
    """One row per ad record, not aggregated: id, spend, counts, CTR and CPC."""
    return ad_spend.select(
        surrogate_key("spend_date", "platform", "campaign_name").alias("ad_performance_id"),
        "spend_date",
        "platform",
        "campaign_name",
        "spend_brl",
        "impressions",
        "clicks",
        ratio("clicks", "impressions").alias("ctr"),
        money_per("spend_brl", "clicks").alias("cpc_brl"),
    )


def spend_by_platform(ad_spend_raw: DataFrame) -> DataFrame:
    """Total spend per non-NULL platform, 0 when no spend is known, to 2 places.

    Spend is summed as exact decimals, so the total does not depend on the
    order in which partitions are combined.
    """
    total = F.coalesce(F.sum(F.col("spend_brl").try_cast(MONEY)), F.lit(0).cast(MONEY))
    return (
        ad_spend_raw.where(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(F.bround(total, 2).cast("double").alias("total_spend_brl"))
    )


def status_counts(df: DataFrame, column: str = "status", count_name: str = "order_count") -> DataFrame:
    """Frequency of each non-NULL value, largest first, then by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(column))
    )
