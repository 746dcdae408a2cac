"""Approximate reports: distinct counts, quantiles and heavy products.

Distinct counts use theta sketches. A sketch keeps at most ``2^lg_k`` hashes
per group, so a group's state is bounded however many rows it has, and
sketches built per partition merge map-side before the shuffle. Below that
many distinct values a sketch holds every hash and its count is exact; above
it the relative standard error is about ``1 / sqrt(2^lg_k)``.

Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), whose
rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start
from shoplake.operators.marts import (
    MARKETPLACE_CHANNEL,
    STORE_CHANNEL,
    kept_marketplace_orders,
    kept_store_orders,
)

# Sketch sizes: 2^14 hashes give about 0.8% standard error (a 5% bound is
# more than six standard errors away); 2^15 give about 0.55% (3% is more
# than five). Both are exact below 16,384 and 32,768 distinct values.
DAILY_CUSTOMERS_LG_K = 14
MONTHLY_ORDERS_LG_K = 15
# Rank error of the quantile summaries, as a fraction of n: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
HEAVY_PRODUCT_SHARE = 0.01


def distinct_estimate(column: str, lg_k: int) -> F.Column:
    """Aggregate: estimated distinct non-NULL values of a column."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), lg_k)).cast("bigint")


def approx_daily_distinct_customers(pairs: DataFrame, lg_k: int = DAILY_CUSTOMERS_LG_K) -> DataFrame:
    """Per sales day, the estimated number of distinct real customers among
    kept direct-store orders paired with a customer row."""
    kept = kept_store_orders(pairs)
    return kept.groupBy(F.col("purchased_date").alias("sales_date")).agg(
        distinct_estimate("customer_unique_id", lg_k).alias("customers")
    )


def approx_order_value_quantiles(
    enriched: DataFrame, marketplace: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile order value per channel and month.

    Store orders contribute their item value, marketplace orders their gross
    amount. Both channels are unioned as (channel, month, value) rows and
    summarised in one aggregate.
    """
    store = kept_store_orders(enriched).select(
        F.lit(STORE_CHANNEL).alias("channel"),
        month_start("purchased_date").alias("month"),
        F.col("items_value").cast("double").alias("value"),
    )
    market = kept_marketplace_orders(marketplace).where(F.col("gross_amount_brl").isNotNull()).select(
        F.lit(MARKETPLACE_CHANNEL).alias("channel"),
        month_start("order_date").alias("month"),
        F.col("gross_amount_brl").cast("double").alias("value"),
    )
    values = store.unionByName(market).where(F.col("value").isNotNull())
    per_group = values.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", QUANTILES, accuracy).alias("q"),
    )
    return per_group.select(
        "channel", "month", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_heavy_products(items: DataFrame, share: float = HEAVY_PRODUCT_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with line counts.

    Line counts per product are combined map-side, so even a product with a
    large share of all lines costs one partial row per partition; the counts
    are then exact, which is within any error bound. The total is a scalar
    subquery over the same scan.
    """
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    total = items.select(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("lines") >= F.lit(share) * total)


def approx_monthly_marketplace_buyers_states(
    marketplace: DataFrame, lg_k: int = MONTHLY_ORDERS_LG_K
) -> DataFrame:
    """Estimated distinct marketplace order ids per month and shipping state;
    an order sent again on a later page counts once."""
    dated = marketplace.where(F.col("order_date").isNotNull() & F.col("marketplace_order_id").isNotNull())
    return dated.groupBy(month_start("order_date").alias("month"), "shipping_state").agg(
        distinct_estimate("marketplace_order_id", lg_k).alias("orders")
    )
