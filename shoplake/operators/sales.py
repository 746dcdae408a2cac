"""Sales and fulfilment reports over orders and the channel mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY, days_between, money_per, month_start
from shoplake.plans.models_sql import FCT_SALES_BY_CHANNEL_SQL, STG_ORDERS_SQL


def monthly_sales_by_channel(sales_by_channel: DataFrame) -> DataFrame:
    """Monthly orders, gross revenue and average order value per channel."""
    monthly = sales_by_channel.groupBy(month_start("sales_date").alias("month"), "channel").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
    )
    return monthly.select(
        "month", "channel", "orders", "gross_revenue", money_per("gross_revenue", "orders").alias("avg_order_value")
    )


def delivery_time_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, mean and longest delivery in days,
    and the share delivered after the estimate (no estimate is not late)."""
    delivered = orders.where(F.col("purchased_at").isNotNull() & F.col("delivered_to_customer_at").isNotNull())
    days = days_between("delivered_to_customer_at", "purchased_at")
    late = F.coalesce(F.col("delivered_to_customer_at") > F.col("estimated_delivery_at"), F.lit(False))
    return delivered.groupBy(month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
        F.avg(late.cast("double")).alias("late_share"),
    )


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status, and each status's share of the month.

    The share uses a window partitioned by month over the aggregated rows, so
    it sees at most one row per status of that month.
    """
    counts = orders.groupBy(month_start("purchased_at").alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.select("month", "order_status", "orders", (F.col("orders") / month_total).cast("double").alias("share"))


# The reports above stated as plain SQL (DuckDB dialect) over the source
# tables, for testing.

MONTHLY_SALES_BY_CHANNEL_SQL = f"""
SELECT date_trunc('month', sales_date)::DATE AS month, channel, CAST(sum(orders) AS BIGINT) AS orders,
  CAST(sum(gross_revenue) AS DECIMAL(38,9)) AS gross_revenue,
  round(sum(gross_revenue) / sum(orders), 9)::DECIMAL(38,9) AS avg_order_value
FROM ({FCT_SALES_BY_CHANNEL_SQL}) c GROUP BY 1, 2
"""

DELIVERY_TIME_BY_MONTH_SQL = f"""
SELECT date_trunc('month', purchased_at)::DATE AS month, count(*) AS delivered,
  avg((epoch_us(delivered_to_customer_at) - epoch_us(purchased_at)) / 86400000000.0) AS avg_days,
  max((epoch_us(delivered_to_customer_at) - epoch_us(purchased_at)) / 86400000000.0) AS max_days,
  (count(*) FILTER (WHERE delivered_to_customer_at > estimated_delivery_at))::DOUBLE / count(*) AS late_share
FROM ({STG_ORDERS_SQL}) o
WHERE purchased_at IS NOT NULL AND delivered_to_customer_at IS NOT NULL
GROUP BY 1
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT month, order_status, orders, orders::DOUBLE / sum(orders) OVER (PARTITION BY month) AS share
FROM (
  SELECT date_trunc('month', purchased_at)::DATE AS month, order_status, count(*) AS orders
  FROM ({STG_ORDERS_SQL}) o GROUP BY 1, 2
) m
"""
