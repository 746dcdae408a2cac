"""Customer reports over the customer dimension and customer-order pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY, count_where, month_start, ratio, utc_date
from shoplake.plans.models_sql import DIM_CUSTOMERS_SQL, INT_ORDERS_ENRICHED_SQL, STG_CUSTOMERS_SQL


def customer_cohorts(dim: DataFrame) -> DataFrame:
    """Per month of first order: customers, repeat customers, rate and spend."""
    cohorts = dim.groupBy(month_start("first_order_at").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("is_repeat_customer")).alias("repeat_customers"),
        F.sum("total_items_spent").cast(MONEY).alias("spend"),
    )
    return cohorts.select(
        "cohort_month", "customers", "repeat_customers",
        ratio("repeat_customers", "customers").alias("repeat_rate"), "spend",
    )


def repeat_rate_by_state(dim: DataFrame) -> DataFrame:
    """Per latest state: customers, repeat customers, repeat rate, mean orders."""
    per_state = dim.groupBy(F.col("last_state").alias("state")).agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("is_repeat_customer")).alias("repeat_customers"),
        F.avg(F.col("order_count").cast("double")).alias("avg_orders"),
    )
    return per_state.select(
        "state", "customers", "repeat_customers",
        ratio("repeat_customers", "customers").alias("repeat_rate"), "avg_orders",
    )


def top_customers_by_spend(dim: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest spend, NULL last, ties by id.

    Planned as a distributed top-k: each partition keeps its best ``n`` rows and
    only those are merged, so the ranking window sees at most ``n`` rows.
    """
    order = [F.col("total_items_spent").desc_nulls_last(), F.col("customer_unique_id").asc_nulls_last()]
    top = dim.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "customer_unique_id", "total_items_spent", "order_count", "last_city", "last_state",
    )


def daily_new_customers(pairs: DataFrame) -> DataFrame:
    """Per day: customers placing their first order, and returning orders.

    An order is returning when it was placed after its customer's first order.
    First orders are taken out by customer and time together, so the orders of
    a buyer who holds a large share of them spread over all tasks.
    """
    dated = pairs.where(F.col("purchased_at").isNotNull()).select("customer_unique_id", "order_id", "purchased_at")
    firsts = dated.groupBy("customer_unique_id").agg(F.min("purchased_at").alias("purchased_at"))
    new = firsts.groupBy(utc_date("purchased_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.lit(0).cast("bigint").alias("returning_orders"),
    )
    later = dated.where(F.col("customer_unique_id").isNotNull()).join(
        firsts, ["customer_unique_id", "purchased_at"], "left_anti"
    )
    returning = later.groupBy(utc_date("purchased_at").alias("day")).agg(
        F.lit(0).cast("bigint").alias("new_customers"),
        F.countDistinct("order_id").alias("returning_orders"),
    )
    return new.unionByName(returning).groupBy("day").agg(
        F.sum("new_customers").cast("bigint").alias("new_customers"),
        F.sum("returning_orders").cast("bigint").alias("returning_orders"),
    )


def customer_location_changes(customers: DataFrame) -> DataFrame:
    """Customers recorded in at least two distinct cities (exact text)."""
    per_person = customers.groupBy("customer_unique_id").agg(
        F.countDistinct("city").alias("cities"),
        F.countDistinct("state").alias("states"),
        F.countDistinct("customer_id").alias("customer_ids"),
    )
    return per_person.where(F.col("cities") >= 2)


def freight_share_by_state(pairs: DataFrame) -> DataFrame:
    """Per customer state: pairs, item value, freight and freight share."""
    per_state = pairs.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_value").cast(MONEY).alias("items_value"),
        F.sum("freight_value").cast(MONEY).alias("freight_value"),
    )
    return per_state.select(
        "state", "orders", "items_value", "freight_value",
        ratio("freight_value", F.col("items_value") + F.col("freight_value")).alias("freight_share"),
    )


def late_delivery_by_state(pairs: DataFrame) -> DataFrame:
    """Per customer state: judged and late distinct orders, and the late share."""
    per_state = pairs.groupBy("state").agg(
        F.countDistinct(F.when(F.col("is_delivered_late").isNotNull(), F.col("order_id"))).alias("judged_orders"),
        F.countDistinct(F.when(F.col("is_delivered_late"), F.col("order_id"))).alias("late_orders"),
    )
    return per_state.where(F.col("judged_orders") > 0).select(
        "state", "judged_orders", "late_orders", ratio("late_orders", "judged_orders").alias("late_rate")
    )


# The reports above stated as plain SQL (DuckDB dialect) over the source
# tables, for testing.

CUSTOMER_COHORTS_SQL = f"""
SELECT date_trunc('month', first_order_at)::DATE AS cohort_month, count(*) AS customers,
  count(*) FILTER (WHERE is_repeat_customer) AS repeat_customers,
  (count(*) FILTER (WHERE is_repeat_customer))::DOUBLE / count(*) AS repeat_rate,
  CAST(sum(total_items_spent) AS DECIMAL(38,9)) AS spend
FROM ({DIM_CUSTOMERS_SQL}) d GROUP BY 1
"""

REPEAT_RATE_BY_STATE_SQL = f"""
SELECT last_state AS state, count(*) AS customers,
  count(*) FILTER (WHERE is_repeat_customer) AS repeat_customers,
  (count(*) FILTER (WHERE is_repeat_customer))::DOUBLE / count(*) AS repeat_rate,
  avg(order_count::DOUBLE) AS avg_orders
FROM ({DIM_CUSTOMERS_SQL}) d GROUP BY last_state
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY total_items_spent DESC NULLS LAST, customer_unique_id) AS rank,
  customer_unique_id, total_items_spent, order_count, last_city, last_state
FROM ({DIM_CUSTOMERS_SQL}) d
ORDER BY rank LIMIT 100
"""

DAILY_NEW_CUSTOMERS_SQL = f"""
WITH dim AS ({DIM_CUSTOMERS_SQL}),
pairs AS (
  SELECT c.customer_unique_id, e.order_id, e.purchased_at
  FROM ({STG_CUSTOMERS_SQL}) c JOIN ({INT_ORDERS_ENRICHED_SQL}) e ON c.customer_id = e.customer_id
),
new AS (
  SELECT CAST(first_order_at AS DATE) AS day, count(*) AS new_customers
  FROM dim WHERE first_order_at IS NOT NULL GROUP BY 1
),
ret AS (
  SELECT CAST(p.purchased_at AS DATE) AS day,
    count(DISTINCT p.order_id) FILTER (WHERE p.purchased_at > d.first_order_at) AS returning_orders
  FROM pairs p JOIN dim d USING (customer_unique_id)
  WHERE p.purchased_at IS NOT NULL GROUP BY 1
)
SELECT COALESCE(new.day, ret.day) AS day, COALESCE(new_customers, 0) AS new_customers,
  COALESCE(returning_orders, 0) AS returning_orders
FROM new FULL OUTER JOIN ret ON new.day = ret.day
"""

CUSTOMER_LOCATION_CHANGES_SQL = f"""
SELECT customer_unique_id, count(DISTINCT city) AS cities, count(DISTINCT state) AS states,
  count(DISTINCT customer_id) AS customer_ids
FROM ({STG_CUSTOMERS_SQL}) c GROUP BY customer_unique_id HAVING count(DISTINCT city) >= 2
"""

_PAIRS_SQL = f"""
SELECT c.state, e.* FROM ({STG_CUSTOMERS_SQL}) c JOIN ({INT_ORDERS_ENRICHED_SQL}) e ON c.customer_id = e.customer_id
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
SELECT state, count(*) AS orders, CAST(sum(items_value) AS DECIMAL(38,9)) AS items_value,
  CAST(sum(freight_value) AS DECIMAL(38,9)) AS freight_value,
  CASE WHEN sum(items_value) + sum(freight_value) <> 0
    THEN sum(freight_value)::DOUBLE / (sum(items_value) + sum(freight_value))::DOUBLE END AS freight_share
FROM ({_PAIRS_SQL}) p GROUP BY state
"""

LATE_DELIVERY_BY_STATE_SQL = f"""
SELECT state, count(DISTINCT order_id) FILTER (WHERE is_delivered_late IS NOT NULL) AS judged_orders,
  count(DISTINCT order_id) FILTER (WHERE is_delivered_late) AS late_orders,
  (count(DISTINCT order_id) FILTER (WHERE is_delivered_late))::DOUBLE
    / count(DISTINCT order_id) FILTER (WHERE is_delivered_late IS NOT NULL) AS late_rate
FROM ({_PAIRS_SQL}) p GROUP BY state
HAVING count(DISTINCT order_id) FILTER (WHERE is_delivered_late IS NOT NULL) > 0
"""
