"""Customers and sellers over time: return intervals, addresses and how new sellers grow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY, money_or_zero, money_per, not_in_or_null
from shoplake.functions.timelines import nearest
from shoplake.operators.marts import STORE_EXCLUDED_STATUSES
from shoplake.plans.models_sql import INT_ORDERS_ENRICHED_SQL, STG_CUSTOMERS_SQL, STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL
from shoplake.sources.tables import staged

PERCENTILES = [10, 25, 50, 75, 90]
DAY_MICROS = 86_400_000_000
# A seller's first month and all later ones last so many days.
MONTH_DAYS = 30


def customer_return_intervals(pairs: DataFrame) -> DataFrame:
    """Time between a customer's consecutive orders, by cohort year and percentile.

    Each customer's last order leaves an open interval up to the latest order of all. The
    share that has returned within a time counts open intervals for as long as they last
    (a Kaplan-Meier estimate), so recent customers don't look lost.
    """
    customer = "customer_unique_id"
    dated = pairs.where(F.col("order_id").isNotNull() & F.col("purchased_at").isNotNull())
    orders = dated.groupBy(customer, "order_id").agg(F.min("purchased_at").alias("placed_at"))
    latest = orders.agg(F.max("placed_at")).scalar()
    cohorts = orders.groupBy(customer).agg(F.year(F.min("placed_at")).cast("bigint").alias("cohort_year"))
    spans = nearest(orders, customer, ["placed_at", "order_id"], F.col("placed_at"), "next_at", later=True).join(cohorts, customer)
    length = F.unix_micros(F.coalesce("next_at", latest)) - F.unix_micros("placed_at")
    lengths = spans.groupBy("cohort_year", length.alias("length")).agg(F.count("*").alias("n"), F.count("next_at").alias("closed"))
    lengths = lengths.withColumn("days", F.floor(F.col("length") / DAY_MICROS))

    # running totals over whole days first, then within each day
    year = Window.partitionBy("cohort_year")
    shorter = year.orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    days = lengths.groupBy("cohort_year", "days").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed")).select(
        "cohort_year", "days", F.sum("closed").over(year).alias("intervals"),
        (F.sum("n").over(year) - F.coalesce(F.sum("n").over(shorter), F.lit(0))).alias("from_day"),
        F.coalesce(F.sum("closed").over(shorter), F.lit(0)).alias("closed_before"),
    )
    in_day = Window.partitionBy("cohort_year", "days").orderBy("length")
    ranked = lengths.join(days, ["cohort_year", "days"]).select(
        "cohort_year", "length", "closed", "intervals",
        (F.col("from_day") - F.sum("n").over(in_day) + F.col("n")).alias("at_least"),
        (F.col("closed_before") + F.sum("closed").over(in_day)).alias("rank"),
    ).where("closed > 0")
    wanted = F.floor((F.col("percentile") * F.col("intervals") + 99) / 100)
    picked = ranked.select("*", F.explode(F.array(*map(F.lit, PERCENTILES))).alias("percentile")).where(
        (F.col("rank") >= wanted) & (F.col("rank") - F.col("closed") < wanted)
    )
    picked = picked.select("cohort_year", F.col("percentile").cast("bigint").alias("percentile"), "intervals", F.col("length").alias("within"))
    # a handful of rows per year, so they go to the lengths
    return ranked.drop("intervals").join(F.broadcast(picked), "cohort_year").where("length <= within").groupBy(
        "cohort_year", "percentile", "intervals", (F.col("within") / DAY_MICROS).alias("days")
    ).agg((1 - F.product(1 - F.col("closed") / F.col("at_least"))).alias("returned_share"))


CUSTOMER_RETURN_INTERVALS_SQL = f"""
WITH orders AS (
  SELECT customer_unique_id AS customer, order_id, min(purchased_at) AS placed
  FROM ({STG_CUSTOMERS_SQL}) c JOIN ({INT_ORDERS_ENRICHED_SQL}) e USING (customer_id)
  WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT year(min(placed) OVER (PARTITION BY customer)) AS cohort_year, placed,
    lead(placed) OVER (PARTITION BY customer ORDER BY placed, order_id) AS next_at
  FROM orders
), lengths AS (
  SELECT cohort_year, epoch_us(COALESCE(next_at, (SELECT max(placed) FROM orders))) - epoch_us(placed) AS length,
    count(*) AS n, count(next_at) AS closed
  FROM spans GROUP BY ALL
), ranked AS (
  SELECT *, 1 - closed / sum(n) OVER (PARTITION BY cohort_year ORDER BY length DESC) AS stays,
    sum(closed) OVER (PARTITION BY cohort_year ORDER BY length) AS rank, sum(closed) OVER (PARTITION BY cohort_year) AS intervals
  FROM lengths
)
SELECT cohort_year, percentile, intervals::BIGINT AS intervals, length / 86400000000.0 AS days,
  1 - (SELECT product(stays) FROM ranked s WHERE s.cohort_year = r.cohort_year AND s.length <= r.length) AS returned_share
FROM ranked r, (SELECT unnest({PERCENTILES}) AS percentile)
WHERE closed > 0 AND rank >= ceil(percentile * intervals / 100) AND rank - closed < ceil(percentile * intervals / 100)
"""


def address_periods(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When each customer's address changed, and every order with the address valid at its time.

    Cities are compared in lower case and without surrounding spaces. A row without city or
    state has no address. Of several addresses at one instant the greatest counts.
    """
    customer = "customer_unique_id"
    city = F.lower(F.trim("city"))
    address = F.when((city != "") & F.col("state").isNotNull(), F.struct(city.alias("city"), "state"))
    # both are read several times below, so they are worked out once
    dated = pairs.where(F.col("purchased_at").isNotNull()).select(customer, "order_id", "purchased_at", address.alias("address"))
    dated = staged(dated, "dated_pairs")
    instants = staged(dated.groupBy(customer, F.col("purchased_at").alias("at")).agg(F.max("address").alias("address")), "instants")
    judged = staged(nearest(instants, customer, ["at"], F.col("address"), "previous"), "judged_instants")
    starts = F.col("address").isNotNull() & ~F.col("address").eqNullSafe(F.col("previous"))
    changes = judged.where(starts).select(customer, F.col("at").alias("valid_from"), "address")
    periods = nearest(changes, customer, ["valid_from"], F.col("valid_from"), "valid_to", later=True)
    periods = periods.select(customer, "valid_from", "valid_to", "address.city", "address.state")

    start = F.when(starts, F.struct(F.col("at").alias("valid_from"), "address"))
    valid = nearest(judged, customer, ["at"], start, "valid", same=True).select(customer, F.col("at").alias("purchased_at"), "valid")
    orders = dated.select("order_id", customer, "purchased_at").where(F.col("order_id").isNotNull())
    orders = orders.repartition(customer, "purchased_at").distinct()  # dealt once, for the join as well
    orders = orders.join(valid, [customer, "purchased_at"]).select(
        "order_id", customer, "purchased_at", "valid.valid_from", "valid.address.city", "valid.address.state"
    )
    return periods, orders


def customer_address_history(periods: DataFrame, orders: DataFrame) -> DataFrame:
    """The periods of :func:`address_periods` with the number of orders in each."""
    key = ["customer_unique_id", "valid_from"]
    counts = orders.where(F.col("valid_from").isNotNull()).groupBy(*key).agg(F.countDistinct("order_id").alias("orders"))
    return periods.join(counts, key, "left").select(*periods.columns, F.coalesce("orders", F.lit(0)).alias("orders"))


CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH pairs AS (
  SELECT customer_unique_id, order_id, purchased_at AS placed,
    CASE WHEN lower(trim(city)) <> '' AND state IS NOT NULL THEN {{'city': lower(trim(city)), 'state': state}} END AS address
  FROM ({STG_CUSTOMERS_SQL}) c JOIN ({INT_ORDERS_ENRICHED_SQL}) e USING (customer_id) WHERE purchased_at IS NOT NULL
), instants AS (
  SELECT customer_unique_id, placed, max(address) AS address FROM pairs WHERE address IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT *, lag(address) OVER (PARTITION BY customer_unique_id ORDER BY placed) AS previous FROM instants
), periods AS (
  SELECT customer_unique_id, placed AS valid_from, lead(placed) OVER (PARTITION BY customer_unique_id ORDER BY placed) AS valid_to, address
  FROM judged WHERE address IS DISTINCT FROM previous
)
SELECT p.customer_unique_id, valid_from, valid_to, p.address.city AS city, p.address.state AS state, count(DISTINCT order_id) AS orders
FROM periods p JOIN pairs o ON o.customer_unique_id = p.customer_unique_id AND placed >= valid_from AND (valid_to IS NULL OR placed < valid_to)
GROUP BY ALL
"""


def seller_onboarding_curve(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue of sellers by whole 30-day months since their first sale.

    A seller counts for the months that have ended by the latest sale of all, with 0 where
    it sold nothing.
    """
    kept = orders.where(not_in_or_null("order_status", STORE_EXCLUDED_STATUSES) & F.col("purchased_at").isNotNull())
    sold = items.where(F.col("seller_id").isNotNull()).join(kept.select("order_id", "purchased_at"), "order_id")
    sold = sold.groupBy("seller_id", "purchased_at").agg(money_or_zero(F.sum("price")).alias("revenue"))
    latest = sold.agg(F.max("purchased_at")).scalar()

    def months(since: str, until: Column) -> Column:
        return F.floor((F.unix_micros(until) - F.unix_micros(since)) / (MONTH_DAYS * DAY_MICROS))

    firsts = sold.groupBy("seller_id").agg(F.min("purchased_at").alias("first_at"))
    monthly = sold.join(firsts, "seller_id").groupBy("seller_id", months("first_at", F.col("purchased_at")).alias("month"))
    monthly = monthly.agg(F.sum("revenue").alias("revenue"))
    due = firsts.withColumn("whole", months("first_at", latest)).where("whole > 0")
    due = due.select("seller_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("whole") - 1)).alias("month"))
    amounts = due.join(monthly, ["seller_id", "month"], "left").groupBy("month", money_or_zero("revenue").alias("revenue"))
    amounts = amounts.agg(F.count("*").alias("sellers"), F.count("revenue").alias("active"))
    month = Window.partitionBy("month")
    half = F.floor((F.sum("sellers").over(month) + 1) / 2)
    ranked = amounts.select("*", (F.sum("sellers").over(month.orderBy("revenue")) >= half).alias("upper"))
    total = ranked.groupBy("month").agg(
        F.sum("sellers").alias("sellers"),
        F.sum("active").alias("active_sellers"),
        F.sum(F.col("revenue") * F.col("sellers")).cast(MONEY).alias("revenue"),
        F.min(F.when(F.col("upper"), F.col("revenue"))).alias("median_revenue"),
    )
    return total.select(
        "month", "sellers", "active_sellers", "revenue", money_per("revenue", "sellers").alias("avg_revenue"), "median_revenue"
    )


SELLER_ONBOARDING_CURVE_SQL = f"""
WITH sold AS (
  SELECT seller_id, epoch_us(purchased_at) AS placed, COALESCE(price, 0) AS price
  FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({STG_ORDERS_SQL}) o USING (order_id)
  WHERE seller_id IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND purchased_at IS NOT NULL
), firsts AS (SELECT seller_id, min(placed) AS first_at FROM sold GROUP BY seller_id),
due AS (
  SELECT seller_id, first_at, unnest(range(((SELECT max(placed) FROM sold) - first_at) // {MONTH_DAYS * DAY_MICROS})) AS month FROM firsts
), monthly AS (
  SELECT month, d.seller_id, count(placed) > 0 AS active, COALESCE(sum(price), 0)::DECIMAL(38,9) AS revenue
  FROM due d LEFT JOIN sold s ON s.seller_id = d.seller_id AND (placed - first_at) // {MONTH_DAYS * DAY_MICROS} = month
  GROUP BY month, d.seller_id
)
SELECT month, count(*) AS sellers, count(*) FILTER (active) AS active_sellers, sum(revenue)::DECIMAL(38,9) AS revenue,
  round(sum(revenue) / count(*), 9)::DECIMAL(38,9) AS avg_revenue, quantile_disc(revenue, 0.5) AS median_revenue
FROM monthly GROUP BY month
"""
