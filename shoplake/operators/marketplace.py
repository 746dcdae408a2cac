"""Marketplace feed reports: sales by state, fee outliers, page audit,
re-sent and late orders, and the current version of every order.

The feed repeats orders when a page is sent again, so reports over pages work
on exploded elements that keep the page's ``page_id`` and ``fetched_at``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY, hours_between, money_or_zero, ratio, safe_timestamp
from shoplake.operators.marts import kept_marketplace_orders
from shoplake.plans.models_sql import STG_MARKETPLACE_ORDERS_SQL, safe_timestamp_sql
from shoplake.sources.raw import MARKETPLACE_COLUMNS, unwrap_feed, unwrap_feed_positions

# Accepted fee band, as a share of gross, and the rounding allowance.
FEE_RATE_LOW = Decimal("0.12")
FEE_RATE_HIGH = Decimal("0.18")
FEE_TOLERANCE = Decimal("0.005")
LATE_AFTER_HOURS = 48
# Table that holds the current version of every marketplace order.
CURRENT_ORDERS_TABLE = "marketplace_orders_current"


def marketplace_sales_by_state(marketplace: DataFrame) -> DataFrame:
    """Kept marketplace orders per shipping state: counts, units, money and net."""
    per_state = kept_marketplace_orders(marketplace).groupBy("shipping_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gross_amount_brl").cast(MONEY).alias("gross"),
        F.sum("marketplace_fee_brl").cast(MONEY).alias("fees"),
    )
    return per_state.select(
        "shipping_state", "orders", "units", "gross", "fees",
        (money_or_zero("gross") - money_or_zero("fees")).cast(MONEY).alias("net"),
    )


def marketplace_fee_outliers(marketplace: DataFrame) -> DataFrame:
    """Orders whose fee is outside 12% to 18% of gross, half a cent allowed.

    The bounds are computed in exact decimal arithmetic: amounts are narrowed
    to 28 digits so that the products keep all their places.
    """
    gross = F.col("gross_amount_brl").cast("decimal(28,9)")
    fee = F.col("marketplace_fee_brl").cast("decimal(28,9)")
    low = gross * F.lit(FEE_RATE_LOW) - F.lit(FEE_TOLERANCE)
    high = gross * F.lit(FEE_RATE_HIGH) + F.lit(FEE_TOLERANCE)
    return marketplace.where(gross.isNotNull() & fee.isNotNull() & ((fee < low) | (fee > high))).select(
        "marketplace_order_id", "gross_amount_brl", "marketplace_fee_brl",
        ratio("marketplace_fee_brl", "gross_amount_brl").alias("fee_rate"),
    )


def _first_page(elements: DataFrame) -> DataFrame:
    """Per order id, the earliest page carrying it, ordered by (fetched_at, page_id)."""
    return elements.where(F.col("marketplace_order_id").isNotNull()).groupBy("marketplace_order_id").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first_page")
    )


def feed_page_audit(feed: DataFrame) -> DataFrame:
    """Per page: order count, declared metadata, and orders already seen earlier.

    The earliest page of every order id is found with one aggregate, and each
    element is then compared with it; no page is compared with all others.
    """
    elements = unwrap_feed(feed, keep_page=True)
    first = _first_page(elements)
    seen = (
        elements.where(F.col("marketplace_order_id").isNotNull())
        .join(first, "marketplace_order_id", "inner")
        .groupBy("page_id")
        .agg(F.count(F.when(F.struct("fetched_at", "page_id") > F.col("first_page"), 1)).alias("seen_before"))
    )
    pages = feed.select(
        "page_id",
        "fetched_at",
        F.col("meta.page").alias("page"),
        F.col("meta.total_orders").alias("declared_total"),
        F.coalesce(F.size("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return pages.join(seen, "page_id", "left").select(
        "page_id", "fetched_at", "page", "declared_total", "orders",
        F.coalesce("seen_before", F.lit(0)).cast("bigint").alias("seen_before"),
        (F.col("orders") == 0).alias("empty"),
    )


def marketplace_duplicate_orders(feed: DataFrame) -> DataFrame:
    """Order ids carried by more than one element, with copy and page counts.

    Elements are first combined per (order id, page) and then per order id, so
    an order sent many times is reduced map-side at both steps.
    """
    elements = unwrap_feed(feed, keep_page=True).where(F.col("marketplace_order_id").isNotNull())
    body = F.struct(*[F.col(c) for c in MARKETPLACE_COLUMNS])
    per_page = elements.groupBy("marketplace_order_id", "page_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("fetched_at"),
        F.min(body).alias("lo"),
        F.max(body).alias("hi"),
    )
    per_order = per_page.groupBy("marketplace_order_id").agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_order.where(F.col("copies") > 1).select(
        "marketplace_order_id", "copies", "pages", "first_fetched_at", "last_fetched_at",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing"),
    )


def late_marketplace_orders(feed: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Orders that first arrived more than ``hours`` after they were placed."""
    elements = unwrap_feed(feed, keep_page=True).where(F.col("marketplace_order_id").isNotNull())
    per_order = elements.groupBy("marketplace_order_id").agg(
        F.min(F.expr(safe_timestamp("ordered_at"))).alias("ordered_at"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    delay = hours_between("first_fetched_at", "ordered_at")
    return per_order.where(F.col("ordered_at").isNotNull() & (delay > hours)).select(
        "marketplace_order_id", "ordered_at", "first_fetched_at", delay.alias("delay_hours")
    )


def dedupe_marketplace_orders(feed: DataFrame) -> DataFrame:
    """One current version of each order id: its element on the latest page.

    Pages rank by ``fetched_at`` then ``page_id``; within a page the first
    element wins. A single max over a struct keeps one candidate per order.
    """
    elements = unwrap_feed_positions(feed).where(F.col("marketplace_order_id").isNotNull())
    ranked = F.struct(
        F.col("fetched_at"), F.col("page_id"), (-F.col("pos")).alias("neg_pos"),
        *[F.col(c) for c in MARKETPLACE_COLUMNS if c != "marketplace_order_id"],
    )
    latest = elements.groupBy("marketplace_order_id").agg(F.max(ranked).alias("v"))
    return latest.select(
        "marketplace_order_id",
        *[F.col("v")[c].alias(c) for c in MARKETPLACE_COLUMNS if c != "marketplace_order_id"],
        F.col("v.page_id").alias("page_id"),
        F.col("v.fetched_at").alias("fetched_at"),
    )


# The reports above stated as plain SQL (DuckDB dialect) over the source
# tables, for testing.

_ELEMENTS_SQL = """
SELECT page_id, fetched_at, o.*
FROM (SELECT page_id, fetched_at, unnest(orders) AS o FROM marketplace_feed) e
"""

MARKETPLACE_SALES_BY_STATE_SQL = f"""
SELECT shipping_state, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
  CAST(sum(gross_amount_brl) AS DECIMAL(38,9)) AS gross,
  CAST(sum(marketplace_fee_brl) AS DECIMAL(38,9)) AS fees,
  CAST(COALESCE(sum(gross_amount_brl), 0) - COALESCE(sum(marketplace_fee_brl), 0) AS DECIMAL(38,9)) AS net
FROM ({STG_MARKETPLACE_ORDERS_SQL}) m
WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'returned') AND order_date IS NOT NULL
GROUP BY shipping_state
"""

MARKETPLACE_FEE_OUTLIERS_SQL = f"""
SELECT marketplace_order_id, gross_amount_brl, marketplace_fee_brl,
  CASE WHEN gross_amount_brl <> 0 THEN marketplace_fee_brl::DOUBLE / gross_amount_brl::DOUBLE END AS fee_rate
FROM ({STG_MARKETPLACE_ORDERS_SQL}) m
WHERE marketplace_fee_brl < gross_amount_brl * 0.12 - 0.005
   OR marketplace_fee_brl > gross_amount_brl * 0.18 + 0.005
"""

FEED_PAGE_AUDIT_SQL = f"""
WITH el AS ({_ELEMENTS_SQL}),
first_page AS (
  SELECT marketplace_order_id, min((fetched_at, page_id)) AS first
  FROM el WHERE marketplace_order_id IS NOT NULL GROUP BY marketplace_order_id
),
seen AS (
  SELECT el.page_id, count(*) AS seen_before
  FROM el JOIN first_page f USING (marketplace_order_id)
  WHERE (el.fetched_at, el.page_id) > f.first
  GROUP BY el.page_id
)
SELECT p.page_id, p.fetched_at, p.meta.page AS page, p.meta.total_orders AS declared_total,
  CAST(COALESCE(len(p.orders), 0) AS BIGINT) AS orders, COALESCE(s.seen_before, 0) AS seen_before,
  COALESCE(len(p.orders), 0) = 0 AS empty
FROM marketplace_feed p LEFT JOIN seen s USING (page_id)
"""

MARKETPLACE_DUPLICATE_ORDERS_SQL = f"""
SELECT marketplace_order_id, count(*) AS copies, count(DISTINCT page_id) AS pages,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(DISTINCT (ordered_at, status, units, gross_amount_brl, marketplace_fee_brl, shipping_state)) > 1 AS differing
FROM ({_ELEMENTS_SQL}) el
WHERE marketplace_order_id IS NOT NULL
GROUP BY marketplace_order_id
HAVING count(*) > 1
"""

LATE_MARKETPLACE_ORDERS_SQL = f"""
SELECT marketplace_order_id, ordered_at, first_fetched_at,
  (epoch_us(first_fetched_at) - epoch_us(ordered_at)) / 3600000000.0 AS delay_hours
FROM (
  SELECT e.marketplace_order_id, min(s.ts) AS ordered_at, min(e.fetched_at) AS first_fetched_at
  FROM ({_ELEMENTS_SQL}) e, LATERAL (SELECT {safe_timestamp_sql('e.ordered_at')} AS ts) s
  WHERE e.marketplace_order_id IS NOT NULL
  GROUP BY e.marketplace_order_id
) o
WHERE ordered_at IS NOT NULL AND epoch_us(first_fetched_at) - epoch_us(ordered_at) > 48 * 3600000000
"""

DEDUPE_MARKETPLACE_ORDERS_SQL = """
SELECT marketplace_order_id, ordered_at, status, units, gross_amount_brl, marketplace_fee_brl,
  shipping_state, page_id, fetched_at
FROM (
  SELECT page_id, fetched_at, o.*,
    row_number() OVER (PARTITION BY o.marketplace_order_id ORDER BY fetched_at DESC, page_id DESC, pos) AS rn
  FROM (
    SELECT page_id, fetched_at, unnest(orders) AS o, generate_subscripts(orders, 1) AS pos FROM marketplace_feed
  ) e
  WHERE o.marketplace_order_id IS NOT NULL
) r
WHERE rn = 1
"""
