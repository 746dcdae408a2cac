"""Product, category and seller reports.

Order lines are by far the largest input and their product and seller keys
are heavily skewed (one seller holds about a tenth of all lines). Every report
here therefore aggregates lines on their own key first, with map-side
combining, and joins the much smaller per-key result to products or sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY, count_where, money_per, ratio, safe_rounded_int
from shoplake.operators.staging import DIMENSIONS
from shoplake.plans.models_sql import (
    INT_ORDERS_ENRICHED_SQL,
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
    STG_SELLERS_SQL,
    raw_table_sql,
)

# Typed product columns checked for readability, in report order.
PRODUCT_FIELDS = [dst for dst, _ in DIMENSIONS] + ["category_name_pt"]
RAW_PRODUCT_FIELDS = dict(DIMENSIONS + [("category_name_pt", "product_category_name")])


def product_dimension_issues(raw_products: DataFrame) -> DataFrame:
    """Products with a NULL category or dimension after typing, and why."""
    typed = raw_products.select(
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        *[F.expr(safe_rounded_int(src)).alias(dst) for dst, src in DIMENSIONS],
        *[F.col(src).alias(f"raw_{dst}") for dst, src in RAW_PRODUCT_FIELDS.items()],
    )
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in PRODUCT_FIELDS]))
    unreadable = F.array_compact(
        F.array(*[F.when(F.col(c).isNull() & F.col(f"raw_{c}").isNotNull(), F.lit(c)) for c in PRODUCT_FIELDS])
    )
    return typed.where(F.size(missing) > 0).select("product_id", missing.alias("missing"), unreadable.alias("unreadable"))


def _lines_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )


def untranslated_categories(raw_products: DataFrame, translation: DataFrame, items: DataFrame) -> DataFrame:
    """Categories with no English name, with their products and order lines."""
    translated = translation.where(F.col("product_category_name_english").isNotNull()).select(
        F.col("product_category_name").alias("category")
    )
    products = raw_products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", F.col("product_category_name").alias("category")
    )
    untranslated = products.join(translated, "category", "left_anti")
    lines = _lines_per_product(items).select("product_id", "lines")
    per_product = untranslated.join(lines, "product_id", "left")
    return per_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def category_revenue(items: DataFrame, raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product category (NULL is one group): lines, item revenue, freight,
    and the category's smallest English name."""
    per_product = _lines_per_product(items)
    categories = raw_products.select("product_id", F.col("product_category_name").alias("category_name_pt"))
    with_category = per_product.join(categories, "product_id", "left").select(
        "category_name_pt", "lines", "price", "freight"
    )
    per_category = with_category.groupBy("category_name_pt").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("price").cast(MONEY).alias("items_revenue"),
        F.sum("freight").cast(MONEY).alias("freight"),
    )
    names = translation.where(F.col("product_category_name").isNotNull()).groupBy(
        F.col("product_category_name").alias("category_name_pt")
    ).agg(F.min("product_category_name_english").alias("category_name_en"))
    return per_category.join(names, "category_name_pt", "left").select(
        "category_name_pt", "category_name_en", "lines", "items_revenue", "freight"
    )


def seller_states(sellers: DataFrame) -> DataFrame:
    """One row per seller id: the smallest non-NULL state of its rows."""
    return sellers.groupBy("seller_id").agg(F.min("state").alias("seller_state"))


def top_sellers_by_revenue(items: DataFrame, sellers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sellers with the largest item revenue, ties by seller id.

    Lines are reduced to one row per seller before ranking; the ranked top-k is
    at most ``n`` rows when the sellers' states are looked up.
    """
    per_seller = items.groupBy("seller_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )
    order = [F.col("revenue").desc(), F.col("seller_id").asc_nulls_last()]
    top = per_seller.orderBy(*order).limit(n)
    ranked = top.join(seller_states(sellers), "seller_id", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "seller_id", "revenue", "lines", "orders", "seller_state",
    )


def seller_late_delivery(items: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per seller: its distinct judged and late orders, and the late share.

    Lines become distinct (seller, order) pairs and orders become one flag row
    each before the join, so neither repeated lines nor repeated order rows
    count twice.
    """
    seller_orders = items.where(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    flags = enriched.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.col("is_delivered_late").isNotNull()).alias("judged"),
        F.max(F.coalesce(F.col("is_delivered_late"), F.lit(False))).alias("late"),
    )
    per_seller = seller_orders.join(flags, "order_id", "inner").groupBy("seller_id").agg(
        count_where(F.col("judged")).alias("judged_orders"),
        count_where(F.col("late")).alias("late_orders"),
    )
    return per_seller.where(F.col("judged_orders") > 0).select(
        "seller_id", "judged_orders", "late_orders", ratio("late_orders", "judged_orders").alias("late_rate")
    )


def seller_to_customer_flows(items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and item value from each seller state to each customer state.

    Lines are reduced to (order, seller) totals, then to (seller, customer
    state) totals after the order lookup, and only then joined to the seller
    states, so the heavy seller never meets a join with its raw lines.
    """
    order_state = (
        orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .join(customers.where(F.col("state").isNotNull()).select("customer_id", "state"), "customer_id", "inner")
        .groupBy("order_id")
        .agg(F.min("state").alias("customer_state"))
    )
    per_order_seller = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("items_value")
    )
    per_seller_state = per_order_seller.join(order_state, "order_id", "left").groupBy("seller_id", "customer_state").agg(
        F.sum("lines").alias("lines"), F.sum("items_value").alias("items_value")
    )
    flows = per_seller_state.join(seller_states(sellers), "seller_id", "left").groupBy(
        "seller_state", "customer_state"
    ).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("items_value").cast(MONEY).alias("items_value"),
    )
    return flows


def basket_size_distribution(enriched: DataFrame) -> DataFrame:
    """Per number of order lines (0 included): orders and the item value they carry."""
    per_size = enriched.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_value").cast(MONEY).alias("items_value"),
    )
    return per_size.select(
        "item_count", "orders", "items_value", money_per("items_value", "orders").alias("avg_items_value")
    )


# The reports above stated as plain SQL (DuckDB dialect) over the source
# tables, for testing.

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT item_count, count(*) AS orders, CAST(sum(items_value) AS DECIMAL(38,9)) AS items_value,
  round(sum(items_value) / count(*), 9)::DECIMAL(38,9) AS avg_items_value
FROM ({INT_ORDERS_ENRICHED_SQL}) e GROUP BY item_count
"""

SELLER_TO_CUSTOMER_FLOWS_SQL = f"""
WITH seller_state AS (SELECT seller_id, min(state) AS seller_state FROM ({STG_SELLERS_SQL}) s GROUP BY seller_id),
order_state AS (
  SELECT o.order_id, min(c.state) AS customer_state
  FROM ({STG_ORDERS_SQL}) o JOIN ({STG_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
  GROUP BY o.order_id
)
SELECT s.seller_state, os.customer_state, count(*) AS lines, CAST(sum(i.price) AS DECIMAL(38,9)) AS items_value
FROM ({STG_ORDER_ITEMS_SQL}) i
LEFT JOIN seller_state s ON i.seller_id = s.seller_id
LEFT JOIN order_state os ON i.order_id = os.order_id
GROUP BY 1, 2
"""

PRODUCT_DIMENSION_ISSUES_SQL = f"""
SELECT product_id,
  list_filter([CASE WHEN weight_g IS NULL THEN 'weight_g' END, CASE WHEN length_cm IS NULL THEN 'length_cm' END,
    CASE WHEN height_cm IS NULL THEN 'height_cm' END, CASE WHEN width_cm IS NULL THEN 'width_cm' END,
    CASE WHEN category_name_pt IS NULL THEN 'category_name_pt' END], lambda x: x IS NOT NULL) AS missing,
  list_filter([CASE WHEN weight_g IS NULL AND rw IS NOT NULL THEN 'weight_g' END,
    CASE WHEN length_cm IS NULL AND rl IS NOT NULL THEN 'length_cm' END,
    CASE WHEN height_cm IS NULL AND rh IS NOT NULL THEN 'height_cm' END,
    CASE WHEN width_cm IS NULL AND rwi IS NOT NULL THEN 'width_cm' END], lambda x: x IS NOT NULL) AS unreadable
FROM (
  SELECT p.*, r.product_weight_g AS rw, r.product_length_cm AS rl, r.product_height_cm AS rh,
    r.product_width_cm AS rwi
  FROM (SELECT DISTINCT product_id, category_name_pt, weight_g, length_cm, height_cm, width_cm
        FROM ({STG_PRODUCTS_SQL}) s) p
  JOIN ({raw_table_sql('store_products', ['product_id', 'product_weight_g', 'product_length_cm',
                                          'product_height_cm', 'product_width_cm'])}) r USING (product_id)
) t
WHERE weight_g IS NULL OR length_cm IS NULL OR height_cm IS NULL OR width_cm IS NULL OR category_name_pt IS NULL
"""

UNTRANSLATED_CATEGORIES_SQL = f"""
WITH products AS ({raw_table_sql('store_products', ['product_id', 'product_category_name'])}),
translated AS (
  SELECT product_category_name FROM ({raw_table_sql('category_translation',
                                                    ['product_category_name', 'product_category_name_english'])}) t
  WHERE product_category_name_english IS NOT NULL
)
SELECT p.product_category_name AS category, count(*) AS products,
  CAST(COALESCE(sum((SELECT count(*) FROM ({STG_ORDER_ITEMS_SQL}) i WHERE i.product_id = p.product_id)), 0)
    AS BIGINT) AS lines
FROM products p
WHERE p.product_category_name IS NOT NULL
  AND p.product_category_name NOT IN (SELECT product_category_name FROM translated WHERE product_category_name IS NOT NULL)
GROUP BY p.product_category_name
"""

CATEGORY_REVENUE_SQL = f"""
WITH products AS ({raw_table_sql('store_products', ['product_id', 'product_category_name'])}),
names AS (
  SELECT product_category_name, min(product_category_name_english) AS category_name_en
  FROM ({raw_table_sql('category_translation', ['product_category_name', 'product_category_name_english'])}) t
  GROUP BY product_category_name
)
SELECT p.product_category_name AS category_name_pt, n.category_name_en, count(*) AS lines,
  CAST(sum(i.price) AS DECIMAL(38,9)) AS items_revenue, CAST(sum(i.freight_value) AS DECIMAL(38,9)) AS freight
FROM ({STG_ORDER_ITEMS_SQL}) i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN names n ON p.product_category_name = n.product_category_name
GROUP BY 1, 2
"""

TOP_SELLERS_BY_REVENUE_SQL = f"""
WITH per_seller AS (
  SELECT seller_id, COALESCE(sum(price), 0)::DECIMAL(38,9) AS revenue, count(*) AS lines,
    count(DISTINCT order_id) AS orders
  FROM ({STG_ORDER_ITEMS_SQL}) i GROUP BY seller_id
)
SELECT row_number() OVER (ORDER BY revenue DESC, seller_id) AS rank, p.seller_id, revenue, lines, orders,
  (SELECT min(state) FROM ({STG_SELLERS_SQL}) s WHERE s.seller_id = p.seller_id) AS seller_state
FROM per_seller p
ORDER BY rank LIMIT 20
"""

SELLER_LATE_DELIVERY_SQL = f"""
SELECT i.seller_id,
  count(DISTINCT i.order_id) FILTER (WHERE e.is_delivered_late IS NOT NULL) AS judged_orders,
  count(DISTINCT i.order_id) FILTER (WHERE e.is_delivered_late) AS late_orders,
  (count(DISTINCT i.order_id) FILTER (WHERE e.is_delivered_late))::DOUBLE
    / count(DISTINCT i.order_id) FILTER (WHERE e.is_delivered_late IS NOT NULL) AS late_rate
FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({INT_ORDERS_ENRICHED_SQL}) e ON i.order_id = e.order_id
GROUP BY i.seller_id
HAVING count(DISTINCT i.order_id) FILTER (WHERE e.is_delivered_late IS NOT NULL) > 0
"""
