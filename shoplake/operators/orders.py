"""Per-order roll-ups and the enriched order model.

Lines and payments are aggregated to one row per order *before* they are
joined to orders. That is needed for correctness (joining lines to payments
directly would multiply both sums) and it is also the cheap plan: the
aggregates combine map-side, and both roll-ups come out hash-partitioned on
``order_id``, which is the key of the following joins.

As in ``staging``, columns are SQL that the stored views share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY
from shoplake.operators.staging import expressions

ITEM_TOTALS = {
    "item_count": "count(1)",
    "items_value": f"CAST(sum(price) AS {MONEY})",
    "freight_value": f"CAST(sum(freight_value) AS {MONEY})",
}

PAYMENT_TOTALS = {
    "payment_count": "count(1)",
    "payment_value": f"CAST(sum(payment_value) AS {MONEY})",
}

ENRICHED_ORDERS = {
    "order_id": "order_id",
    "customer_id": "customer_id",
    "order_status": "order_status",
    "purchased_at": "purchased_at",
    "purchased_date": "CAST(purchased_at AS DATE)",
    "delivered_to_customer_at": "delivered_to_customer_at",
    "estimated_delivery_at": "estimated_delivery_at",
    "item_count": "coalesce(item_count, 0L)",
    **{name: f"CAST(coalesce({name}, 0) AS {MONEY})" for name in ("items_value", "freight_value", "payment_value")},
    "is_delivered_late": "delivered_to_customer_at > estimated_delivery_at",
}


def _totals(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    return rows.groupBy("order_id").agg(*[F.expr(sql).alias(name) for name, sql in columns.items()])


def int_order_items(items: DataFrame) -> DataFrame:
    """One row per order id (NULL is a group of its own): line count and sums."""
    return _totals(items, ITEM_TOTALS)


def int_order_payments(payments: DataFrame) -> DataFrame:
    """One row per order id (NULL is a group of its own): payment count and sum."""
    return _totals(payments, PAYMENT_TOTALS)


def int_orders_enriched(orders: DataFrame, item_totals: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Every staged order row with its totals, purchase date and late flag.

    Missing or NULL totals become 0. A NULL order id matches nothing; lines
    and payments without an order do not appear.
    """
    joined = orders.join(item_totals, "order_id", "left").join(payment_totals, "order_id", "left")
    return joined.selectExpr(*expressions(ENRICHED_ORDERS))
