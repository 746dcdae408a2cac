"""Staging models: type and rename the raw tables, one output row per input row.

No staging model filters or de-duplicates; a value that cannot be read
becomes NULL and its row stays, so that the quality checks can see it.

Each model is a mapping of its columns to SQL over the raw table. The
functions here apply it to a DataFrame, and ``plans.views`` stores it as a view.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoplake.functions.columns import money, safe_date, safe_decimal, safe_int, safe_rounded_int, safe_timestamp

ORDERS = {
    "order_id": "order_id",
    "customer_id": "customer_id",
    "order_status": "order_status",
    "purchased_at": safe_timestamp("order_purchase_timestamp"),
    "approved_at": safe_timestamp("order_approved_at"),
    "delivered_to_carrier_at": safe_timestamp("order_delivered_carrier_date"),
    "delivered_to_customer_at": safe_timestamp("order_delivered_customer_date"),
    "estimated_delivery_at": safe_timestamp("order_estimated_delivery_date"),
}

CUSTOMERS = {
    "customer_id": "customer_id",
    "customer_unique_id": "customer_unique_id",
    "zip_code_prefix": "customer_zip_code_prefix",
    "city": "customer_city",
    "state": "customer_state",
}

ORDER_ITEMS = {
    "order_id": "order_id",
    "order_item_id": safe_int("order_item_id"),
    "product_id": "product_id",
    "seller_id": "seller_id",
    "shipping_limit_at": safe_timestamp("shipping_limit_date"),
    "price": safe_decimal("price"),
    "freight_value": safe_decimal("freight_value"),
}

ORDER_PAYMENTS = {
    "order_id": "order_id",
    "payment_sequential": safe_int("payment_sequential"),
    "payment_type": "payment_type",
    "payment_installments": safe_int("payment_installments"),
    "payment_value": safe_decimal("payment_value"),
}

DIMENSIONS = [
    ("weight_g", "product_weight_g"),
    ("length_cm", "product_length_cm"),
    ("height_cm", "product_height_cm"),
    ("width_cm", "product_width_cm"),
]

TYPED_PRODUCTS = {
    "product_id": "product_id",
    "category_name_pt": "product_category_name",
    **{name: safe_rounded_int(source) for name, source in DIMENSIONS},
}

TRANSLATIONS = {
    "category_name_pt": "product_category_name",
    "category_name_en": "product_category_name_english",
}

PRODUCT_COLUMNS = ["product_id", "category_name_pt", "category_name_en", *[name for name, _ in DIMENSIONS]]

SELLERS = {
    "seller_id": "seller_id",
    "zip_code_prefix": "seller_zip_code_prefix",
    "city": "seller_city",
    "state": "seller_state",
}

AD_SPEND = {
    "ad_record_id": "ad_record_id",
    "spend_date": safe_date("date"),
    "platform": "platform",
    "campaign_name": "campaign_name",
    "spend_brl": money("spend_brl"),
    "impressions": "CAST(impressions AS BIGINT)",
    "clicks": "CAST(clicks AS BIGINT)",
    "_loaded_at": "_loaded_at",
}

MARKETPLACE_ORDERS = {
    "marketplace_order_id": "marketplace_order_id",
    "ordered_at": safe_timestamp("ordered_at"),
    "order_date": f"CAST({safe_timestamp('ordered_at')} AS DATE)",
    "status": "status",
    "units": "CAST(units AS BIGINT)",
    "gross_amount_brl": money("gross_amount_brl"),
    "marketplace_fee_brl": money("marketplace_fee_brl"),
    "shipping_state": "shipping_state",
    "_loaded_at": "_loaded_at",
}


def expressions(columns: Mapping[str, str]) -> list[str]:
    """A model's columns as SQL select expressions."""
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def _with_load_time(raw: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns``; rows that no loader stamped have a NULL load time."""
    missing = {} if "_loaded_at" in raw.columns else {"_loaded_at": "CAST(NULL AS TIMESTAMP)"}
    return raw.selectExpr(*expressions({**columns, **missing}))


def stg_orders(raw: DataFrame) -> DataFrame:
    """Store orders with the five milestone times parsed as instants."""
    return raw.selectExpr(*expressions(ORDERS))


def stg_customers(raw: DataFrame) -> DataFrame:
    """Store customers with the ``customer_`` prefix dropped; values unchanged."""
    return raw.selectExpr(*expressions(CUSTOMERS))


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines: line number as integer, limit date as instant, money exact."""
    return raw.selectExpr(*expressions(ORDER_ITEMS))


def stg_order_payments(raw: DataFrame) -> DataFrame:
    """Payments: sequence and installments as integers, value exact."""
    return raw.selectExpr(*expressions(ORDER_PAYMENTS))


def stg_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category name and rounded dimensions.

    A left equi-join to the translation: NULL categories match nothing and a
    category listed twice gives its products twice. The translation is a
    lookup list of a few dozen rows, so the planner broadcasts it once its
    measured size is under the broadcast limit; a larger one is shuffled.
    """
    typed = raw.selectExpr(*expressions(TYPED_PRODUCTS))
    names = translation.selectExpr(*expressions(TRANSLATIONS))
    return typed.join(names, "category_name_pt", "left").select(*PRODUCT_COLUMNS)


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Sellers with the ``seller_`` prefix dropped; values unchanged."""
    return raw.selectExpr(*expressions(SELLERS))


def stg_ad_spend(raw: DataFrame) -> DataFrame:
    """Ad spend: date as a date, spend exact, counts as integers; load time kept."""
    return _with_load_time(raw, AD_SPEND)


def stg_marketplace_orders(raw: DataFrame) -> DataFrame:
    """Marketplace orders: order time as instant and UTC date, amounts exact."""
    return _with_load_time(raw, MARKETPLACE_ORDERS)
