"""The staging and intermediate models as SQL views over the loaded tables.

The views are stored in the catalog, so anyone can query them by name, and
they always read the current load of the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from shoplake.operators import orders, staging


def _select(columns: Mapping[str, str], source: str) -> str:
    return f"SELECT {', '.join(staging.expressions(columns))} FROM {source}"


def _totals(columns: Mapping[str, str], source: str) -> str:
    return f"{_select({'order_id': 'order_id', **columns}, source)} GROUP BY order_id"


def view_statements(raw: Mapping[str, str], staging_database: str, intermediate_database: str) -> dict[str, str]:
    """The query of each view by model name, in an order that can be created.

    ``raw`` maps each raw table to its qualified name in the catalog.
    """
    products = (
        f"SELECT {', '.join(staging.PRODUCT_COLUMNS)} FROM ({_select(staging.TYPED_PRODUCTS, raw['store_products'])}) "
        f"LEFT JOIN ({_select(staging.TRANSLATIONS, raw['category_translation'])}) USING (category_name_pt)"
    )
    enriched = (
        f"{staging_database}.stg_orders LEFT JOIN {intermediate_database}.int_order_items USING (order_id) "
        f"LEFT JOIN {intermediate_database}.int_order_payments USING (order_id)"
    )
    return {
        "stg_orders": _select(staging.ORDERS, raw["store_orders"]),
        "stg_customers": _select(staging.CUSTOMERS, raw["store_customers"]),
        "stg_order_items": _select(staging.ORDER_ITEMS, raw["store_order_items"]),
        "stg_order_payments": _select(staging.ORDER_PAYMENTS, raw["store_payments"]),
        "stg_products": products,
        "stg_sellers": _select(staging.SELLERS, raw["store_sellers"]),
        "stg_ad_spend": _select(staging.AD_SPEND, raw["ad_spend"]),
        "stg_marketplace_orders": _select(staging.MARKETPLACE_ORDERS, raw["marketplace_orders"]),
        "int_order_items": _totals(orders.ITEM_TOTALS, f"{staging_database}.stg_order_items"),
        "int_order_payments": _totals(orders.PAYMENT_TOTALS, f"{staging_database}.stg_order_payments"),
        "int_orders_enriched": _select(orders.ENRICHED_ORDERS, enriched),
    }
