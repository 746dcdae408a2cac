"""Planning and control reports stated as plain SQL (DuckDB dialect), for testing.

Each constant is one query over the source tables, written for directness.
"""

from __future__ import annotations

from shoplake.operators.marketplace import DEDUPE_MARKETPLACE_ORDERS_SQL
from shoplake.plans.models_sql import (
    DIM_CUSTOMERS_SQL,
    FCT_SALES_BY_CHANNEL_SQL,
    INT_ORDERS_ENRICHED_SQL,
    STG_AD_SPEND_SQL,
    STG_CUSTOMERS_SQL,
    STG_MARKETPLACE_ORDERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    raw_table_sql,
    safe_timestamp_sql,
)

AD_SPEND_PACING_SQL = f"""
WITH days AS (
  SELECT platform, campaign_name, spend_date, arg_max(spend_brl, ad_record_id) AS spend_brl
  FROM ({STG_AD_SPEND_SQL}) s WHERE spend_date IS NOT NULL AND spend_brl IS NOT NULL GROUP BY ALL
), means AS (
  SELECT platform, campaign_name, round(sum(spend_brl) / count(*), 9)::DECIMAL(38,9) AS daily_average FROM days GROUP BY ALL
)
SELECT d.platform, d.campaign_name, d.spend_date, any_value(d.spend_brl) AS spend_brl,
  sum(e.spend_brl)::DECIMAL(38,9) AS spend_to_date, any_value(m.daily_average) AS daily_average,
  CASE WHEN any_value(m.daily_average) > 0 THEN sum(e.spend_brl)::DOUBLE / (any_value(m.daily_average)::DOUBLE * count(*)) END AS pace,
  any_value(CASE WHEN daily_average <= 0 THEN NULL WHEN d.spend_brl > 2 * daily_average THEN 'high'
    WHEN 2 * d.spend_brl < daily_average THEN 'low' ELSE 'normal' END) AS flag
FROM days d
JOIN days e ON d.platform IS NOT DISTINCT FROM e.platform AND d.campaign_name = e.campaign_name AND e.spend_date <= d.spend_date
JOIN means m ON d.platform IS NOT DISTINCT FROM m.platform AND d.campaign_name = m.campaign_name
GROUP BY d.platform, d.campaign_name, d.spend_date
"""

_SOLD_LINES_SQL = f"""
SELECT i.*, date_trunc('month', o.purchased_at)::DATE AS month
FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({STG_ORDERS_SQL}) o ON i.order_id = o.order_id
WHERE o.order_status NOT IN ('canceled', 'unavailable') AND o.purchased_at IS NOT NULL
"""

_CATEGORY_NAMES_SQL = raw_table_sql("category_translation", ["product_category_name", "product_category_name_english"])

CATEGORY_MONTHLY_TREND_SQL = f"""
SELECT (SELECT min(t.product_category_name_english) FROM ({_CATEGORY_NAMES_SQL}) t
        WHERE t.product_category_name = p.product_category_name) AS category_name_en,
  l.month, count(*) AS lines, COALESCE(sum(l.price), 0)::DECIMAL(38,9) AS items_revenue
FROM ({_SOLD_LINES_SQL}) l
LEFT JOIN ({raw_table_sql('store_products', ['product_id', 'product_category_name'])}) p ON l.product_id = p.product_id
GROUP BY 1, 2
"""

SELLER_REVENUE_CONCENTRATION_SQL = f"""
WITH sellers AS (
  SELECT month, seller_id, sum(COALESCE(price, 0)) AS revenue FROM ({_SOLD_LINES_SQL}) l GROUP BY ALL
), months AS (
  SELECT month, count(*) AS n, sum(revenue) AS total,
    list(struct_pack(r := revenue, s := seller_id) ORDER BY revenue DESC, seller_id NULLS LAST) AS ranked
  FROM sellers GROUP BY month
)
SELECT month, n AS sellers, total::DECIMAL(38,9) AS revenue, ranked[1].s AS largest_seller_id,
  CASE WHEN total <> 0 THEN ranked[1].r::DOUBLE / total::DOUBLE END AS largest_share,
  CASE WHEN total <> 0 THEN list_sum(list_transform(ranked[:ceil(n / 100)::INT], lambda x: x.r))::DOUBLE / total::DOUBLE END AS top_1pct_share,
  CASE WHEN total <> 0 THEN list_sum(list_transform(ranked[:ceil(n / 10)::INT], lambda x: x.r))::DOUBLE / total::DOUBLE END AS top_10pct_share
FROM months
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM ({STG_ORDER_ITEMS_SQL}) i WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
  orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN sizes x ON x.product_id = product_a JOIN sizes y ON y.product_id = product_b
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH orders AS (
  SELECT c.customer_unique_id AS customer, e.purchased_at,
    CASE WHEN e.order_status IN ('canceled', 'unavailable') THEN 0 ELSE e.items_value END AS spend,
    min(e.purchased_at) OVER (PARTITION BY c.customer_unique_id) AS first_at
  FROM ({STG_CUSTOMERS_SQL}) c JOIN ({INT_ORDERS_ENRICHED_SQL}) e ON c.customer_id = e.customer_id
), cohorts AS (
  SELECT date_trunc('month', first_at)::DATE AS cohort_month, count(DISTINCT customer) AS customers,
    COALESCE(sum(spend) FILTER (WHERE purchased_at < first_at + INTERVAL 2160 HOURS), 0) AS spend_90,
    COALESCE(sum(spend) FILTER (WHERE purchased_at < first_at + INTERVAL 8760 HOURS), 0) AS spend_365
  FROM orders WHERE first_at IS NOT NULL GROUP BY 1
)
SELECT cohort_month, customers, spend_90::DECIMAL(38,9) AS spend_90, spend_365::DECIMAL(38,9) AS spend_365,
  round(spend_90 / customers, 9)::DECIMAL(38,9) AS avg_spend_90, round(spend_365 / customers, 9)::DECIMAL(38,9) AS avg_spend_365
FROM cohorts
"""

FULFILMENT_STAGE_TIMES_SQL = f"""
WITH stages AS (
  SELECT purchased_at, 'approval' AS stage, purchased_at AS a, approved_at AS b FROM ({STG_ORDERS_SQL}) o
  UNION ALL SELECT purchased_at, 'handover', approved_at, delivered_to_carrier_at FROM ({STG_ORDERS_SQL}) o
  UNION ALL SELECT purchased_at, 'transit', delivered_to_carrier_at, delivered_to_customer_at FROM ({STG_ORDERS_SQL}) o
)
SELECT date_trunc('month', purchased_at)::DATE AS month, stage, count(*) AS orders,
  avg(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS avg_hours,
  (list(epoch_us(b) - epoch_us(a) ORDER BY epoch_us(b) - epoch_us(a)))[(count(*) * 9 + 9) // 10] / 3600000000.0 AS p90_hours,
  count(*) FILTER (WHERE b < a) AS reversed
FROM stages WHERE purchased_at IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
"""

MARKETPLACE_NET_MARGIN_BY_MONTH_SQL = f"""
WITH months AS (
  SELECT date_trunc('month', {safe_timestamp_sql('ordered_at')})::DATE AS month, count(*) AS orders,
    COALESCE(sum(gross_amount_brl::DECIMAL(38,9)), 0)::DECIMAL(38,9) AS gross,
    COALESCE(sum(marketplace_fee_brl::DECIMAL(38,9)), 0)::DECIMAL(38,9) AS fees
  FROM ({DEDUPE_MARKETPLACE_ORDERS_SQL}) d
  WHERE status NOT IN ('cancelled', 'returned') AND {safe_timestamp_sql('ordered_at')} IS NOT NULL GROUP BY 1
)
SELECT *, gross - fees AS net, CASE WHEN gross <> 0 THEN fees::DOUBLE / gross::DOUBLE END AS fee_rate FROM months
"""

MARKETPLACE_SALES_REVISIONS_SQL = f"""
WITH kept AS (
  SELECT fetched_at::DATE AS load_date, {safe_timestamp_sql('o.ordered_at')}::DATE AS order_date,
    COALESCE(o.gross_amount_brl::DECIMAL(38,9), 0) AS gross
  FROM (SELECT fetched_at, unnest(orders) AS o FROM marketplace_feed) e
  WHERE o.status NOT IN ('cancelled', 'returned') AND {safe_timestamp_sql('o.ordered_at')} IS NOT NULL
)
SELECT l.load_date, l.order_date,
  count(*) FILTER (WHERE k.load_date < l.load_date) AS orders_before,
  COALESCE(sum(gross) FILTER (WHERE k.load_date < l.load_date), 0)::DECIMAL(38,9) AS revenue_before,
  count(*) AS orders_after, sum(gross)::DECIMAL(38,9) AS revenue_after
FROM (SELECT DISTINCT load_date, order_date FROM kept) l
JOIN kept k ON k.order_date = l.order_date AND k.load_date <= l.load_date
GROUP BY l.load_date, l.order_date HAVING count(*) FILTER (WHERE k.load_date < l.load_date) > 0
"""

MONTHLY_BUSINESS_REPORT_SQL = f"""
WITH sales AS (
  SELECT date_trunc('month', sales_date)::DATE AS month, sum(orders) AS orders,
    COALESCE(sum(gross_revenue) FILTER (WHERE channel = 'olist'), 0) AS store,
    COALESCE(sum(gross_revenue) FILTER (WHERE channel = 'marketplace'), 0) AS marketplace
  FROM ({FCT_SALES_BY_CHANNEL_SQL}) c GROUP BY 1
), spend AS (
  SELECT date_trunc('month', spend_date)::DATE AS month, COALESCE(sum(spend_brl), 0) AS spend
  FROM ({STG_AD_SPEND_SQL}) s WHERE spend_date IS NOT NULL GROUP BY 1
), gained AS (
  SELECT date_trunc('month', first_order_at)::DATE AS month, count(*) AS customers
  FROM ({DIM_CUSTOMERS_SQL}) d WHERE first_order_at IS NOT NULL GROUP BY 1
), months AS (
  SELECT month, COALESCE(orders, 0)::BIGINT AS orders, COALESCE(store, 0)::DECIMAL(38,9) AS store_revenue,
    COALESCE(marketplace, 0)::DECIMAL(38,9) AS marketplace_revenue,
    (COALESCE(store, 0) + COALESCE(marketplace, 0))::DECIMAL(38,9) AS revenue,
    COALESCE(spend, 0)::DECIMAL(38,9) AS ad_spend, COALESCE(customers, 0) AS new_customers
  FROM sales FULL JOIN spend USING (month) FULL JOIN gained USING (month)
)
SELECT m.*, CASE WHEN p.revenue <> 0 THEN m.revenue::DOUBLE / p.revenue::DOUBLE - 1 END AS revenue_change,
  CASE WHEN m.new_customers > 0 THEN round(m.ad_spend / m.new_customers, 9)::DECIMAL(38,9) END AS cost_per_new_customer
FROM months m LEFT JOIN months p ON p.month + INTERVAL 1 MONTH = m.month
"""

MONITOR_INGESTION_SQL = f"""
WITH dates AS (
  SELECT 'store_orders' AS source, purchased_at::DATE AS day FROM ({STG_ORDERS_SQL}) o
  UNION ALL SELECT 'marketplace_orders', order_date FROM ({STG_MARKETPLACE_ORDERS_SQL}) m
  UNION ALL SELECT 'ad_spend', spend_date FROM ({STG_AD_SPEND_SQL}) s
), calendar AS (
  SELECT source, unnest(generate_series(min(day), (SELECT max(day) FROM dates), INTERVAL 1 DAY))::DATE AS day
  FROM dates WHERE day IS NOT NULL GROUP BY source
), volumes AS (
  SELECT c.source, c.day, count(d.day) AS records FROM calendar c LEFT JOIN dates d ON c.source = d.source AND c.day = d.day
  GROUP BY ALL
), judged AS (
  SELECT *, avg(records) OVER (PARTITION BY source ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline FROM volumes
)
SELECT *, CASE WHEN records = 0 THEN 'silent' WHEN records < baseline / 2 THEN 'low' ELSE 'normal' END AS status FROM judged
"""

CHECK_RUN_FRESHNESS_SQL = f"""
WITH runs AS (
  SELECT r.run_id, any_value(c.target) AS target, any_value(c.trigger) AS trigger, min({safe_timestamp_sql('r.generated_at')}) AS run_at
  FROM check_results r LEFT JOIN check_runs c ON r.run_id = c.run_id GROUP BY r.run_id
), placed AS (
  SELECT *, lag(run_id) OVER w AS previous_run_id, lag(run_at) OVER w AS previous_at
  FROM runs WHERE target IS NOT NULL AND run_at IS NOT NULL WINDOW w AS (PARTITION BY target ORDER BY run_at, run_id)
), due AS (
  SELECT run_id, lead(run_at::DATE) OVER (PARTITION BY target ORDER BY run_at, run_id) AS next_day, run_at::DATE AS day
  FROM placed WHERE trigger = 'scheduled'
)
SELECT r.run_id, r.target, r.trigger, r.run_at, p.previous_run_id,
  (epoch_us(p.run_at) - epoch_us(p.previous_at)) / 3600000000.0 AS gap_hours,
  CASE WHEN next_day IS NOT NULL THEN greatest(next_day - day - 1, 0)
    ELSE (SELECT max(run_at)::DATE FROM runs) - day END AS missed_days
FROM runs r LEFT JOIN placed p ON r.run_id = p.run_id LEFT JOIN due d ON r.run_id = d.run_id
"""

MISSED_CHECK_RUNS_SQL = f"""
SELECT target, (run_at::DATE + silent)::DATE AS missed_date, run_id AS last_run_id, run_at AS last_run_at, silent::BIGINT AS days_silent
FROM (SELECT *, unnest(range(1, missed_days + 1))::INTEGER AS silent FROM ({CHECK_RUN_FRESHNESS_SQL}) f WHERE missed_days > 0)
"""
