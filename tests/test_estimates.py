"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from shoplake import jobs
from shoplake.operators import estimates
from shoplake.operators.marts import kept_store_orders


def test_daily_distinct_customers_within_error(spark, medium_dir):
    m = jobs.models(spark, medium_dir)
    got = {r.sales_date: r.customers for r in jobs.approx_daily_distinct_customers(spark, medium_dir).collect()}
    exact = defaultdict(set)
    for r in kept_store_orders(m.customer_order_pairs).select("purchased_date", "customer_unique_id").collect():
        exact[r.purchased_date].add(r.customer_unique_id)
    assert set(got) == set(exact)
    for day, ids in exact.items():
        n = len({i for i in ids if i is not None})
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_error(spark, medium_dir):
    m = jobs.models(spark, medium_dir)
    result = jobs.approx_order_value_quantiles(spark, medium_dir).collect()
    store = kept_store_orders(m.int_orders_enriched).select("purchased_date", "items_value").collect()
    values = defaultdict(list)
    for r in store:
        if r.items_value is not None:
            values[("olist", r.purchased_date.replace(day=1))].append(float(r.items_value))
    for r in result:
        if r.channel != "olist":
            continue
        vals = sorted(values[(r.channel, r.month)])
        assert r.n == len(vals)
        slack = max(1, 0.01 * len(vals))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_products_bounds(spark, medium_dir):
    items = jobs.stg_order_items(spark, medium_dir)
    total = items.count()
    counts = Counter(r.product_id for r in items.select("product_id").collect() if r.product_id is not None)
    got = {r.product_id: r.lines for r in estimates.approx_heavy_products(items).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert pid in got
        if c < 0.009 * total:
            assert pid not in got
    for pid, lines in got.items():
        assert abs(lines - counts[pid]) <= 0.001 * total


def test_monthly_marketplace_orders_counts_resent_orders_once(spark, small_dir):
    m = jobs.models(spark, small_dir)
    got = {(r.month, r.shipping_state): r.orders for r in jobs.approx_monthly_marketplace_buyers_states(spark, small_dir).collect()}
    exact = defaultdict(set)
    for r in m.stg_marketplace_orders.collect():
        if r.order_date is not None and r.marketplace_order_id is not None:
            exact[(r.order_date.replace(day=1), r.shipping_state)].add(r.marketplace_order_id)
    assert got == {k: len(v) for k, v in exact.items()}


def test_distinct_counts_stay_within_error_on_large_groups(spark):
    # Made up for the test: 80,000 and 120,000 ids a day, each on two rows.
    rows = spark.range(400_000).selectExpr(
        "if(id % 5 < 2, date'2018-01-01', date'2018-02-01') day", "concat('c', id % 200000) who", "'delivered' status"
    )
    want = {1: 80_000, 2: 120_000}
    pairs = rows.selectExpr("day purchased_date", "who customer_unique_id", "status order_status")
    daily = {r.sales_date.month: r.customers for r in estimates.approx_daily_distinct_customers(pairs).collect()}
    orders = rows.selectExpr("day order_date", "who marketplace_order_id", "'SP' shipping_state")
    monthly = {r.month.month: r.orders for r in estimates.approx_monthly_marketplace_buyers_states(orders).collect()}
    for got, error in ((daily, 0.05), (monthly, 0.03)):
        assert got.keys() == want.keys()
        assert any(got[k] != n for k, n in want.items())  # estimated, not counted
        assert all(abs(got[k] - n) <= error * n for k, n in want.items())
