"""The prediction of late deliveries: what it may know, how it is judged, and its score on real tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import lateness
from shoplake.sources.tables import scan_table


def day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2018, 1, 1) + dt.timedelta(days=n)


ORDERS = (
    "order_id string, customer_id string, purchased_at timestamp, estimated_delivery_at timestamp, "
    "delivered_to_carrier_at timestamp, delivered_to_customer_at timestamp"
)


def test_outcomes_are_those_known_at_the_time(spark):
    cases = {  # made-up orders: purchase, estimate, handover, delivery, known on day 100, known in the end
        "in time": (0, 20, 2, 10, False, False),
        "late": (0, 20, 2, 30, True, True),
        "fast, estimate still ahead": (90, 110, 91, 95, None, False),
        "on its way after the estimate": (70, 90, 75, 105, True, True),
        "lost": (0, 20, 2, None, None, None),
        "never sent": (70, 90, None, None, None, None),
        "sent afterwards": (70, 90, 101, 105, None, True),
    }
    rows = [(name, "c", *map(day, case[:4])) for name, case in cases.items()]
    odd = [(None, "c", *map(day, (0, 20, 2, 30))), ("no estimate", "c", day(0), None, None, None), *rows[:1]]
    placed = lateness.placed_orders(spark.createDataFrame([*rows, *odd], ORDERS))
    then = lateness.late_by(F.lit(day(100)))
    got = {r.order_id: (r.then, r.was_late) for r in placed.select("*", then.alias("then")).collect()}
    assert got == {name: case[4:] for name, case in cases.items()}


def test_error_report_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = [(round(rng.random(), 2), rng.choice([True, False, False, None])) for _ in range(300)]
    report = lateness.prediction_error(spark.createDataFrame(rows, "late_probability double, was_late boolean")).first()
    late, timely = ([p for p, was_late in rows if was_late is what] for what in (True, False))
    won = sum((a > b) + (a == b) / 2 for a in late for b in timely)
    assert report.orders == len(late) + len(timely)
    assert report.ranked_right == pytest.approx(won / len(late) / len(timely))
    assert report.late_share == pytest.approx(len(late) / report.orders)
    assert report.mean_probability == pytest.approx(sum(late + timely) / report.orders)
    assert report.squared_error == pytest.approx((sum((1 - p) ** 2 for p in late) + sum(p**2 for p in timely)) / report.orders)


def test_late_orders_score_higher(spark, medium_dir):
    scored = jobs.predict_late_delivery(spark, medium_dir)
    lay = jobs.layout(spark, medium_dir)
    report = scan_table(spark, lay.root, lay.monitoring, "late_delivery_models").first()
    assert report.orders > 400 and report.ranked_right >= 0.7
    assert abs(report.mean_probability - report.late_share) <= 0.05
    placed = scan_table(spark, lay.root, lay.intermediate, "placed_orders").where(F.col("purchased_at") > report.learnt_until)
    again = lateness.score_lateness(placed, PipelineModel.load(report.model))
    assert again.count() == scored.count() == scored.select("order_id").distinct().count()
    assert again.exceptAll(scored).isEmpty()


def test_odd_tables_are_scored_too(spark, odd_dir):
    rows = jobs.predict_late_delivery(spark, odd_dir).collect()
    assert all(0 <= r.late_probability <= 1 for r in rows)
