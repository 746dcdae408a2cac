"""Reports that SQL states badly: the revenue forecast and the ad record quarantine."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import controls, marts, planning, quality


def test_forecast_is_the_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    first, n = dt.date(2018, 1, 3), 40
    revenue = rng.uniform(0, 100, n).round(2)
    gaps = {5, 17}  # days without sales count as zero
    rows = [("shop", first + dt.timedelta(i), float(revenue[i])) for i in range(n) if i not in gaps]
    rows += [("short", first + dt.timedelta(i), 1.0) for i in range(13)]
    got = planning.forecast_daily_revenue(spark.createDataFrame(rows, "channel string, sales_date date, gross_revenue double")).collect()
    days = np.arange(n + 28)
    weekdays = np.eye(7)[[(first + dt.timedelta(int(i))).weekday() for i in days]]
    features = np.column_stack([days, weekdays])
    revenue[list(gaps)] = 0
    weights = np.linalg.lstsq(features[:n], revenue, rcond=None)[0]
    want = {first + dt.timedelta(int(i)): features[i] @ weights for i in days[n:]}
    assert {r.channel for r in got} == {"shop"} and len(got) == 28
    error = np.abs(features[:n] @ weights - revenue).mean()
    for r in got:
        assert r.forecast == pytest.approx(want[r.forecast_date]) and r.fit_error == pytest.approx(error)


def test_quarantine_gives_each_record_its_first_fault(spark):
    day = dt.date(2018, 1, 1)
    # Made-up ad records.
    rows = [
        ("a", day, "meta_ads", "c", 1.0), ("b", day, "meta_ads", "c", 2.0), ("b", day, "meta_ads", "c", 2.0),
        ("c", day, "meta_ads", "c", -1.0), ("d", None, "x", "c", None), ("e", day, "Meta_Ads", "c", -1.0),
        ("f", day, None, "c", 1.0), ("g", day, "google_ads", "c", None), ("h", day, "google_ads", "c", 0.0),
    ]
    frame = spark.createDataFrame(rows, "ad_record_id string, spend_date date, platform string, campaign_name string, spend_brl double")
    got = sorted((r.ad_record_id, r.reason or "") for r in controls.judged_ad_spend(frame).collect())
    assert got == [
        ("a", "restated"), ("b", ""), ("b", "duplicate"), ("c", "negative_spend"), ("d", "no_date"), ("e", "bad_platform"),
        ("f", "bad_platform"), ("g", "no_spend"), ("h", ""),
    ]


def test_sound_ad_records_pass_every_check(spark, odd_dir):
    sound = controls.judged_ad_spend(jobs.models(spark, odd_dir).stg_ad_spend).where(F.col("reason").isNull())
    models = {"stg_ad_spend": sound, "fct_ad_performance": marts.fct_ad_performance(sound)}
    suite = [c for c in quality.default_suite() if c.model in models]
    assert {r.status for r in quality.run_checks(spark, models, suite).collect()} == {"pass"}
