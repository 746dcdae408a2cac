"""Small totals over ad spend and marketplace orders, with values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.functions.timelines import nearest
from shoplake.operators import marts, timelines

from .oracle import assert_same, duck


def test_spend_by_platform(spark):
    rows = [("meta_ads", 0.1), ("meta_ads", 0.2), ("meta_ads", None), ("google_ads", None), (None, 5.0), ("x", 1.239), ("x", -3.0)]
    got = marts.spend_by_platform(spark.createDataFrame(rows, "platform string, spend_brl double").repartition(3))
    assert {tuple(r) for r in got.collect()} == {("meta_ads", 0.3), ("google_ads", 0.0), ("x", -1.76)}


def test_status_counts_put_the_largest_first(spark):
    rows = [("shipped",), ("returned",), ("shipped",), (None,), ("Returned",), ("cancelled",), ("cancelled",)]
    got = marts.status_counts(spark.createDataFrame(rows, "status string"))
    assert [tuple(r) for r in got.collect()] == [("cancelled", 2), ("shipped", 2), ("Returned", 1), ("returned", 1)]


def test_totals_of_the_sources(spark, odd_dir):
    spend = """SELECT platform, round(COALESCE(sum(spend_brl::DECIMAL(38,9)), 0), 2)::DOUBLE AS total_spend_brl
      FROM ad_spend WHERE platform IS NOT NULL GROUP BY platform"""
    assert_same(jobs.spend_by_platform(spark, odd_dir), duck(odd_dir), spend)
    counts = """SELECT o.status, count(*) AS order_count FROM (SELECT unnest(orders) AS o FROM marketplace_feed)
      WHERE o.status IS NOT NULL GROUP BY o.status"""
    assert_same(jobs.marketplace_status_counts(spark, odd_dir), duck(odd_dir), counts)


def test_address_history_reads_its_sources_once(spark, small_dir):
    for built in timelines.address_periods(jobs.models(spark, small_dir).customer_order_pairs):
        assert built.inputFiles() and not [file for file in built.inputFiles() if small_dir in file]


def test_nearest_value_on_other_days_and_without_key(spark):
    rows = [("a", 1, 5), ("a", 90_000, None), ("a", 90_001, None), ("b", 7, None), (None, 8, 1), ("a", None, 2)]
    df = spark.createDataFrame(rows, "k string, s long, v int").withColumn("at", F.timestamp_seconds("s"))
    found = nearest(df, "k", ["at"], F.col("v"), "last").select("k", "s", "last").collect()
    assert sorted(map(tuple, found)) == [("a", 1, None), ("a", 90_000, 5), ("a", 90_001, 5), ("b", 7, None)]
