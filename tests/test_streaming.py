"""Streaming jobs: results equal the batch answers, and a restart over new
files neither loses nor repeats a page."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import monitor
from shoplake.operators.marts import MARKETPLACE_CHANNEL
from shoplake.sources.raw import read_feed, read_table, unwrap_feed
from shoplake.sources.tables import scan_table
from shoplake.streaming import checks as check_streams
from shoplake.streaming import feed as feed_streams
from shoplake.streaming import returns as return_streams


def _land_pages(feed, folder, lo, hi):
    """Write the pages with page_id in [lo, hi) as new files in ``folder``."""
    feed.where((F.col("page_id") >= lo) & (F.col("page_id") < hi)).coalesce(1).write.mode("append").parquet(folder)


def _page_bounds(feed):
    r = feed.agg(F.min("page_id").alias("lo"), F.max("page_id").alias("hi")).first()
    mid = (r.lo + r.hi) // 2
    return r.lo, mid, r.hi + 1


def _as_counter(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_ingest_stream_resumes_without_loss_or_repeat(spark, small_dir, tmp_path):
    feed = read_feed(spark, small_dir)
    lo, mid, hi = _page_bounds(feed)
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _land_pages(feed, landing, lo, mid)
    feed_streams.ingest_feed_stream(feed_streams.read_feed_stream(spark, landing), sink, ckpt).awaitTermination()
    _land_pages(feed, landing, mid, hi)
    # Restarted over the same checkpoint: only the new file is read.
    feed_streams.ingest_feed_stream(feed_streams.read_feed_stream(spark, landing), sink, ckpt).awaitTermination()
    feed_streams.ingest_feed_stream(feed_streams.read_feed_stream(spark, landing), sink, ckpt).awaitTermination()
    columns = ["page_id", "marketplace_order_id", "ordered_at", "status", "units", "gross_amount_brl"]
    got = _as_counter(spark.read.parquet(sink), columns)
    want = _as_counter(unwrap_feed(feed, keep_page=True), columns)
    assert got == want


def test_streamed_orders_are_what_the_views_read(spark, small_dir):
    jobs.build_models(spark, small_dir)
    streamed = jobs.stream_marketplace_ingest(spark, small_dir)
    table = spark.table("raw.marketplace_orders")
    assert "page_id" not in table.columns
    assert _as_counter(table, table.columns) == _as_counter(streamed, table.columns)
    assert spark.table("staging.stg_marketplace_orders").count() == streamed.count() > 0
    # A batch load takes the name back.
    loaded = jobs.ingest_marketplace_feed(spark, small_dir)
    assert _as_counter(spark.table("raw.marketplace_orders"), loaded.columns) == _as_counter(loaded, loaded.columns)


def test_channel_daily_stream_equals_batch_mart(spark, small_dir, tmp_path):
    feed = read_feed(spark, small_dir)
    lo, mid, hi = _page_bounds(feed)
    landing, ckpt, root = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "wh")
    for a, b in ((lo, mid), (mid, hi)):
        _land_pages(feed, landing, a, b)
        feed_streams.channel_daily_stream(
            feed_streams.read_feed_stream(spark, landing), root, "marts", "daily", ckpt
        ).awaitTermination()
    got = jobs.scan_table(spark, root, "marts", "daily")
    batch = jobs.fct_sales_by_channel(spark, small_dir).where(F.col("channel") == MARKETPLACE_CHANNEL)
    assert _as_counter(got, batch.columns) == _as_counter(batch, batch.columns)


def test_check_alert_stream_alerts_each_failing_run_once(spark, small_dir, tmp_path):
    results = jobs.read_check_results(spark, small_dir)
    runs = sorted(r.run_id for r in results.select("run_id").distinct().collect())
    cut = runs[len(runs) // 2]
    landing = str(tmp_path / "landing")
    rows, alerts, ckpt = str(tmp_path / "rows"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    # The second file holds the later runs plus a repeat of part of the first.
    results.where(F.col("run_id") < cut).coalesce(1).write.mode("append").parquet(landing)
    check_streams.check_alerts_stream(
        feed_streams.read_check_results_stream(spark, landing), rows, alerts, ckpt
    ).awaitTermination()
    results.where(F.col("run_id") >= cut - 1).coalesce(1).write.mode("append").parquet(landing)
    check_streams.check_alerts_stream(
        feed_streams.read_check_results_stream(spark, landing), rows, alerts, ckpt
    ).awaitTermination()
    got = check_streams.current_alerts(spark, alerts)
    want = monitor.alert_message(monitor.run_summary(results))
    columns = ["run_id", "headline", "count_line", "message"]
    assert got.count() == got.select("run_id").distinct().count()
    assert _as_counter(got, columns) == _as_counter(want, columns)


def test_late_arrival_counts_match_batch(spark, small_dir):
    feed = read_feed(spark, small_dir)
    counts = {r.arrival_date: (r.arrived, r.late) for r in feed_streams.late_arrival_counts(feed).collect()}
    elements = unwrap_feed(feed, keep_page=True).collect()
    assert sum(a for a, _ in counts.values()) == len(elements)
    assert all(late <= arrived for arrived, late in counts.values())


def test_watermarked_sales_emit_each_day_once_and_never_exceed_batch(spark, small_dir, tmp_path):
    feed = read_feed(spark, small_dir)
    lo, mid, hi = _page_bounds(feed)
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for a, b in ((lo, mid), (mid, hi)):
        _land_pages(feed, landing, a, b)
        feed_streams.watermarked_sales_stream(
            feed_streams.read_feed_stream(spark, landing), sink, ckpt, lateness="2 days"
        ).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() > 0
    assert got.count() == got.select("sales_id").distinct().count()
    batch = {
        r.sales_date: r.orders
        for r in jobs.fct_sales_by_channel(spark, small_dir).where(F.col("channel") == MARKETPLACE_CHANNEL).collect()
    }
    for r in got.collect():
        # Orders later than the watermark are dropped, never added.
        assert r.sales_date in batch and r.orders <= batch[r.sales_date]


def _split(df, folder, parts):
    """Write a table as ``parts`` files that differ in when they arrive; returns a function that adds the next."""
    halves = df.withColumn("part", F.monotonically_increasing_id() % parts).persist()

    def land(part):
        halves.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)

    return land


def test_return_on_ad_spend_does_not_depend_on_the_order_of_arrival(spark, small_dir, tmp_path):
    paths = {name: str(tmp_path / name) for name in return_streams.SOURCES}
    land = {name: _split(read_table(spark, small_dir, name), paths[name], 2) for name in paths}
    arrivals = [("store_order_items", 0), ("ad_spend", 0)], [("store_orders", 0), ("store_orders", 1)], [
        ("marketplace_feed", 1), ("store_order_items", 1), ("ad_spend", 1), ("marketplace_feed", 0)
    ]
    for name in paths:  # a stream needs a folder to watch
        read_table(spark, small_dir, name).limit(0).write.parquet(paths[name])
    store = return_streams.ReturnStore(str(tmp_path / "tables"), "marts")
    for arriving in arrivals:  # each time as after a stop
        for name, part in arriving:
            land[name](part)
        rows = return_streams.read_sources_stream(spark, paths, max_files_per_trigger=1)
        return_streams.return_on_ad_spend_stream(rows, store, str(tmp_path / "progress")).awaitTermination()
    got = scan_table(spark, store.root, store.database, store.name)
    assert _as_counter(got, got.columns) == _as_counter(jobs.daily_return_on_ad_spend(spark, small_dir), got.columns)


def test_missed_runs_are_alerted_once_and_taken_back(spark, tmp_path):
    # made-up runs of one deployment; the run of the third arrives late
    runs = spark.createDataFrame([(k, "scheduled", "prod") for k in range(1, 6)] + [(9, "manual", "prod")], "run_id long, trigger string, target string")
    arrivals = [[(1, 1), (1, 1), (2, 2), (4, 5)], [(9, 6), (3, 3)], [(9, 6)]]
    columns = "run_id long, generated_at string"
    raised = []
    for number, arriving in enumerate([*arrivals, arrivals[-1]]):
        batch = spark.createDataFrame([(run, f"2018-09-0{day}T06:00:00Z") for run, day in arriving], columns)
        apply = check_streams.missed_runs_batch(runs, str(tmp_path / "times"), str(tmp_path), "monitoring", "missed_runs")
        apply(batch, min(number, 2))  # the last one is repeated after a restart
        found = scan_table(spark, str(tmp_path), "monitoring", "missed_runs").collect()
        raised.append(sorted((r.missed_date.day, r.last_run_id, r.days_silent, r.raised_in) for r in found))
    assert raised[0] == [(3, 2, 1, 0), (4, 2, 2, 0)]
    assert raised[1:] == [[(4, 3, 1, 0), (6, 4, 1, 1)]] * 3
