"""Ingest, build, check, alert and rehearse: the batch jobs end to end."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.functions.columns import packed_id, unpacked_id
from shoplake.operators import marts, monitor, quality
from shoplake.operators.quality import Check
from shoplake.plans import pipeline
from shoplake.plans.models import ALL_MODELS, MART_MODELS
from shoplake.plans.pipeline import Layout
from shoplake.sources.raw import STORE_TABLES, as_text_table
from shoplake.sources.tables import replace_table, scan_table, store_table, superseded_loads


def test_na_tokens_become_null_exactly(spark):
    # Made-up text cells: tokens match only exactly, so ' NA' and 'Na' stay.
    cells = ["NA", " NA", "Na", "", "null", "NULL", "n/a", "N/A", "0", "00123", None, "NaN", "nan ", "#N/A"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r.v for r in as_text_table(df).collect()]
    assert got == [None, " NA", "Na", None, None, None, None, None, "0", "00123", None, None, "nan ", None]


def test_ingest_store_files_round_trip_and_rerun(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "wh"))
    sources = jobs.store_sources(spark, small_dir)
    first = {r.table_name: r.row_count for r in pipeline.ingest_store_files(spark, sources, layout).collect()}
    second = {r.table_name: r.row_count for r in pipeline.ingest_store_files(spark, sources, layout).collect()}
    assert first == second
    assert set(first) == set(STORE_TABLES)
    for name in STORE_TABLES:
        loaded = scan_table(spark, layout.root, layout.raw, name)
        assert loaded.select("_loaded_at").distinct().count() == 1
        source = as_text_table(sources[name])
        assert Counter(tuple(r) for r in loaded.drop("_loaded_at").collect()) == Counter(tuple(r) for r in source.collect())
        assert first[name] == sources[name].count()


def test_build_models_and_quality_suite(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "wh"))
    sources = jobs.store_sources(spark, small_dir)
    pipeline.ingest_all(spark, sources, jobs.read_ad_spend(spark, small_dir), jobs.read_feed(spark, small_dir), layout)
    raw = pipeline.raw_names(spark, layout)
    report, published = pipeline.build_models(spark, raw, layout)
    rows = {r.model: r for r in report.collect()}
    assert set(rows) == set(ALL_MODELS) and len(rows) == 15
    assert sum(r.materialized == "table" for r in rows.values()) == 4
    direct = jobs.models(spark, small_dir)
    for name in ALL_MODELS:
        assert rows[name].row_count == getattr(direct, name).count(), name

    stored, _ = pipeline.store_check_run(spark, published, layout)
    results = stored.collect()
    assert len(results) == len(quality.default_suite()) == 47
    by_name = {r.name: r for r in results}
    # Each check count equals its violation query.
    assert by_name["not_null_stg_order_items_price"].failures == jobs.null_item_prices(spark, small_dir).count()
    assert by_name["unique_stg_orders_order_id"].failures == jobs.duplicate_order_ids(spark, small_dir).count()
    assert by_name["relationships_stg_order_items_order_id"].failures == jobs.orphan_order_items(spark, small_dir).count()
    assert by_name[quality.NEGATIVE_SPEND_TEST].failures == jobs.negative_ad_spend(spark, small_dir).count()
    for r in results:
        assert r.status == ("fail" if r.failures else "pass")


def test_fault_drill_moves_the_rehearsed_checks(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "wh"))
    pipeline.ingest_all(
        spark, jobs.store_sources(spark, small_dir), jobs.read_ad_spend(spark, small_dir),
        jobs.read_feed(spark, small_dir), layout,
    )
    raw = pipeline.raw_names(spark, layout)
    before = jobs.negative_ad_spend(spark, small_dir).count()
    failing = {r.test: r.failing_rows for r in pipeline.fault_drill(spark, raw, layout, n_null=3, n_neg=2, n_dup=1).collect()}
    assert failing[quality.NEGATIVE_SPEND_TEST] == before + 2
    assert failing["not_null_stg_ad_spend_spend_brl"] >= 3
    assert failing["unique_stg_ad_spend_ad_record_id"] >= 1
    # The source load is untouched by the drill.
    assert scan_table(spark, layout.root, layout.raw, "ad_spend").where(F.col("spend_brl") < 0).count() == before


def test_full_refresh_twice_loads_once(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "wh"))
    args = (jobs.store_sources(spark, small_dir), jobs.read_ad_spend(spark, small_dir), jobs.read_feed(spark, small_dir))
    first = {r.stage: r.row_count for r in pipeline.full_refresh(spark, *args, layout).collect()}
    second = {r.stage: r.row_count for r in pipeline.full_refresh(spark, *args, layout).collect()}
    assert first == second
    assert first["check"] == 47
    orders = scan_table(spark, layout.root, layout.raw, "store_orders").count()
    assert orders == args[0]["store_orders"].count()


def test_views_follow_the_current_load_and_no_drill(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "wh"))
    sources, feed = jobs.store_sources(spark, small_dir), jobs.read_feed(spark, small_dir)
    ad_spend = jobs.read_ad_spend(spark, small_dir)
    pipeline.ingest_all(spark, sources, ad_spend, feed, layout)
    raw = pipeline.raw_names(spark, layout)
    pipeline.build_models(spark, raw, layout)
    for name in ALL_MODELS[:11]:
        assert spark.table(f"{'staging' if name.startswith('stg') else 'intermediate'}.{name}").columns
    for rows in (5, 3):  # two more loads
        pipeline.ingest_store_files(spark, {**sources, "store_orders": sources["store_orders"].limit(rows)}, layout)
        assert spark.sql("SELECT * FROM staging.stg_orders").count() == rows
        assert spark.table("intermediate.int_orders_enriched").count() >= rows
    before = spark.table("staging.stg_ad_spend").where("spend_brl IS NULL").count()
    pipeline.fault_drill(spark, raw, layout, n_null=3, n_neg=2, n_dup=1)
    assert spark.table("staging.stg_ad_spend").where("spend_brl IS NULL").count() == before
    assert spark.table("drill_staging.stg_ad_spend").where("spend_brl IS NULL").count() == before + 3


def test_a_check_that_breaks_while_running_is_one_error(spark, small_dir):
    models = jobs.models(spark, small_dir).all()
    broken = F.raise_error(F.lit("made-up failure")).cast("string")
    models["stg_sellers"] = models["stg_sellers"].withColumn("seller_id", F.when(F.col("state").isNotNull(), broken))
    suite = [c for c in quality.default_suite() if c.model.startswith("stg_")]
    results = quality.run_checks(spark, models, suite).collect()
    assert len(results) == len(suite)
    errors = {r.test for r in results if r.status == "error"}
    assert errors == {"unique_stg_sellers_seller_id", "not_null_stg_sellers_seller_id"}
    assert all("made-up failure" in r.message for r in results if r.status == "error")


def test_runs_are_kept_and_compared_with_the_latest_earlier_one(spark):
    # Made-up check results.
    schema = "run_id bigint, generated_at string, unique_id string, name string, status string, failures bigint"
    earlier = spark.createDataFrame([
        (1, "2024-01-02", "u1", "a", "fail", 3),
        (2, "2024-01-01", "u1", "a", "pass", 0),
        (3, None, "u1", "a", "pass", 0),
        (1, "2024-01-02", "u2", "b", "success", 0),
        (1, "2024-01-02", "u3", "b", "fail", 1),
        (1, "2024-01-02", "u4", "c", "error", None),
        (1, "2024-01-02", "u5", None, "fail", 1),
    ], schema)
    run = spark.createDataFrame([(9, "x", n, n, s, 0) for n, s in [("a", "pass"), ("b", "fail"), ("c", "fail"), ("d", "pass")]], schema)
    got = {r.test: (r.previous_run_id, r.previous_status, r.change) for r in monitor.changes_since(run, earlier).collect()}
    assert got == {
        "a": (1, "fail", "fixed"), "b": (1, "success", "broken"), "c": (1, "error", "still_failing"), "d": (None, None, "first"),
    }


def test_jobs_over_one_fresh_folder_run_at_once(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "layout", lambda *_: Layout(str(tmp_path / "wh"), *(f"together_{n}" for n in ("r", "s", "i", "m", "q"))))
    layout = jobs.layout()
    for runs in (3, 6):
        rows = {r.job: r.row_count for r in jobs.run_jobs_together(spark, small_dir).collect()}
        assert rows == {"build_models": 15, "run_quality_checks": 47, "record_check_run": 47, "monitor_and_alert": 1}
        history = pipeline.check_history(spark, layout)
        assert [r["count"] for r in history.groupBy("run_id").count().collect()] == [47] * runs
        assert history.select("name", "failures").distinct().count() == 47  # all runs saw the same, whole tables
        for name in MART_MODELS:
            stored = scan_table(spark, layout.root, layout.marts, name)
            assert stored.count() == jobs.models(spark, small_dir).model(name).count()
            assert spark.table(f"{layout.marts}.{name}").inputFiles() == stored.inputFiles()
    assert len(superseded_loads(spark, layout.root, layout.marts, "fct_sales")) == 2 * 4 - 2


def test_jobs_run_at_once_share_the_customer_dimension(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "layout", lambda *_: Layout(str(tmp_path / "wh"), *(f"shared_{n}" for n in ("r", "s", "i", "m", "q"))))
    built, build = [], marts.dim_customers
    monkeypatch.setattr(marts, "dim_customers", lambda *tables: built.append(tables) or build(*tables))
    jobs.run_jobs_together(spark, small_dir)
    assert len(built) == 2  # from the loaded tables, and once for all jobs that read the sources in place


def test_jobs_run_at_once_check_the_sources_once_and_their_own_marts(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "layout", lambda *_: Layout(str(tmp_path / "wh"), *(f"checked_{n}" for n in ("r", "s", "i", "m", "q"))))
    checked, check = Counter(), quality.check_accepted_values
    monkeypatch.setattr(quality, "check_accepted_values", lambda df, column, values: checked.update([column]) or check(df, column, values))
    jobs.run_jobs_together(spark, small_dir)
    assert (checked["order_status"], checked["channel"]) == (1, 3)


def test_a_shared_check_that_could_not_run_is_tried_again(spark):
    rows = {"stg_sellers": spark.createDataFrame([("a",), ("a",), (None,)], "seller_id string")}
    suite = [Check("unique", "stg_sellers", "seller_id"), Check("not_null", "stg_sellers", "seller_id")]
    loaded = []

    def get(name):
        loaded.append(name)
        if len(loaded) <= 3:  # the whole suite, then each check alone
            raise ValueError("made-up failure")
        return rows[name]

    shared = quality.SharedModelChecks(rows, get)
    runs = [[(r.status, r.failing_rows) for r in quality.run_checks(spark, rows, suite, shared).orderBy("ordinal").collect()] for _ in range(3)]
    assert runs == [[("error", None)] * 2, [("fail", 1)] * 2, [("fail", 1)] * 2]
    assert len(loaded) == 4


def test_relationships_count_every_orphan_row(spark):
    def keys(*values):
        return spark.createDataFrame([(v,) for v in values], "k string")

    models = {"parents": keys("a", "a", "b", None), "children": keys("a", "x", "x", None, "y"), "others": keys("z", "b", None)}
    suite = [
        Check("unique", "parents", "k"),
        Check("not_null", "parents", "k"),
        Check("relationships", "children", "k", parent="parents", parent_field="k"),
        Check("relationships", "others", "k", parent="parents", parent_field="k"),
        Check("not_null", "children", "k"),
    ]
    assert [r.failing_rows for r in quality.run_checks(spark, models, suite).orderBy("ordinal").collect()] == [1, 1, 3, 1, 1]


def test_packed_ids_are_equal_only_where_the_texts_are(spark):
    # Made-up ids: hexadecimal ones, and others that come close to them.
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0" * 32, "0" * 31, "0" * 16, "\0" * 16, "." * 17, "é" * 16, "", " ", None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id("id"))
    rows = packed.select("id", "packed", unpacked_id("packed").alias("again")).collect()
    assert [r.again for r in rows] == [r.id for r in rows] == ids
    assert len({r.packed and bytes(r.packed) for r in rows}) == len(ids)
    assert len(rows[0].packed) == 16


def test_a_reader_keeps_its_version_while_others_load(spark, tmp_path):
    root = str(tmp_path / "wh")
    before, _ = store_table(spark.range(10), root, "versions", "numbers")
    with ThreadPoolExecutor(4) as pool:
        sizes = list(pool.map(lambda n: replace_table(spark.range(n), root, "versions", "numbers"), range(20, 28)))
    assert sizes == list(range(20, 28))
    assert before.count() == 10
    assert scan_table(spark, root, "versions", "numbers").count() == spark.table("versions.numbers").count() in sizes


def test_a_failing_job_is_named_and_stops_no_other(spark):
    done = []

    def broken():
        raise ValueError("made-up failure")

    def sound():
        done.append(spark.range(3).count())
        return spark.range(3)

    with pytest.raises(RuntimeError, match="failed: broken"):
        pipeline.run_together({"broken": broken, "sound": sound})
    assert done == [3]
