"""End-to-end jobs: load raw tables, build and publish the models, run the
quality suite, summarise and alert, rehearse faults, and the full refresh.

Every table is replaced as a whole (see ``sources.tables``), so each stage can
be re-run after a stop: a table is either its old or its new complete
version, never partial or doubled.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import faults, marts, monitor, quality
from shoplake.plans.models import LAYERS, Models
from shoplake.plans.views import view_statements
from shoplake.session import exists
from shoplake.sources.files import ingest_csv_dir, read_json_envelope, read_json_records
from shoplake.sources.raw import (
    AD_SPEND_SCHEMA,
    MARKETPLACE_ORDER_SCHEMA,
    STORE_TABLES,
    RawTables,
    as_text_table,
    unwrap_feed,
)
from shoplake.sources.tables import (
    clean_name,
    publish_view,
    qualified_name,
    replace_table,
    store_table,
    store_tables,
    table_exists,
    table_folder,
    with_loaded_at,
)

log = logging.getLogger(__name__)

MARKETPLACE_RAW_TABLE = "marketplace_orders"
AD_SPEND_RAW_TABLE = "ad_spend"
DEFAULT_PROJECT = "shoplake"


@dataclass(frozen=True)
class Layout:
    """Where a deployment keeps its tables: a warehouse root and database names."""

    root: str
    raw: str = "raw"
    staging: str = "staging"
    intermediate: str = "intermediate"
    marts: str = "marts"
    monitoring: str = "monitoring"

    def with_prefix(self, prefix: str) -> "Layout":
        """The same layout with every database name prefixed (for rehearsals)."""
        return Layout(
            self.root,
            f"{prefix}_{clean_name(self.raw)}",
            f"{prefix}_{clean_name(self.staging)}",
            f"{prefix}_{clean_name(self.intermediate)}",
            f"{prefix}_{clean_name(self.marts)}",
            f"{prefix}_{clean_name(self.monitoring)}",
        )


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Loading.


def ingest_store_files(spark: SparkSession, sources: dict[str, DataFrame], layout: Layout) -> DataFrame:
    """Load each export into its own raw table; one row per table with its row
    count. Text stays text, NA tokens become NULL, and each table gets one
    ``_loaded_at`` instant. Exports that no model reads are loaded as well."""
    for name in STORE_TABLES:
        if name not in sources:
            log.warning("store export %s not found; skipped", name)
    frames = {name: with_loaded_at(as_text_table(df), _now()) for name, df in sources.items()}
    written = store_tables(frames, layout.root, layout.raw)
    counts = [(name, written[name][1]) for name in frames]
    return _counts_frame(spark, counts, "table_name string, row_count bigint")


def _no_ad_spend(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], AD_SPEND_SCHEMA).withColumn("_loaded_at", F.lit(None).cast("timestamp"))


def ingest_ad_spend(spark: SparkSession, source: DataFrame | None, layout: Layout) -> DataFrame:
    """Load ad spend records unchanged into the raw ``ad_spend`` table.

    A missing source is skipped with a notice and gives an empty result.
    """
    if source is None:
        log.warning("ad spend source missing; load skipped")
        return _no_ad_spend(spark)
    table = with_loaded_at(source.select([F.col(f.name).cast(f.dataType) for f in AD_SPEND_SCHEMA.fields]), _now())
    loaded, rows = store_table(table, layout.root, layout.raw, AD_SPEND_RAW_TABLE)
    log.info("loaded %d ad spend rows", rows)
    return loaded


def ingest_marketplace_feed(spark: SparkSession, feed: DataFrame, layout: Layout) -> DataFrame:
    """Unwrap feed pages to one raw row per order and replace the raw table."""
    table = with_loaded_at(unwrap_feed(feed), _now())
    loaded, rows = store_table(table, layout.root, layout.raw, MARKETPLACE_RAW_TABLE)
    log.info("loaded %d marketplace order rows", rows)
    return loaded


def ingest_all(
    spark: SparkSession,
    store_sources: dict[str, DataFrame],
    ad_spend: DataFrame | None,
    feed: DataFrame,
    layout: Layout,
) -> int:
    """Load every source into the raw database; returns the rows loaded.

    The three loads are independent and run as concurrent Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        store = pool.submit(ingest_store_files, spark, store_sources, layout)
        ads = pool.submit(ingest_ad_spend, spark, ad_spend, layout) if ad_spend is not None else None
        feed_rows = pool.submit(ingest_marketplace_feed, spark, feed, layout)
        rows = sum(int(r["row_count"]) for r in store.result().collect())
        if ads is not None:
            rows += ads.result().count()
        rows += feed_rows.result().count()
    return rows


def raw_names(spark: SparkSession, layout: Layout) -> dict[str, str]:
    """The loaded raw tables by their names in the catalog.

    Ad spend whose source has been missing from the first load on is an empty table.
    """
    if not table_exists(spark, layout.root, layout.raw, AD_SPEND_RAW_TABLE):
        replace_table(_no_ad_spend(spark), layout.root, layout.raw, AD_SPEND_RAW_TABLE)
    return {name: qualified_name(layout.raw, name) for name in RawTables.NAMES}


# Building.


def publish_marts(models: Models, layout: Layout) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the marts; returns them as stored, and their row counts.

    Daily sales come first, since the sales by channel take the direct store's days from them.
    """
    stored = store_tables({"fct_sales": models.fct_sales}, layout.root, layout.marts)
    stored |= store_tables({
        "fct_sales_by_channel": marts.fct_sales_by_channel(stored["fct_sales"][0], models.stg_marketplace_orders),
        "dim_customers": models.dim_customers,
        "fct_ad_performance": models.fct_ad_performance,
    }, layout.root, layout.marts)
    return {name: df for name, (df, _) in stored.items()}, {name: rows for name, (_, rows) in stored.items()}


def build_models(spark: SparkSession, raw: dict[str, str], layout: Layout) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build all fifteen models: views for staging and intermediate, stored
    tables for the marts. Returns one row per model with its layer,
    materialisation and row count, and the published frames.

    ``raw`` names the raw tables in the catalog (see :func:`raw_names`).
    """
    databases = {"staging": clean_name(layout.staging), "intermediate": clean_name(layout.intermediate)}
    statements = view_statements(raw, f"`{databases['staging']}`", f"`{databases['intermediate']}`")
    published = {
        name: publish_view(spark, databases[LAYERS[name]], name, query) for name, query in statements.items()
    }
    stored, counted = publish_marts(Models(RawTables(**{name: spark.table(raw[name]) for name in raw})), layout)
    view_counts = quality.union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        for name, df in published.items()
    ])
    counted |= {r["model"]: r["row_count"] for r in view_counts.collect()}
    published |= stored
    rows = [(name, LAYERS[name], "table" if name in stored else "view", counted[name]) for name in published]
    report = _counts_frame(spark, rows, "model string, layer string, materialized string, row_count bigint")
    return report, published


# Checking and alerting.


_run_ids = threading.Lock()
_last_run_id = 0


def _new_run_id(spark: SparkSession, at: dt.datetime, folder: str) -> int:
    """The start time in microseconds, or the next number that no other run has."""
    global _last_run_id
    with _run_ids:
        run_id = max(int(at.timestamp() * 1_000_000), _last_run_id + 1)
        while exists(spark, f"{folder}/run_id={run_id}"):
            run_id += 1
        _last_run_id = run_id
    return run_id


def _history_folder(layout: Layout) -> str:
    return table_folder(layout.root, layout.monitoring, "check_history")


def check_history(spark: SparkSession, layout: Layout) -> DataFrame:
    """The results of every stored run."""
    return spark.read.parquet(_history_folder(layout)).withColumn("run_id", F.col("run_id").cast("bigint"))


def store_check_run(
    spark: SparkSession,
    models: dict[str, DataFrame],
    layout: Layout,
    project: str = DEFAULT_PROJECT,
    shared: quality.SharedModelChecks | None = None,
) -> tuple[DataFrame, int]:
    """Run the suite once and add its results to the history; returns the
    stored results (read back) and the run id.

    Each run has its own folder, so earlier runs stay as they are and storing a
    run again replaces only itself. The view ``check_results`` shows them all.
    """
    at, folder = _now(), _history_folder(layout)
    run_id = _new_run_id(spark, at, folder)
    results = quality.run_checks(spark, models, shared=shared)
    stored = quality.as_check_results(results, run_id, at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), project)
    stored.drop("run_id").coalesce(1).write.mode("overwrite").parquet(f"{folder}/run_id={run_id}")
    publish_view(spark, layout.monitoring, "check_results", f"SELECT * FROM parquet.`{folder}`")
    run = spark.read.option("basePath", folder).parquet(f"{folder}/run_id={run_id}")
    return run.withColumn("run_id", F.col("run_id").cast("bigint")), run_id


def record_check_run(
    spark: SparkSession,
    models: dict[str, DataFrame],
    layout: Layout,
    earlier: DataFrame,
    project: str = DEFAULT_PROJECT,
    shared: quality.SharedModelChecks | None = None,
) -> DataFrame:
    """Run and store the suite, and compare each check with its latest result in ``earlier``."""
    stored, _ = store_check_run(spark, models, layout, project, shared)
    return monitor.changes_since(stored, earlier)


def quality_report(stored: DataFrame) -> DataFrame:
    """Stored results in report form: test, kind, model, column, status, failing rows."""
    kind = F.when(F.col("name") == quality.NEGATIVE_SPEND_TEST, F.lit("custom")).otherwise(
        F.regexp_extract("name", r"^(unique|not_null|accepted_values|relationships)_", 1)
    )
    model = F.substring_index(F.element_at("depends_on", -1), ".", -1)
    return stored.select(
        F.col("name").alias("test"), kind.alias("kind"), model.alias("model"),
        F.col("column_name").alias("column"), "status", F.col("failures").alias("failing_rows"),
    )


def monitor_and_alert(
    spark: SparkSession,
    models: dict[str, DataFrame],
    layout: Layout,
    project: str = DEFAULT_PROJECT,
    shared: quality.SharedModelChecks | None = None,
) -> tuple[DataFrame, int]:
    """Run the suite, store results and summary, and write an alert record only
    when a check failed. Returns the alert rows and the number of results."""
    stored, _ = store_check_run(spark, models, layout, project, shared)
    summary = monitor.run_summary(stored)
    summary, _ = store_table(summary, layout.root, layout.monitoring, "run_summary")
    alerts = (
        monitor.alert_message(summary)
        .join(summary.select("run_id", "total", "failed", "passed"), "run_id")
        .join(monitor.failed_tests(stored), "run_id", "left")
        .select("total", "failed", "passed", F.coalesce("failed_tests", F.array().cast("array<string>")).alias("failed_tests"), "message")
    )
    return store_table(alerts, layout.root, layout.monitoring, "alerts")


def run_together(work: Mapping[str, Callable[[], DataFrame]]) -> dict[str, int]:
    """Run independent jobs at the same time; returns the rows of each one's result.

    They may share tables: every load is a version of its own, and each job goes on with
    the version that it wrote. When some fail the others still finish, and then the whole
    run fails with the names of those that did.
    """
    with ThreadPoolExecutor(max_workers=len(work)) as pool:
        running = {name: pool.submit(lambda job=job: job().count()) for name, job in work.items()}
    failed = {name: future.exception() for name, future in running.items() if future.exception()}
    if failed:
        raise RuntimeError(f"failed: {', '.join(failed)}") from next(iter(failed.values()))
    return {name: future.result() for name, future in running.items()}


# Rehearsal.


def fault_drill(
    spark: SparkSession,
    raw: dict[str, str],
    layout: Layout,
    seed: int = 42,
    n_null: int = 15,
    n_neg: int = 5,
    n_dup: int = 10,
    project: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Corrupt a copy of ad spend, rebuild the models on it, run the suite and
    return the failing checks. The source table is never changed: the copy
    and every drill table and view live in databases prefixed ``drill_``."""
    drill = layout.with_prefix("drill")
    source = spark.table(raw[AD_SPEND_RAW_TABLE]).drop("_loaded_at")
    picks = faults.drill_picks(source, "ad_record_id", "spend_brl", n_null, n_neg, n_dup, seed)
    corrupted = faults.null_for_keys(source, "ad_record_id", "spend_brl", picks["nulls"])
    corrupted = faults.negate_for_keys(corrupted, "ad_record_id", "spend_brl", picks["negatives"])
    corrupted = faults.duplicate_for_keys(corrupted, "ad_record_id", picks["duplicates"])
    ingest_ad_spend(spark, corrupted, drill)
    drilled = raw | {AD_SPEND_RAW_TABLE: qualified_name(drill.raw, AD_SPEND_RAW_TABLE)}
    _, published = build_models(spark, drilled, drill)
    stored, _ = store_check_run(spark, published, drill, project)
    return stored.where(F.col("status") == "fail").select(F.col("name").alias("test"), F.col("failures").alias("failing_rows"))


# Everything.


FULL_REFRESH_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def full_refresh(
    spark: SparkSession,
    store_sources: dict[str, DataFrame],
    ad_spend: DataFrame | None,
    feed: DataFrame,
    layout: Layout,
    project: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Ingest, build, check and alert as one job; one row per stage with the
    rows it wrote. A failed check never stops the job. Re-running after a stop
    replaces every table again, so nothing is loaded twice."""
    ingested = ingest_all(spark, store_sources, ad_spend, feed, layout)
    report, published = build_models(spark, raw_names(spark, layout), layout)
    built = sum(int(r["row_count"]) for r in report.where(F.col("layer") == "mart").collect())
    _, alert_rows = monitor_and_alert(spark, published, layout, project)
    checked = len(quality.default_suite())
    rows = [("ingest", ingested), ("build", built), ("check", checked), ("alert", alert_rows)]
    return spark.createDataFrame(rows, FULL_REFRESH_SCHEMA)


def refresh_from_files(spark: SparkSession, folder: str, layout: Layout, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Load a folder of export files, build the models, check them and alert.

    Every ``*.csv`` becomes a raw table; ``ad_spend.json`` holds an array of
    records and ``marketplace_feed.json`` the API pages. Returns one row per
    raw table and model with its layer, name and row count.
    """
    exports = ingest_csv_dir(spark, folder)
    ad_spend = read_json_records(spark, f"{folder}/ad_spend.json", AD_SPEND_SCHEMA)
    orders = read_json_envelope(spark, f"{folder}/marketplace_feed.json", "orders", MARKETPLACE_ORDER_SCHEMA)
    loaded = ingest_store_files(spark, exports, layout)
    ingest_ad_spend(spark, ad_spend, layout)
    replace_table(with_loaded_at(orders, _now()), layout.root, layout.raw, MARKETPLACE_RAW_TABLE)
    names = raw_names(spark, layout)
    others = [
        spark.table(names[name]).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in (AD_SPEND_RAW_TABLE, MARKETPLACE_RAW_TABLE)
    ]
    report, published = build_models(spark, names, layout)
    monitor_and_alert(spark, published, layout, project)
    raw = quality.union_all([loaded, *others]).select(F.lit("raw").alias("layer"), F.col("table_name").alias("name"), "row_count")
    return raw.unionByName(report.select("layer", F.col("model").alias("name"), "row_count"))
