"""Ready-to-run jobs over a folder of source tables.

Each function takes a Spark session and the folder that holds the source
tables as Parquet (``{folder}/{table}.parquet``), runs one job and returns its
result as a DataFrame. They are thin: the work lives in ``operators``,
``plans`` and ``streaming``.

Jobs that write tables keep them under the session's warehouse folder, in one
sub-folder per input folder, and streaming jobs keep their progress under the
session's checkpoint folder. The catalog's databases show the last folder built. Running a job again
over the same input replaces its tables or resumes its stream.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import (
    ads,
    catalog,
    communities,
    controls,
    customers,
    estimates,
    faults,
    lateness,
    marketplace,
    marts,
    monitor,
    payments,
    planning,
    quality,
    sales,
    shifts,
    timelines,
)
from shoplake.plans import pipeline
from shoplake.plans.models import Models, SharedModels
from shoplake.plans.pipeline import Layout
from shoplake.session import checkpoint_root, exists, prepare, scoped_folder, warehouse_root
from shoplake.sources.raw import (
    STORE_TABLES,
    raw_from_folder,
    read_ad_spend,
    read_check_results,
    read_feed,
    read_table,
)
from shoplake.sources.tables import publish_appended, replace_table, scan_table, store_table
from shoplake.streaming import checks as check_streams
from shoplake.streaming import feed as feed_streams
from shoplake.streaming import returns as return_streams


def models(spark: SparkSession, data_dir: str) -> Models:
    """All models over the source tables of a folder."""
    prepare(spark)
    return Models(raw_from_folder(spark, data_dir))


def layout(spark: SparkSession, data_dir: str) -> Layout:
    """Where the tables built from one input folder are kept, for all jobs."""
    prepare(spark)
    return Layout(scoped_folder(warehouse_root(spark), "tables", data_dir))


def checkpoint_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    return scoped_folder(checkpoint_root(spark), job, data_dir)


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_check_results(spark, data_dir)


# Staging models.


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_orders


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_customers


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_order_items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_order_payments


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_products


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_sellers


def stg_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_ad_spend


def stg_marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).stg_marketplace_orders


# Intermediate models.


def int_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).int_order_items


def int_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).int_order_payments


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).int_orders_enriched


# Marts.


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).fct_sales


def fct_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).fct_sales_by_channel


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).dim_customers


def fct_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).fct_ad_performance


def spend_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return marts.spend_by_platform(read_ad_spend(spark, data_dir))


def marketplace_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.status_counts(models(spark, data_dir).stg_marketplace_orders, "status", "order_count")


# Ad spend reports.


def campaign_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.campaign_monthly_performance(models(spark, data_dir).stg_ad_spend)


def daily_return_on_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return ads.daily_return_on_ad_spend(m.stg_ad_spend, m.fct_sales_by_channel)


def ad_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_restatements(models(spark, data_dir).stg_ad_spend)


def ad_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_count_anomalies(models(spark, data_dir).stg_ad_spend)


# Marketplace reports.


def marketplace_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace.marketplace_sales_by_state(models(spark, data_dir).stg_marketplace_orders)


def marketplace_fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace.marketplace_fee_outliers(models(spark, data_dir).stg_marketplace_orders)


def feed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return marketplace.feed_page_audit(read_feed(spark, data_dir))


def marketplace_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return marketplace.marketplace_duplicate_orders(read_feed(spark, data_dir))


def late_marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return marketplace.late_marketplace_orders(read_feed(spark, data_dir))


def dedupe_marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every marketplace order, written as a table."""
    lay = layout(spark, data_dir)
    current = marketplace.dedupe_marketplace_orders(read_feed(spark, data_dir))
    replace_table(current, lay.root, lay.marts, marketplace.CURRENT_ORDERS_TABLE)
    return scan_table(spark, lay.root, lay.marts, marketplace.CURRENT_ORDERS_TABLE)


# Data-quality checks as violation queries.


def null_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    items = models(spark, data_dir).stg_order_items
    return quality.check_not_null(items, "price").select(
        "order_id", "order_item_id", "product_id", "seller_id", "freight_value"
    )


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(models(spark, data_dir).stg_orders, "order_id")


def unknown_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(models(spark, data_dir).stg_orders, "order_status", quality.ORDER_STATUSES)


def unknown_ad_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(models(spark, data_dir).stg_ad_spend, "platform", quality.AD_PLATFORMS)


def unknown_marketplace_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(
        models(spark, data_dir).stg_marketplace_orders, "status", quality.MARKETPLACE_STATUSES
    )


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return quality.check_relationships(m.stg_order_items, "order_id", m.stg_orders, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id"
    )


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return quality.check_relationships(m.stg_orders, "customer_id", m.stg_customers, "customer_id").select(
        "order_id", "customer_id", "order_status", "purchased_at"
    )


def negative_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_spend(models(spark, data_dir).stg_ad_spend)


def duplicate_ad_performance_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(models(spark, data_dir).fct_ad_performance, "ad_performance_id")


# Monitoring over stored check results.


def failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.failure_details(_results(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.run_summary(_results(spark, data_dir))


def alert_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.alert_gate(monitor.run_summary(_results(spark, data_dir)))


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.alert_message(monitor.run_summary(_results(spark, data_dir)))


def check_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.check_failure_trend(_results(spark, data_dir))


def flaky_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.flaky_checks(_results(spark, data_dir))


def slowest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.slowest_checks(_results(spark, data_dir))


def error_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.error_runs(_results(spark, data_dir))


# Customer reports.


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohorts(models(spark, data_dir).dim_customers)


def repeat_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_rate_by_state(models(spark, data_dir).dim_customers)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_spend(models(spark, data_dir).dim_customers)


def daily_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.daily_new_customers(models(spark, data_dir).customer_order_pairs)


def customer_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_location_changes(models(spark, data_dir).stg_customers)


def freight_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.freight_share_by_state(models(spark, data_dir).customer_order_pairs)


def late_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.late_delivery_by_state(models(spark, data_dir).customer_order_pairs)


# Product, seller and basket reports.


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.basket_size_distribution(models(spark, data_dir).int_orders_enriched)


def seller_to_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return catalog.seller_to_customer_flows(m.stg_order_items, m.stg_sellers, m.stg_orders, m.stg_customers)


def product_dimension_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_dimension_issues(models(spark, data_dir).raw.store_products)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return catalog.untranslated_categories(m.raw.store_products, m.raw.category_translation, m.stg_order_items)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return catalog.category_revenue(m.stg_order_items, m.raw.store_products, m.raw.category_translation)


def top_sellers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return catalog.top_sellers_by_revenue(m.stg_order_items, m.stg_sellers)


def seller_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return catalog.seller_late_delivery(m.stg_order_items, m.int_orders_enriched)


# Sales, fulfilment and payment reports.


def monthly_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_by_channel(models(spark, data_dir).fct_sales_by_channel)


def delivery_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.delivery_time_by_month(models(spark, data_dir).stg_orders)


def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_status_by_month(models(spark, data_dir).stg_orders)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_type_mix(models(spark, data_dir).stg_order_payments)


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.installment_distribution(models(spark, data_dir).stg_order_payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_reconciliation(models(spark, data_dir).int_orders_enriched)


# Approximate reports.


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_distinct_customers(models(spark, data_dir).customer_order_pairs)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return estimates.approx_order_value_quantiles(m.int_orders_enriched, m.stg_marketplace_orders)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_heavy_products(models(spark, data_dir).stg_order_items)


def approx_monthly_marketplace_buyers_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_monthly_marketplace_buyers_states(models(spark, data_dir).stg_marketplace_orders)


# Planning reports.


def ad_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.ad_spend_pacing(models(spark, data_dir).stg_ad_spend)


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return planning.category_monthly_trend(m.stg_order_items, m.stg_orders, m.raw.store_products, m.raw.category_translation)


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return planning.seller_revenue_concentration(m.stg_order_items, m.stg_orders)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.products_bought_together(models(spark, data_dir).stg_order_items)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.customer_lifetime_value(models(spark, data_dir).customer_order_pairs)


def customer_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.customer_return_intervals(models(spark, data_dir).customer_order_pairs)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store when customers' addresses changed, and every order with the address valid at its time."""
    lay = layout(spark, data_dir)
    periods, orders = timelines.address_periods(models(spark, data_dir).customer_order_pairs)
    orders, _ = store_table(orders, lay.root, lay.marts, "order_addresses")
    history = timelines.customer_address_history(periods, orders)
    return store_table(history, lay.root, lay.marts, "customer_addresses")[0]


def seller_onboarding_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return timelines.seller_onboarding_curve(m.stg_order_items, m.stg_orders)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return communities.product_communities(products_bought_together(spark, data_dir))


def ad_spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.ad_spend_response(daily_return_on_ad_spend(spark, data_dir))


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.fulfilment_stage_times(models(spark, data_dir).stg_orders)


def marketplace_net_margin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return planning.marketplace_net_margin_by_month(read_feed(spark, data_dir))


def marketplace_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return planning.marketplace_sales_revisions(read_feed(spark, data_dir))


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.forecast_daily_revenue(models(spark, data_dir).fct_sales_by_channel)


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each order of the last 90 days arrives late, learnt from the orders before.

    The learnt model is kept for later orders; ``monitoring.late_delivery_models`` tells
    where it is and how well it did on the orders scored here.
    """
    lay, m = layout(spark, data_dir), models(spark, data_dir)
    details = lateness.with_order_details(
        lateness.placed_orders(m.stg_orders), m.stg_customers, m.stg_order_items, m.stg_products, m.stg_sellers, m.stg_order_payments
    )
    placed, _ = store_table(details, lay.root, lay.intermediate, "placed_orders")
    latest = m.stg_orders.agg(F.unix_micros(F.max("purchased_at"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(latest)) - F.expr("INTERVAL 90 DAYS")
    path = f"{lay.root}/models/late_delivery-{uuid.uuid4().hex}"
    lateness.learn_lateness(placed.where(F.col("purchased_at") <= cutoff), lateness.late_by(cutoff)).save(path)
    model = PipelineModel.load(path)  # a model just learnt is tied to its session and can't be sent to tasks
    scored = lateness.score_lateness(placed.where(F.col("purchased_at") > cutoff), model)
    scored, _ = store_table(scored, lay.root, lay.marts, "late_delivery_predictions")
    report = lateness.prediction_error(scored).select(F.lit(path).alias("model"), cutoff.alias("learnt_until"), "*")
    replace_table(report, lay.root, lay.monitoring, "late_delivery_models")
    return scored


def monthly_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lay, m = layout(spark, data_dir), models(spark, data_dir)
    report = planning.monthly_business_report(m.fct_sales_by_channel, m.stg_ad_spend, m.dim_customers)
    replace_table(report, lay.root, lay.marts, "monthly_business_report")
    return scan_table(spark, lay.root, lay.marts, "monthly_business_report")


# Controls on what arrives.


def _source_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = models(spark, data_dir)
    return controls.source_volumes({
        "store_orders": m.stg_orders.select(F.to_date("purchased_at")),
        "marketplace_orders": m.stg_marketplace_orders.select("order_date"),
        "ad_spend": m.stg_ad_spend.select("spend_date"),
    })


def source_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.source_level_shifts(_source_volumes(spark, data_dir))


def monitor_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily volume of each source, and an alert for each silent one."""
    lay = layout(spark, data_dir)
    replace_table(_source_volumes(spark, data_dir), lay.root, lay.monitoring, "source_volumes")
    stored = scan_table(spark, lay.root, lay.monitoring, "source_volumes")
    replace_table(controls.silent_sources(stored), lay.root, lay.monitoring, "source_alerts")
    return stored


def quarantine_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rejected ad records with their reason, and the ad mart of the sound ones."""
    lay = layout(spark, data_dir)
    replace_table(controls.judged_ad_spend(models(spark, data_dir).stg_ad_spend), lay.root, lay.monitoring, "judged_ad_spend")
    judged = scan_table(spark, lay.root, lay.monitoring, "judged_ad_spend")
    sound = judged.where(F.col("reason").isNull()).drop("reason")
    replace_table(judged.where(F.col("reason").isNotNull()), lay.root, lay.monitoring, "ad_spend_quarantine")
    replace_table(marts.fct_ad_performance(sound), lay.root, lay.marts, "ad_performance_clean")
    replace_table(judged.groupBy("reason").count(), lay.root, lay.monitoring, "ad_spend_quarantine_counts")
    return scan_table(spark, lay.root, lay.marts, "ad_performance_clean")


def check_run_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return controls.check_run_freshness(_results(spark, data_dir), read_table(spark, data_dir, "check_runs"))


# Fault injection on ad spend.


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return faults.inject_nulls(read_ad_spend(spark, data_dir), "ad_record_id", "spend_brl")


def inject_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return faults.inject_negatives(read_ad_spend(spark, data_dir), "ad_record_id", "spend_brl")


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return faults.inject_duplicates(read_ad_spend(spark, data_dir), "ad_record_id")


# Loading, building, checking and alerting.


def store_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The store exports of a folder, as the CSV loader gives them."""
    return {name: read_table(spark, data_dir, name) for name in STORE_TABLES}


def ingest_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    return pipeline.ingest_store_files(spark, store_sources(spark, data_dir), lay)


def ad_spend_source(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The ad spend records of a folder, or None where it has none."""
    return read_ad_spend(spark, data_dir) if exists(spark, f"{data_dir}/ad_spend.parquet") else None


def ingest_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    return pipeline.ingest_ad_spend(spark, ad_spend_source(spark, data_dir), lay)


def ingest_marketplace_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    return pipeline.ingest_marketplace_feed(spark, read_feed(spark, data_dir), lay)


def _ingested(spark: SparkSession, data_dir: str) -> tuple[Layout, dict[str, str]]:
    """Load every source; returns the layout and the raw tables' catalog names."""
    lay = layout(spark, data_dir)
    pipeline.ingest_all(spark, store_sources(spark, data_dir), ad_spend_source(spark, data_dir), read_feed(spark, data_dir), lay)
    return lay, pipeline.raw_names(spark, lay)


def _checked_models(spark: SparkSession, data_dir: str, built: SharedModels | None) -> tuple[Layout, dict[str, DataFrame]]:
    """The models to check, with the marts stored; the sources are read in place unless ``built`` is given."""
    lay = layout(spark, data_dir)
    built = built or models(spark, data_dir)
    stored, _ = pipeline.publish_marts(built, lay)
    return lay, {**built.with_packed_ids, **stored}


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    lay, raw = _ingested(spark, data_dir)
    report, _ = pipeline.build_models(spark, raw, lay)
    return report


def run_quality_checks(spark: SparkSession, data_dir: str, built: SharedModels | None = None) -> DataFrame:
    lay, checked = _checked_models(spark, data_dir, built)
    stored, _ = pipeline.store_check_run(spark, checked, lay, shared=built and built.source_checks)
    return pipeline.quality_report(stored)


def record_check_run(spark: SparkSession, data_dir: str, built: SharedModels | None = None) -> DataFrame:
    """Compare a new run with the folder's ``check_results``, which is only read."""
    lay, checked = _checked_models(spark, data_dir, built)
    earlier = read_check_results(spark, data_dir)
    return pipeline.record_check_run(spark, checked, lay, earlier, shared=built and built.source_checks)


def monitor_and_alert(spark: SparkSession, data_dir: str, built: SharedModels | None = None) -> DataFrame:
    lay, checked = _checked_models(spark, data_dir, built)
    alerts, _ = pipeline.monitor_and_alert(spark, checked, lay, shared=built and built.source_checks)
    return alerts


def run_jobs_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check, record and alert at the same time over one set of tables; rows per job."""
    prepare(spark)
    built = SharedModels(raw_from_folder(spark, data_dir))
    together = {f.__name__: partial(f, spark, data_dir, built) for f in (run_quality_checks, record_check_run, monitor_and_alert)}
    together = {"build_models": partial(build_models, spark, data_dir), **together}
    return spark.createDataFrame(list(pipeline.run_together(together).items()), "job string, row_count bigint")


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    lay, raw = _ingested(spark, data_dir)
    return pipeline.fault_drill(spark, raw, lay)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    return pipeline.full_refresh(
        spark, store_sources(spark, data_dir), ad_spend_source(spark, data_dir), read_feed(spark, data_dir), lay
    )


# Streaming jobs.


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/marketplace_feed.parquet"


def stream_marketplace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    sink = f"{lay.root}/{lay.raw}.db/marketplace_orders_stream"
    query = feed_streams.ingest_feed_stream(
        feed_streams.read_feed_stream(spark, _feed_path(data_dir)),
        sink,
        checkpoint_folder(spark, "stream_marketplace_ingest", data_dir),
    )
    query.awaitTermination()
    orders = spark.read.parquet(sink)
    schema = orders.drop("page_id", "fetched_at").schema
    publish_appended(spark, lay.raw, pipeline.MARKETPLACE_RAW_TABLE, sink, schema)
    return orders


def stream_channel_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    query = feed_streams.channel_daily_stream(
        feed_streams.read_feed_stream(spark, _feed_path(data_dir)),
        lay.root, lay.marts, "marketplace_daily_sales",
        checkpoint_folder(spark, "stream_channel_daily_sales", data_dir),
    )
    query.awaitTermination()
    return scan_table(spark, lay.root, lay.marts, "marketplace_daily_sales")


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    query = feed_streams.late_arrivals_stream(
        feed_streams.read_feed_stream(spark, _feed_path(data_dir)),
        lay.root, lay.monitoring, "late_arrivals",
        checkpoint_folder(spark, "stream_late_arrivals", data_dir),
    )
    query.awaitTermination()
    return scan_table(spark, lay.root, lay.monitoring, "late_arrivals")


def stream_watermarked_marketplace_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    sink = f"{lay.root}/{lay.marts}.db/marketplace_daily_sales_final"
    query = feed_streams.watermarked_sales_stream(
        feed_streams.read_feed_stream(spark, _feed_path(data_dir)),
        sink,
        checkpoint_folder(spark, "stream_watermarked_marketplace_sales", data_dir),
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    rows = f"{lay.root}/{lay.monitoring}.db/streamed_check_results"
    alerts = f"{lay.root}/{lay.monitoring}.db/alert_log"
    query = check_streams.check_alerts_stream(
        feed_streams.read_check_results_stream(spark, f"{data_dir.rstrip('/')}/check_results.parquet"),
        rows, alerts,
        checkpoint_folder(spark, "stream_check_alerts", data_dir),
    )
    query.awaitTermination()
    return check_streams.current_alerts(spark, alerts)


def stream_missed_check_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    query = check_streams.missed_runs_stream(
        feed_streams.read_check_results_stream(spark, f"{data_dir.rstrip('/')}/check_results.parquet"),
        read_table(spark, data_dir, "check_runs"),
        f"{lay.root}/{lay.monitoring}.db/streamed_run_times",
        lay.root, lay.monitoring, "missed_runs",
        checkpoint_folder(spark, "stream_missed_check_runs", data_dir),
    )
    query.awaitTermination()
    return scan_table(spark, lay.root, lay.monitoring, "missed_runs").drop("raised_in")


def stream_return_on_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layout(spark, data_dir)
    paths = {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in return_streams.SOURCES}
    store = return_streams.ReturnStore(lay.root, lay.marts)
    query = return_streams.return_on_ad_spend_stream(
        return_streams.read_sources_stream(spark, paths), store, checkpoint_folder(spark, "stream_return_on_ad_spend", data_dir)
    )
    query.awaitTermination()
    return scan_table(spark, lay.root, lay.marts, store.name)
