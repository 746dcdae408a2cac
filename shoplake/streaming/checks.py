"""Streaming alerts over check results as they are written: failing runs and missed runs.

Check results of one run may arrive in several micro-batches, or twice. Both
the results and the alerts are stored in buckets of run ids. A micro-batch

1. writes its rows to a folder named after the batch id, replacing whatever a
   failed earlier attempt of the same batch left there;
2. rewrites the alerts of the buckets it touched from all their stored rows.

So the alerts table always holds one row per failing run, a batch replayed
after a restart changes nothing, and untouched buckets are never read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.columns import safe_timestamp
from shoplake.operators.controls import missed_runs
from shoplake.operators.monitor import alert_message, distinct_results, run_summary
from shoplake.session import exists
from shoplake.sources.tables import replace_table, scan_table, table_exists
from shoplake.streaming.feed import RUN_AVAILABLE

BUCKETS = 256
ALERT_SCHEMA = "run_id bigint, headline string, count_line string, failure_lines array<string>, message string"


def alert_batch(rows_path: str, alerts_path: str):
    """The ``foreachBatch`` function that stores a batch and refreshes the
    alerts of the runs it touched."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = distinct_results(batch.where(F.col("run_id").isNotNull()))
        bucketed = rows.withColumn("bucket", F.pmod(F.hash("run_id"), F.lit(BUCKETS)))
        folder = f"{rows_path.rstrip('/')}/batch_id={batch_id}"
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        touched = [r["bucket"] for r in bucketed.select("bucket").distinct().collect()]  # at most BUCKETS values
        if not touched:
            return
        stored = spark.read.parquet(rows_path).where(F.col("bucket").isin(touched)).drop("batch_id", "bucket")
        alerts = alert_message(run_summary(stored)).withColumn("bucket", F.pmod(F.hash("run_id"), F.lit(BUCKETS)))
        writer = alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(alerts_path)

    return apply


def check_alerts_stream(
    results: DataFrame, rows_path: str, alerts_path: str, checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Watch a stream of check results and keep one alert per failing run."""
    writer = results.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or RUN_AVAILABLE))
    return writer.foreachBatch(alert_batch(rows_path, alerts_path)).start()


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts table: one row per failing run."""
    if not exists(spark, alerts_path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path).select("run_id", "headline", "count_line", "failure_lines", "message")


def missed_runs_batch(runs: DataFrame, rows_path: str, root: str, database: str, name: str):
    """The ``foreachBatch`` function that keeps one alert per missed day.

    Only the time of each run is stored, under the micro-batch's number, and the missed days
    follow from all stored runs. So a run that arrives late takes its alert back. An alert
    keeps the number of the micro-batch that raised it (``raised_in``); whoever sends alerts
    sends those of each number once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = batch.where("run_id is not null").groupBy("run_id").agg(F.min(F.expr(safe_timestamp("generated_at"))).alias("run_at"))
        times.write.mode("overwrite").parquet(f"{rows_path.rstrip('/')}/batch_id={batch_id}")
        stored = spark.read.schema("run_id bigint, run_at timestamp").parquet(rows_path)
        missed = missed_runs(stored.groupBy("run_id").agg(F.min("run_at").alias("run_at")), runs)
        raised = F.lit(batch_id).cast("bigint")
        if table_exists(spark, root, database, name):
            known = scan_table(spark, root, database, name).select("target", "missed_date", "raised_in")
            missed, raised = missed.join(known, ["target", "missed_date"], "left"), F.coalesce("raised_in", raised)
        replace_table(missed.withColumn("raised_in", raised), root, database, name)

    return apply


def missed_runs_stream(
    results: DataFrame, runs: DataFrame, rows_path: str, root: str, database: str, name: str, checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Watch a stream of check results and keep an alert for every day without its scheduled run."""
    writer = results.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or RUN_AVAILABLE))
    return writer.foreachBatch(missed_runs_batch(runs, rows_path, root, database, name)).start()
