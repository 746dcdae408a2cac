"""Monitoring over stored check results: failure details, run summaries,
alert gating and text, and check history reports.

Stored results may hold a run's rows twice; every report first keeps one row
per (run_id, unique_id), which the table promises are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import count_where, ratio

PASSING_STATUSES = ["pass", "success"]
CHECK_TOOL = "shoplake"
MESSAGE_LIMIT = 300
ALERT_FAILURE_LINES = 10
# Alert text pieces: warning sign, bullet and arrow.
ALERT_HEADLINE = "⚠️ Data quality: tests failed ("
BULLET = "•"
ARROW = "→"


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per (run_id, unique_id)."""
    return results.dropDuplicates(["run_id", "unique_id"])


def is_failure(status: str = "status"):
    return ~F.col(status).isin(PASSING_STATUSES) | F.col(status).isNull()


def _model_names(depends_on: str = "depends_on"):
    """Last dotted part of each model or source dependency, joined by ", "."""
    picked = F.filter(F.col(depends_on), lambda d: d.startswith("model.") | d.startswith("source."))
    names = F.array_join(F.transform(picked, lambda d: F.substring_index(d, ".", -1)), ", ")
    return F.when(F.size(picked) > 0, names).otherwise(F.lit("unknown"))


def _short_message(message: str = "message"):
    return F.substring(F.coalesce(F.col(message), F.lit("")), 1, MESSAGE_LIMIT)


def failure_details(results: DataFrame) -> DataFrame:
    """Every result that did not pass, with test, models, column and message."""
    return distinct_results(results).where(is_failure()).select(
        "run_id",
        F.col("unique_id").alias("test_id"),
        F.coalesce("name", "unique_id").alias("test"),
        _model_names().alias("model"),
        F.col("column_name").alias("column"),
        "status",
        F.col("failures").alias("failing_rows"),
        _short_message().alias("message"),
    )


FAILURE_FIELDS = ["test", "model", "column", "status", "failing_rows", "message"]


def run_summary(results: DataFrame, source: str = CHECK_TOOL) -> DataFrame:
    """One record per run: counts of checks, failures and passes, and the
    failure details ordered by test id; also as JSON with NULLs kept.

    A run's failure list is bounded by the size of its check suite.
    """
    rows = distinct_results(results)
    failed = is_failure()
    detail = F.struct(
        F.col("unique_id").alias("test_id"),
        F.coalesce("name", "unique_id").alias("test"),
        _model_names().alias("model"),
        F.col("column_name").alias("column"),
        F.col("status"),
        F.col("failures").alias("failing_rows"),
        _short_message().alias("message"),
    )
    per_run = rows.groupBy("run_id").agg(
        F.max("project").alias("project"),
        F.max("generated_at").alias("generated_at"),
        F.count(F.lit(1)).alias("total"),
        count_where(failed).alias("failed"),
        F.array_sort(F.collect_list(F.when(failed, detail))).alias("_details"),
    )
    failures = F.transform("_details", lambda d: F.struct(*[d[f].alias(f) for f in FAILURE_FIELDS]))
    summary = per_run.select(
        "run_id",
        F.lit(source).alias("source"),
        "project",
        "generated_at",
        "total",
        "failed",
        (F.col("total") - F.col("failed")).alias("passed"),
        failures.alias("failures"),
    )
    record = F.struct("run_id", "source", "project", "generated_at", "total", "failed", "passed", "failures")
    return summary.withColumn("summary_json", F.to_json(record, {"ignoreNullFields": "false"}))


def alert_gate(summary: DataFrame) -> DataFrame:
    """Runs with at least one failed check."""
    return summary.where(F.col("failed") > 0).select("run_id", "project", "generated_at", "total", "failed", "passed")


def alert_message(summary: DataFrame, max_lines: int = ALERT_FAILURE_LINES) -> DataFrame:
    """Alert text per failing run: headline, count line and up to ``max_lines``
    failure lines, blocks separated by an empty line."""
    gated = summary.where(F.col("failed") > 0)
    headline = F.concat(F.lit(ALERT_HEADLINE), F.col("project"), F.lit(")"))
    count_line = F.concat(F.col("failed").cast("string"), F.lit(" of "), F.col("total").cast("string"), F.lit(" tests failed."))

    def line(f):
        rows = F.when(
            f["failing_rows"].isNotNull() & (f["failing_rows"] != 0),
            F.concat(F.lit(" ("), f["failing_rows"].cast("string"), F.lit(" rows)")),
        ).otherwise(F.lit(""))
        return F.concat(F.lit(f"{BULLET} "), f["test"], F.lit(f" {ARROW} "), f["model"], rows)

    lines = F.transform(F.slice("failures", 1, max_lines), line)
    out = gated.select("run_id", headline.alias("headline"), count_line.alias("count_line"), lines.alias("failure_lines"))
    return out.withColumn(
        "message",
        F.concat_ws("\n\n", "headline", "count_line", F.array_join("failure_lines", "\n")),
    )


def check_failure_trend(results: DataFrame) -> DataFrame:
    """Per check: runs, failed runs, fail rate, failing rows and last failed run.

    The last failed run is the one with the greatest ``generated_at`` (NULL
    lowest, ties to the larger run id), kept as one struct per check.
    """
    rows = distinct_results(results)
    failed = is_failure()
    per_check = rows.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(failed).alias("failed_runs"),
        F.coalesce(F.sum(F.when(failed, F.col("failures"))), F.lit(0)).cast("bigint").alias("total_failing_rows"),
        F.max(F.when(failed, F.struct("generated_at", "run_id"))).alias("_last"),
    )
    return per_check.select(
        "unique_id", "runs", "failed_runs", ratio("failed_runs", "runs").alias("fail_rate"),
        "total_failing_rows", F.col("_last.run_id").alias("last_failed_run"),
    )


def flaky_checks(results: DataFrame, min_flips: int = 2) -> DataFrame:
    """Checks whose outcome flips between consecutive runs at least ``min_flips`` times.

    Runs are ordered by ``generated_at`` (as text), then run id. A check's
    history is cut into hour buckets: flips inside a bucket come from a window
    over that bucket alone, and flips across bucket borders from a second
    window over one summary row per bucket. No task holds a check's whole
    history.
    """
    rows = distinct_results(results).where(F.col("generated_at").isNotNull()).select(
        "unique_id", "generated_at", "run_id",
        F.when(is_failure(), 1).otherwise(0).alias("outcome"),
        F.substring("generated_at", 1, 13).alias("bucket"),
    )
    inner = Window.partitionBy("unique_id", "bucket").orderBy("generated_at", "run_id")
    marked = rows.select(
        "*",
        (F.col("outcome") != F.lag("outcome").over(inner)).cast("int").alias("flip"),
    )
    per_bucket = marked.groupBy("unique_id", "bucket").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("flip"), F.lit(0)).alias("flips"),
        F.min(F.struct("generated_at", "run_id", "outcome"))["outcome"].alias("first_outcome"),
        F.max(F.struct("generated_at", "run_id", "outcome"))["outcome"].alias("last_outcome"),
    )
    across = Window.partitionBy("unique_id").orderBy("bucket")
    joined = per_bucket.select(
        "*", (F.col("first_outcome") != F.lag("last_outcome").over(across)).cast("int").alias("border_flip")
    )
    per_check = joined.groupBy("unique_id").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        (F.sum("flips") + F.coalesce(F.sum("border_flip"), F.lit(0))).cast("bigint").alias("flips"),
    )
    return per_check.where(F.col("flips") >= min_flips)


def slowest_checks(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` checks with the largest mean execution time, ties by id."""
    per_check = distinct_results(results).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("execution_time").alias("avg_seconds"),
        F.max("execution_time").alias("max_seconds"),
    )
    order = [F.col("avg_seconds").desc_nulls_last(), F.col("unique_id").asc()]
    top = per_check.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "unique_id", "runs", "avg_seconds", "max_seconds",
    )


def error_runs(results: DataFrame) -> DataFrame:
    """Runs with checks in status ``error``: how many, of how many, first error."""
    is_error = F.col("status") == "error"
    per_run = distinct_results(results).groupBy("run_id").agg(
        count_where(is_error).alias("error_checks"),
        F.count(F.lit(1)).alias("checks"),
        F.min(F.when(is_error, F.struct("unique_id", "message")))["message"].alias("_first"),
    )
    return per_run.where(F.col("error_checks") > 0).select(
        "run_id", "error_checks", "checks", _short_message("_first").alias("first_error")
    )


def failed_tests(results: DataFrame) -> DataFrame:
    """Per run, the names of its failed checks in ascending order."""
    return distinct_results(results).where(is_failure()).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.coalesce("name", "unique_id"))).alias("failed_tests")
    )


def changes_since(run: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per check of a run: its outcome against the latest earlier one of that name.

    The latest result has the greatest ``generated_at`` (as text, NULL lowest),
    ties going to the larger run id, then to the smaller unique id.
    """
    per_run = earlier.groupBy("name", "generated_at", "run_id").agg(F.min_by("status", "unique_id").alias("status"))
    latest = per_run.groupBy(F.col("name").alias("test")).agg(
        F.max(F.struct("generated_at", "run_id", "status")).alias("_last")
    )
    joined = run.select(F.col("name").alias("test"), "status", F.col("failures").alias("failing_rows")).join(latest, "test", "left")
    failing, failed = is_failure(), is_failure("_last.status")
    change = (
        F.when(F.col("_last").isNull(), "first")
        .when(failing & ~failed, "broken")
        .when(~failing & failed, "fixed")
        .when(failing, "still_failing")
        .otherwise("still_passing")
    )
    return joined.select(
        "test", "status", "failing_rows", F.col("_last.run_id").alias("previous_run_id"),
        F.col("_last.status").alias("previous_status"), change.alias("change"),
    )


# Reports above stated as plain SQL (DuckDB dialect) over the stored
# ``check_results`` table, for testing.

_DISTINCT_RESULTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, unique_id) AS copy FROM check_results
) r WHERE copy = 1
"""

_FAILED = "status NOT IN ('pass', 'success')"

FAILURE_DETAILS_SQL = f"""
SELECT run_id, unique_id AS test_id, COALESCE(name, unique_id) AS test,
  COALESCE(NULLIF(array_to_string(list_transform(
    list_filter(depends_on, lambda d: starts_with(d, 'model.') OR starts_with(d, 'source.')),
    lambda d: regexp_extract(d, '[^.]*$')), ', '), ''), 'unknown') AS model,
  column_name AS "column", status, failures AS failing_rows, left(COALESCE(message, ''), 300) AS message
FROM ({_DISTINCT_RESULTS_SQL}) r
WHERE {_FAILED}
"""

ALERT_GATE_SQL = f"""
SELECT run_id, any_value(project) AS project, any_value(generated_at) AS generated_at, count(*) AS total,
  count(*) FILTER (WHERE {_FAILED}) AS failed, count(*) FILTER (WHERE NOT {_FAILED}) AS passed
FROM ({_DISTINCT_RESULTS_SQL}) r
GROUP BY run_id
HAVING count(*) FILTER (WHERE {_FAILED}) > 0
"""

CHECK_FAILURE_TREND_SQL = f"""
SELECT unique_id, count(*) AS runs, count(*) FILTER (WHERE {_FAILED}) AS failed_runs,
  (count(*) FILTER (WHERE {_FAILED}))::DOUBLE / count(*) AS fail_rate,
  CAST(COALESCE(sum(failures) FILTER (WHERE {_FAILED}), 0) AS BIGINT) AS total_failing_rows,
  first(run_id ORDER BY generated_at DESC NULLS LAST, run_id DESC) FILTER (WHERE {_FAILED}) AS last_failed_run
FROM ({_DISTINCT_RESULTS_SQL}) r
GROUP BY unique_id
"""

FLAKY_CHECKS_SQL = f"""
SELECT unique_id, count(*) AS runs, CAST(sum(flip) AS BIGINT) AS flips
FROM (
  SELECT unique_id,
    CASE WHEN lag({_FAILED}) OVER (PARTITION BY unique_id ORDER BY generated_at, run_id) <> ({_FAILED})
      THEN 1 ELSE 0 END AS flip
  FROM ({_DISTINCT_RESULTS_SQL}) r
  WHERE generated_at IS NOT NULL
) f
GROUP BY unique_id
HAVING sum(flip) >= 2
"""

SLOWEST_CHECKS_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_seconds DESC, unique_id) AS rank, unique_id, runs, avg_seconds, max_seconds
FROM (
  SELECT unique_id, count(*) AS runs, avg(execution_time) AS avg_seconds, max(execution_time) AS max_seconds
  FROM ({_DISTINCT_RESULTS_SQL}) r GROUP BY unique_id
) s
ORDER BY rank LIMIT 10
"""

ERROR_RUNS_SQL = f"""
SELECT run_id, count(*) FILTER (WHERE status = 'error') AS error_checks, count(*) AS checks,
  left(COALESCE(first(message ORDER BY unique_id) FILTER (WHERE status = 'error'), ''), 300) AS first_error
FROM ({_DISTINCT_RESULTS_SQL}) r
GROUP BY run_id
HAVING count(*) FILTER (WHERE status = 'error') > 0
"""

_MODELS_SQL = """COALESCE(NULLIF(array_to_string(list_transform(
    list_filter(depends_on, lambda d: starts_with(d, 'model.') OR starts_with(d, 'source.')),
    lambda d: regexp_extract(d, '[^.]*$')), ', '), ''), 'unknown')"""

ALERT_MESSAGE_SQL = f"""
WITH runs AS (
  SELECT run_id, max(project) AS project, count(*) AS total, count(*) FILTER (WHERE {_FAILED}) AS failed,
    list(struct_pack(test := COALESCE(name, unique_id), model := {_MODELS_SQL}, failing_rows := failures)
         ORDER BY unique_id) FILTER (WHERE {_FAILED}) AS failures
  FROM ({_DISTINCT_RESULTS_SQL}) r
  GROUP BY run_id
  HAVING count(*) FILTER (WHERE {_FAILED}) > 0
), lines AS (
  SELECT run_id, '{ALERT_HEADLINE}' || project || ')' AS headline,
    failed || ' of ' || total || ' tests failed.' AS count_line,
    list_transform(failures[1:{ALERT_FAILURE_LINES}], lambda f: '{BULLET} ' || f.test || ' {ARROW} ' || f.model
      || CASE WHEN f.failing_rows IS NOT NULL AND f.failing_rows <> 0 THEN ' (' || f.failing_rows || ' rows)' ELSE '' END)
      AS failure_lines
  FROM runs
)
SELECT run_id, headline, count_line, failure_lines,
  concat_ws(chr(10) || chr(10), headline, count_line, array_to_string(failure_lines, chr(10))) AS message
FROM lines
"""
