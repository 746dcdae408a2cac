"""Controls on what arrives: source volumes, ad record quarantine, check-run freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import hours_between, safe_timestamp, utc_date
from shoplake.operators.quality import AD_PLATFORMS

BASELINE_DAYS = 28


def source_volumes(dates: dict[str, DataFrame]) -> DataFrame:
    """Rows per source and calendar day, held against the weeks before.

    ``dates`` maps each source to a frame whose only column dates its rows.
    Every source runs from its first day to the latest day of any source.
    """
    counts = None
    for source, df in dates.items():
        day = F.col(df.columns[0])
        part = df.where(day.isNotNull()).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("records"))
        part = part.select(F.lit(source).alias("source"), "day", "records")
        counts = part if counts is None else counts.unionByName(part)
    latest = counts.agg(F.max("day")).scalar()
    firsts = counts.groupBy("source").agg(F.min("day").alias("first"))
    calendar = firsts.select("source", F.explode(F.sequence("first", latest)).alias("day"))
    filled = calendar.join(counts, ["source", "day"], "left").select("source", "day", F.coalesce("records", F.lit(0)).alias("records"))
    before = Window.partitionBy("source").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    judged = filled.select("*", F.avg("records").over(before).alias("baseline"))
    status = F.when(F.col("records") == 0, "silent").when(F.col("records") * 2 < F.col("baseline"), "low").otherwise("normal")
    return judged.select("*", status.alias("status"))


def silent_sources(volumes: DataFrame) -> DataFrame:
    """An alert for each source that is silent on the latest day."""
    last = volumes.groupBy("source").agg(
        F.max(F.struct("day", "status")).alias("last"), F.max(F.when(F.col("records") > 0, F.col("day"))).alias("last_day_with_records")
    )
    text = F.concat("source", F.lit(" has sent nothing since "), F.col("last_day_with_records").cast("string"))
    return last.where(F.col("last.status") == "silent").select("source", "last_day_with_records", text.alias("message"))


def judged_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """Every ad record with the first ``reason`` to reject it, NULL for sound ones.

    One of several copies goes on. Of several sound records of a campaign day,
    the one with the greatest id does.
    """
    copy = F.row_number().over(Window.partitionBy("ad_record_id").orderBy("spend_date"))
    fault = (
        F.when(copy > 1, "duplicate")
        .when(F.col("spend_date").isNull(), "no_date")
        .when(F.col("platform").isNull() | ~F.col("platform").isin(AD_PLATFORMS), "bad_platform")
        .when(F.col("spend_brl").isNull(), "no_spend")
        .when(F.col("spend_brl") < 0, "negative_spend")
    )
    faults = ad_spend.withColumn("reason", fault)
    sound_id = F.when(F.col("reason").isNull(), F.col("ad_record_id"))
    newest = F.max(sound_id).over(Window.partitionBy("spend_date", "platform", "campaign_name"))
    restated = F.when(sound_id < newest, "restated")
    return faults.withColumn("reason", F.coalesce("reason", restated))


def check_run_freshness(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Per stored run: hours since the target's previous run, and due days missed after it.

    Runs are ordered within a target's day, and days within a target, so a
    target that holds most runs is still spread over many tasks.
    """
    at = results.groupBy("run_id").agg(F.min(F.expr(safe_timestamp("generated_at"))).alias("run_at"))
    known = at.join(runs.select("run_id", "target", "trigger"), "run_id", "left").withColumn("day", utc_date("run_at"))
    latest = at.agg(F.to_date(F.max("run_at"))).scalar()
    placed = known.where(F.col("target").isNotNull() & F.col("run_at").isNotNull())
    this = F.struct("run_at", "run_id")
    scheduled = F.when(F.col("trigger") == "scheduled", this)
    days = placed.groupBy("target", "day").agg(F.max(this).alias("last"), F.max(scheduled).alias("last_scheduled"))
    by_day = Window.partitionBy("target").orderBy("day")
    due = F.when(F.col("last_scheduled").isNotNull(), F.col("day"))
    days = days.select(
        "target", "day", "last_scheduled", F.lag("last").over(by_day).alias("day_before"),
        F.min(due).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("next_due"),
    )
    in_day = placed.select("target", "day", "run_id", F.lag(this).over(Window.partitionBy("target", "day").orderBy("run_at", "run_id")).alias("before"))
    context = in_day.join(days, ["target", "day"]).select(
        "run_id", F.coalesce("before", "day_before").alias("previous"), "last_scheduled", "next_due"
    )
    missed = F.when(F.col("last_scheduled.run_id") != F.col("run_id"), 0).otherwise(
        F.coalesce(F.date_diff("next_due", "day") - 1, F.date_diff(latest, "day"))
    )
    is_due = (F.col("trigger") == "scheduled") & F.col("last_scheduled").isNotNull()
    return known.join(context, "run_id", "left").select(
        "run_id", "target", "trigger", "run_at", F.col("previous.run_id").alias("previous_run_id"),
        hours_between("run_at", "previous.run_at").alias("gap_hours"), F.when(is_due, missed).cast("bigint").alias("missed_days"),
    )


def missed_runs(times: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per target and day without its scheduled run, after the first such run.

    ``times`` has the ``run_at`` of each ``run_id``. A target that has stopped misses every
    day up to the latest run of any target.
    """
    latest = times.agg(F.to_date(F.max("run_at"))).scalar()
    due = runs.where((F.col("trigger") == "scheduled") & F.col("target").isNotNull()).select("run_id", "target")
    placed = times.where(F.col("run_at").isNotNull()).join(due, "run_id")
    days = placed.groupBy("target", F.to_date("run_at").alias("day")).agg(F.max(F.struct("run_at", "run_id")).alias("last"))
    following = F.lead("day").over(Window.partitionBy("target").orderBy("day"))
    gaps = days.select("*", (F.date_diff(F.coalesce(following, F.date_add(latest, 1)), "day") - 1).alias("missed"))
    silent = gaps.where("missed > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("missed"))).alias("silent"))
    return silent.select(
        "target",
        F.date_add("day", F.col("silent")).alias("missed_date"),
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.run_at").alias("last_run_at"),
        F.col("silent").cast("bigint").alias("days_silent"),
    )
