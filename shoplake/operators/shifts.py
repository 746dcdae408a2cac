"""What changed when: sales after unusual ad spend, and lasting shifts in daily volumes.

Both work on one row per day, so their windows over all days stay small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import ratio
from shoplake.operators.ads import DAILY_RETURN_ON_AD_SPEND_SQL

BASELINE_DAYS = 28
DAYS_AFTER = 7
# Quiet days of the same weekday count up to so many weeks away.
WEEKS_AROUND = 8
SHORTEST_PERIOD = 7


def ad_spend_response(daily: DataFrame) -> DataFrame:
    """Revenue in the week after unusually high ad spend, against quiet days of the same weekday.

    ``daily`` is the daily return on ad spend. A day is high when it has more than 1.5 times
    the mean spend of the four weeks before, and quiet when no day from a week before up to
    itself is high. The days around a day are looked up by date, not by comparing all days.
    """
    paid = F.when(F.col("ad_spend") > 0, F.col("day"))
    span = daily.agg(F.min(paid).alias("first"), F.max(paid).alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    spend = F.coalesce("ad_spend", F.lit(0))
    revenue = [F.coalesce(F.col(f"{channel}_revenue").cast("double"), F.lit(0.0)) for channel in ("store", "marketplace")]
    days = calendar.join(daily, "day", "left").select(
        "day", spend.cast("decimal(24,9)").alias("spend"), revenue[0].alias("store"), revenue[1].alias("marketplace")
    )
    by_day = Window.orderBy("day")
    before = by_day.rowsBetween(-BASELINE_DAYS, -1)
    high = (F.count("spend").over(before) == BASELINE_DAYS) & (F.col("spend") * 2 * BASELINE_DAYS > F.sum("spend").over(before) * 3)
    days = days.withColumn("high", high.cast("int"))
    days = days.withColumn("quiet", F.max("high").over(by_day.rowsBetween(-DAYS_AFTER, 0)) == 0)

    after = days.where("high = 1").select(F.explode(F.sequence(F.lit(1), F.lit(DAYS_AFTER))).alias("days_after"), F.col("day").alias("high_day"))
    after = after.withColumn("day", F.date_add("high_day", F.col("days_after")))
    usual = days.where("quiet").select(F.col("day").alias("quiet_day"), F.col("store").alias("usual_store"), F.col("marketplace").alias("usual_marketplace"))
    weeks = F.explode(F.sequence(F.lit(-WEEKS_AROUND), F.lit(WEEKS_AROUND)))
    compared = after.join(days.select("day", "store", "marketplace"), "day").select("*", weeks.alias("week"))
    compared = compared.withColumn("quiet_day", F.date_add("day", F.col("week") * 7)).join(usual, "quiet_day")
    compared = compared.groupBy("high_day", "days_after", "store", "marketplace").agg(
        F.avg("usual_store").alias("usual_store"), F.avg("usual_marketplace").alias("usual_marketplace")
    )
    channels = F.explode(F.array(*(
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("revenue"), F.col(f"usual_{c}").alias("usual")) for c in ("store", "marketplace")
    )))
    summed = compared.select("days_after", channels.alias("of")).groupBy("of.channel", F.col("days_after").cast("bigint").alias("days_after"))
    summed = summed.agg(F.count("*").alias("high_days"), F.avg("of.revenue").alias("avg_revenue"), F.avg("of.usual").alias("usual_revenue"))
    return summed.withColumn("lift", ratio("avg_revenue", "usual_revenue") - 1)


AD_SPEND_RESPONSE_SQL = f"""
WITH daily AS ({DAILY_RETURN_ON_AD_SPEND_SQL}), calendar AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily WHERE ad_spend > 0
), days AS (
  SELECT c.day, COALESCE(ad_spend, 0) AS spend, COALESCE(store_revenue, 0)::DOUBLE AS store,
    COALESCE(marketplace_revenue, 0)::DOUBLE AS marketplace
  FROM calendar c LEFT JOIN daily d ON c.day = d.day
), high AS (
  SELECT d.day FROM days d JOIN days b ON b.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY d.day, d.spend HAVING count(*) = 28 AND d.spend * 56 > sum(b.spend) * 3
), quiet AS (SELECT * FROM days d WHERE NOT EXISTS (FROM high h WHERE d.day - h.day BETWEEN 0 AND 7)),
compared AS (
  SELECT h.day AS high_day, d.day - h.day AS days_after, d.store, d.marketplace, avg(q.store) AS usual_store, avg(q.marketplace) AS usual_marketplace
  FROM high h JOIN days d ON d.day - h.day BETWEEN 1 AND 7 JOIN quiet q ON abs(q.day - d.day) <= 56 AND (q.day - d.day) % 7 = 0 GROUP BY ALL
), channels AS (
  SELECT 'store' AS channel, days_after, store AS revenue, usual_store AS usual FROM compared
  UNION ALL SELECT 'marketplace', days_after, marketplace, usual_marketplace FROM compared
)
SELECT channel, days_after, count(*) AS high_days, avg(revenue) AS avg_revenue, avg(usual) AS usual_revenue,
  CASE WHEN avg(usual) <> 0 THEN avg(revenue) / avg(usual) - 1 END AS lift
FROM channels GROUP BY channel, days_after
"""


def level_starts(records: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where the periods of steady level begin in a daily series.

    The periods minimise the squared differences from their means plus a price for each
    period, which grows with how much neighbouring days differ anyway. Of equally good cuts
    the one with fewer periods holds, then the one that starts earlier where they first differ.
    """
    n = len(records)
    if n < 2 * shortest:
        return [0]
    x = records - np.round(records.mean())
    price = 2 * np.mean(np.diff(x) ** 2) * np.log(n)
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x**2))
    cost, starts = np.full(n + 1, np.inf), {0: ()}
    cost[0] = 0
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + spread + price
        cost[end] = total.min()
        equal = np.flatnonzero(total <= cost[end] + 1e-9 * max(1, cost[end]))
        starts[end] = min(((*starts[b], int(b)) for b in equal), key=lambda cut: (len(cut), cut))
    return list(starts[n])


def source_level_shifts(volumes: DataFrame) -> DataFrame:
    """Periods between lasting shifts in each source's daily volume, with the relative change.

    ``volumes`` has one row per ``source`` and ``day``. A source's days are bounded by the
    calendar, however many records they stand for, so one task can hold them.
    """

    def periods(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day")
        records, days = frame["records"].to_numpy(dtype=float), frame["day"].to_numpy()
        starts = level_starts(records)
        ends = [*starts[1:], len(days)]
        levels = [records[a:b].mean() for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({
            "source": frame["source"].iloc[0], "from_date": days[starts], "to_date": [days[end - 1] for end in ends], "daily_records": levels,
        })

    found = volumes.select("source", "day", "records").groupBy("source").applyInPandas(
        periods, "source string, from_date date, to_date date, daily_records double"
    )
    before = F.lag("daily_records").over(Window.partitionBy("source").orderBy("from_date"))
    return found.withColumn("change", ratio("daily_records", before) - 1)
