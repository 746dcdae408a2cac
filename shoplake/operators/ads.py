"""Ad spend reports: campaign months, return on ad spend, restatements and
count anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY, money_per, money_quotient, month_start, ratio
from shoplake.operators.marts import MARKETPLACE_CHANNEL, STORE_CHANNEL
from shoplake.plans.models_sql import FCT_SALES_BY_CHANNEL_SQL, STG_AD_SPEND_SQL


def campaign_monthly_performance(ad_spend: DataFrame) -> DataFrame:
    """Per month, platform and campaign: records, spend, counts, CTR and CPC.

    Every dated row counts, repeated records and restatements included.
    """
    monthly = (
        ad_spend.where(F.col("spend_date").isNotNull())
        .groupBy(month_start("spend_date").alias("month"), "platform", "campaign_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("spend_brl").cast(MONEY).alias("spend_brl"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
        )
    )
    return monthly.select(
        "month", "platform", "campaign_name", "records", "spend_brl", "impressions", "clicks",
        ratio("clicks", "impressions").alias("ctr"),
        money_per("spend_brl", "clicks").alias("cpc_brl"),
    )


def daily_return_on_ad_spend(ad_spend: DataFrame, sales_by_channel: DataFrame) -> DataFrame:
    """Per day: ad spend, revenue of each channel and revenue per unit of spend.

    Both inputs are reduced to daily rows and combined with a union and one
    aggregate instead of a join, so there is a single shuffle on the day.
    """
    zero = F.lit(0).cast(MONEY)
    spend = ad_spend.where(F.col("spend_date").isNotNull()).select(
        F.col("spend_date").alias("day"),
        F.col("spend_brl").alias("spend"),
        zero.alias("store"),
        zero.alias("marketplace"),
        F.lit(True).alias("_ad"),
    )
    revenue = sales_by_channel.select(
        F.col("sales_date").alias("day"),
        F.lit(None).cast(MONEY).alias("spend"),
        F.when(F.col("channel") == STORE_CHANNEL, F.col("gross_revenue")).otherwise(zero).alias("store"),
        F.when(F.col("channel") == MARKETPLACE_CHANNEL, F.col("gross_revenue")).otherwise(zero).alias("marketplace"),
        F.lit(False).alias("_ad"),
    )
    daily = spend.unionByName(revenue).groupBy("day").agg(
        F.coalesce(F.sum("spend"), zero).cast(MONEY).alias("ad_spend"),
        F.coalesce(F.sum("store"), zero).cast(MONEY).alias("store_revenue"),
        F.coalesce(F.sum("marketplace"), zero).cast(MONEY).alias("marketplace_revenue"),
    )
    total = F.col("store_revenue") + F.col("marketplace_revenue")
    return daily.select(
        "day", "ad_spend", "store_revenue", "marketplace_revenue",
        F.when(F.col("ad_spend") > 0, money_quotient(total, "ad_spend")).alias("roas"),
    )


def ad_restatements(ad_spend: DataFrame) -> DataFrame:
    """Campaign-days reported by at least two distinct ad records."""
    keys = ["spend_date", "platform", "campaign_name"]
    dated = ad_spend.where(F.col("spend_date").isNotNull() & F.col("platform").isNotNull() & F.col("campaign_name").isNotNull())
    per_day = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("ad_record_id").alias("record_ids"),
        F.min("spend_brl").alias("min_spend"),
        F.max("spend_brl").alias("max_spend"),
    )
    return per_day.where(F.col("record_ids") >= 2).select(*keys, "records", "record_ids", "min_spend", "max_spend")


def ad_count_anomalies(ad_spend: DataFrame) -> DataFrame:
    """Ad rows whose clicks exceed impressions (including clicks with none)."""
    return ad_spend.where(
        F.col("impressions").isNotNull() & F.col("clicks").isNotNull() & (F.col("clicks") > F.col("impressions"))
    ).select("ad_record_id", "spend_date", "platform", "campaign_name", "impressions", "clicks")


# The reports above stated as plain SQL (DuckDB dialect) over the source
# tables, for testing.

CAMPAIGN_MONTHLY_PERFORMANCE_SQL = f"""
SELECT month, platform, campaign_name, records, spend_brl, impressions, clicks,
  CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS ctr,
  CASE WHEN clicks <> 0 THEN round(spend_brl / clicks, 9)::DECIMAL(38,9) END AS cpc_brl
FROM (
  SELECT date_trunc('month', spend_date)::DATE AS month, platform, campaign_name, count(*) AS records,
    CAST(sum(spend_brl) AS DECIMAL(38,9)) AS spend_brl,
    CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
  FROM ({STG_AD_SPEND_SQL}) s
  WHERE spend_date IS NOT NULL
  GROUP BY ALL
) m
"""

DAILY_RETURN_ON_AD_SPEND_SQL = f"""
WITH spend AS (
  SELECT spend_date AS day, sum(spend_brl) AS ad_spend
  FROM ({STG_AD_SPEND_SQL}) s WHERE spend_date IS NOT NULL GROUP BY spend_date
), sales AS (
  SELECT sales_date AS day,
    sum(CASE WHEN channel = 'olist' THEN gross_revenue END) AS store_revenue,
    sum(CASE WHEN channel = 'marketplace' THEN gross_revenue END) AS marketplace_revenue
  FROM ({FCT_SALES_BY_CHANNEL_SQL}) c GROUP BY sales_date
), days AS (
  SELECT COALESCE(spend.day, sales.day) AS day,
    COALESCE(ad_spend, 0)::DECIMAL(38,9) AS ad_spend,
    COALESCE(store_revenue, 0)::DECIMAL(38,9) AS store_revenue,
    COALESCE(marketplace_revenue, 0)::DECIMAL(38,9) AS marketplace_revenue
  FROM spend FULL OUTER JOIN sales ON spend.day = sales.day
)
SELECT day, ad_spend, store_revenue, marketplace_revenue,
  CASE WHEN ad_spend > 0 THEN round((store_revenue + marketplace_revenue) / ad_spend, 9)::DECIMAL(38,9) END AS roas
FROM days
"""

AD_RESTATEMENTS_SQL = f"""
SELECT spend_date, platform, campaign_name, count(*) AS records,
  count(DISTINCT ad_record_id) AS record_ids, min(spend_brl) AS min_spend, max(spend_brl) AS max_spend
FROM ({STG_AD_SPEND_SQL}) s
WHERE spend_date IS NOT NULL AND platform IS NOT NULL AND campaign_name IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT ad_record_id) >= 2
"""

AD_COUNT_ANOMALIES_SQL = f"""
SELECT ad_record_id, spend_date, platform, campaign_name, impressions, clicks
FROM ({STG_AD_SPEND_SQL}) s
WHERE clicks > impressions
"""
