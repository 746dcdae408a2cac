"""Reports for planning: pacing, forecasts, lifetime value, trends and baskets.

Windows here run over rows that are already reduced to days, months or
sellers, never over the raw orders of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import MONEY, if_in, money_or_zero, money_per, month_start, ratio, utc_date
from shoplake.operators.marts import (
    MARKETPLACE_CHANNEL,
    STORE_CHANNEL,
    STORE_EXCLUDED_STATUSES,
    kept_marketplace_orders,
    kept_store_orders,
)
from shoplake.operators.marketplace import dedupe_marketplace_orders
from shoplake.operators.staging import stg_marketplace_orders
from shoplake.sources.raw import unwrap_feed

FORECAST_DAYS = 28
# Shorter series do not hold every weekday twice.
MIN_SERIES_DAYS = 14
# Leaves room for one more digit when money is doubled.
_NARROW_MONEY = "decimal(36,9)"


def ad_spend_pacing(ad_spend: DataFrame) -> DataFrame:
    """Per campaign and day: spend to date against the campaign's daily average.

    Of several records of a campaign day, the one with the greatest id counts.
    """
    campaign = ["platform", "campaign_name"]
    known = ad_spend.where(F.col("spend_date").isNotNull() & F.col("spend_brl").isNotNull())
    days = known.groupBy(*campaign, "spend_date").agg(
        F.max(F.struct("ad_record_id", "spend_brl"))["spend_brl"].alias("spend_brl")
    )
    whole = Window.partitionBy(*campaign)
    so_far = whole.orderBy("spend_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paced = days.select(
        *campaign, "spend_date", "spend_brl",
        F.sum("spend_brl").over(so_far).cast(MONEY).alias("spend_to_date"),
        money_per(F.sum("spend_brl").over(whole).cast(MONEY), F.count(F.lit(1)).over(whole)).alias("daily_average"),
        F.count(F.lit(1)).over(so_far).alias("_days"),
    )
    average = F.col("daily_average").cast(_NARROW_MONEY)
    spend = F.col("spend_brl").cast(_NARROW_MONEY)
    flag = F.when(spend > average + average, "high").when(spend + spend < average, "low").otherwise("normal")
    return paced.select(
        *campaign, "spend_date", "spend_brl", "spend_to_date", "daily_average",
        F.when(average > 0, F.col("spend_to_date").cast("double") / (average.cast("double") * F.col("_days"))).alias("pace"),
        F.when(average > 0, flag).alias("flag"),
    )


def _sold_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of the orders that count as sales, with their month."""
    sold = kept_store_orders(orders.withColumn("purchased_date", utc_date("purchased_at")))
    months = sold.select("order_id", month_start("purchased_date").alias("month"))
    return items.select("order_id", "product_id", "seller_id", "price").join(months, "order_id")


def category_monthly_trend(items: DataFrame, orders: DataFrame, raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Lines and item revenue per English category name and month.

    Lines are reduced per product and month before products are looked up.
    """
    per_product = _sold_lines(items, orders).groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price")
    )
    names = translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("category_name_en")
    )
    named = raw_products.select("product_id", "product_category_name").join(names, "product_category_name")
    joined = per_product.join(named.select("product_id", "category_name_en"), "product_id", "left")
    return joined.groupBy("category_name_en", "month").agg(
        F.sum("lines").alias("lines"), money_or_zero(F.sum("price")).alias("items_revenue")
    )


def seller_revenue_concentration(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month: how much of the item revenue the largest sellers hold."""
    per_seller = _sold_lines(items, orders).groupBy("month", "seller_id").agg(money_or_zero(F.sum("price")).alias("revenue"))
    month = Window.partitionBy("month")
    ranked = per_seller.select(
        "*", F.count(F.lit(1)).over(month).alias("n"),
        F.row_number().over(month.orderBy(F.desc("revenue"), F.asc_nulls_last("seller_id"))).alias("rank"),
    )

    def share(last_rank):
        return ratio(F.sum(F.when(F.col("rank") <= last_rank, F.col("revenue"))), F.sum("revenue"))

    return ranked.groupBy("month").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.max(F.when(F.col("rank") == 1, F.col("seller_id"))).alias("largest_seller_id"),
        share(F.lit(1)).alias("largest_share"),
        share(F.expr("(n + 99) div 100")).alias("top_1pct_share"),
        share(F.expr("(n + 9) div 10")).alias("top_10pct_share"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that at least two orders hold, with their lift.

    Products of a single order cannot be in such a pair and leave before the
    lines meet each other, so only orders of several repeated products pair up.
    """
    held = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    popularity = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") > 1)
    repeated = held.join(popularity, "product_id")
    a = repeated.select("order_id", F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = repeated.select("order_id", F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders"), F.first("orders_a").alias("orders_a"), F.first("orders_b").alias("orders_b")
    )
    total = held.agg(F.countDistinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.where(F.col("orders") > 1).select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def customer_lifetime_value(pairs: DataFrame) -> DataFrame:
    """Per month of first order: spend in the first 90 and 365 days.

    A customer's first order is looked up by customer and day, so the orders of
    a heavy buyer spread over many tasks.
    """
    dated = pairs.where(F.col("purchased_at").isNotNull()).select(
        "customer_unique_id", "purchased_at", utc_date("purchased_at").alias("day"),
        if_in("order_status", STORE_EXCLUDED_STATUSES, F.lit(0).cast(MONEY), F.col("items_value")).alias("spend"),
    )
    days = dated.groupBy("customer_unique_id", "day").agg(F.min("purchased_at").alias("first_of_day"))
    firsts = days.select(
        "customer_unique_id", "day", F.min("first_of_day").over(Window.partitionBy("customer_unique_id")).alias("first_order_at")
    )

    def spend(d: int):
        early = F.col("purchased_at") < F.col("first_order_at") + F.expr(f"INTERVAL {d * 24} HOURS")
        return money_or_zero(F.sum(F.when(early, F.col("spend"))))

    cohorts = dated.join(firsts, ["customer_unique_id", "day"]).groupBy(month_start("first_order_at").alias("cohort_month")).agg(
        F.countDistinct("customer_unique_id").alias("customers"), spend(90).alias("spend_90"), spend(365).alias("spend_365")
    )
    return cohorts.select(
        "*", money_per("spend_90", "customers").alias("avg_spend_90"), money_per("spend_365", "customers").alias("avg_spend_365")
    )


def fulfilment_stage_times(orders: DataFrame) -> DataFrame:
    """Per purchase month and stage: mean and 90th percentile duration.

    Rows are first counted per distinct duration, which the resolution of the
    times bounds, and the percentile is read off the running count.
    """
    stages = {
        "approval": ("purchased_at", "approved_at"),
        "handover": ("approved_at", "delivered_to_carrier_at"),
        "transit": ("delivered_to_carrier_at", "delivered_to_customer_at"),
    }
    durations = F.array(*[
        F.struct(F.lit(name).alias("stage"), (F.unix_micros(end) - F.unix_micros(start)).alias("micros"))
        for name, (start, end) in stages.items()
    ])
    rows = orders.where(F.col("purchased_at").isNotNull()).select(month_start("purchased_at").alias("month"), F.inline(durations))
    counts = rows.where(F.col("micros").isNotNull()).groupBy("month", "stage", "micros").agg(F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("month", "stage")
    running = counts.select("*", F.sum("rows").over(group).alias("total"), F.sum("rows").over(group.orderBy("micros")).alias("rank"))
    hour = 3.6e9
    return running.groupBy("month", "stage").agg(
        F.sum("rows").alias("orders"),
        (F.sum(F.col("micros").cast("decimal(38,0)") * F.col("rows")).cast("double") / F.sum("rows") / hour).alias("avg_hours"),
        (F.min(F.when(F.col("rank") * 10 >= F.col("total") * 9, F.col("micros"))) / hour).alias("p90_hours"),
        F.coalesce(F.sum(F.when(F.col("micros") < 0, F.col("rows"))), F.lit(0)).alias("reversed"),
    )


def marketplace_net_margin_by_month(feed: DataFrame) -> DataFrame:
    """Marketplace gross, fees and net per month, each order by its current version."""
    kept = kept_marketplace_orders(stg_marketplace_orders(dedupe_marketplace_orders(feed)))
    monthly = kept.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_or_zero(F.sum("gross_amount_brl")).alias("gross"),
        money_or_zero(F.sum("marketplace_fee_brl")).alias("fees"),
    )
    return monthly.select("*", (F.col("gross") - F.col("fees")).cast(MONEY).alias("net"), ratio("fees", "gross").alias("fee_rate"))


def marketplace_sales_revisions(feed: DataFrame) -> DataFrame:
    """Order days that a later day's arrivals changed, before and after."""
    elements = unwrap_feed(feed, keep_page=True)
    typed = stg_marketplace_orders(elements.withColumn("_loaded_at", F.col("fetched_at")))
    per_load = kept_marketplace_orders(typed).groupBy("order_date", utc_date("_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("orders"), money_or_zero(F.sum("gross_amount_brl")).alias("revenue")
    )
    loads = Window.partitionBy("order_date").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_load.select(
        "load_date", "order_date", "orders", "revenue",
        F.sum("orders").over(loads).alias("orders_after"), F.sum("revenue").over(loads).cast(MONEY).alias("revenue_after"),
    )
    return running.where(F.col("orders_after") > F.col("orders")).select(
        "load_date", "order_date",
        (F.col("orders_after") - F.col("orders")).alias("orders_before"),
        (F.col("revenue_after") - F.col("revenue")).cast(MONEY).alias("revenue_before"),
        "orders_after", "revenue_after",
    )


def monthly_business_report(sales_by_channel: DataFrame, ad_spend: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per month: revenue of both channels, ad spend, and new customers with their cost."""
    amounts = ["orders", "store_revenue", "marketplace_revenue", "ad_spend", "new_customers"]

    def part(df: DataFrame, day: str, **columns) -> DataFrame:
        filled = [columns.get(name, F.lit(0)).cast(MONEY).alias(name) for name in amounts]
        return df.where(F.col(day).isNotNull()).select(month_start(day).alias("month"), *filled)

    def revenue(channel: str):
        return F.when(F.col("channel") == channel, F.col("gross_revenue"))

    sales = part(
        sales_by_channel, "sales_date", orders=F.col("orders"),
        store_revenue=revenue(STORE_CHANNEL), marketplace_revenue=revenue(MARKETPLACE_CHANNEL),
    )
    rows = sales.unionByName(part(ad_spend, "spend_date", ad_spend=F.col("spend_brl"))).unionByName(
        part(dim_customers, "first_order_at", new_customers=F.lit(1))
    )
    months = rows.groupBy("month").agg(*[money_or_zero(F.sum(name)).alias(name) for name in amounts]).withColumn(
        "revenue", (F.col("store_revenue") + F.col("marketplace_revenue")).cast(MONEY)
    )
    previous = months.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("_previous"))
    new_customers = F.col("new_customers").cast("bigint")
    return months.join(previous, "month", "left").select(
        "month", F.col("orders").cast("bigint").alias("orders"), "store_revenue", "marketplace_revenue", "revenue",
        (ratio("revenue", "_previous") - 1).alias("revenue_change"), "ad_spend", new_customers.alias("new_customers"),
        money_per("ad_spend", new_customers).alias("cost_per_new_customer"),
    )


def forecast_daily_revenue(sales_by_channel: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Each channel's revenue of the next ``days`` days: a trend plus a constant per weekday.

    This is the least-squares fit in closed form: the slope comes from days and
    revenue taken as differences from their weekday's mean.
    """
    daily = sales_by_channel.groupBy("channel", F.col("sales_date").alias("day")).agg(
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("double").alias("y")
    )
    spans = daily.groupBy("channel").agg(F.min("day").alias("first"), F.max("day").alias("last")).where(
        F.date_diff("last", "first") >= MIN_SERIES_DAYS - 1
    )
    calendar = spans.select("channel", "first", F.explode(F.sequence("first", "last")).alias("day"))
    series = calendar.join(daily, ["channel", "day"], "left").select(
        "channel", F.date_diff("day", "first").alias("t"), F.weekday("day").alias("weekday"), F.coalesce("y", F.lit(0.0)).alias("y")
    )
    weekday, channel = Window.partitionBy("channel", "weekday"), Window.partitionBy("channel")
    means = series.select("*", F.avg("t").over(weekday).alias("t_mean"), F.avg("y").over(weekday).alias("y_mean"))
    t, y = F.col("t") - F.col("t_mean"), F.col("y") - F.col("y_mean")
    fitted = means.select("*", (F.sum(t * y).over(channel) / F.sum(t * t).over(channel)).alias("slope"))
    errors = fitted.select("*", F.avg(F.abs(y - F.col("slope") * t)).over(channel).alias("fit_error"))
    model = errors.select("channel", "weekday", "t_mean", "y_mean", "slope", "fit_error").distinct()
    ahead = spans.select(
        "channel", "first", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days))).alias("forecast_date")
    ).withColumn("weekday", F.weekday("forecast_date"))
    value = F.col("y_mean") + F.col("slope") * (F.date_diff("forecast_date", "first") - F.col("t_mean"))
    return ahead.join(model, ["channel", "weekday"]).select("channel", "forecast_date", value.alias("forecast"), "fit_error")
