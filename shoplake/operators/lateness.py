"""How likely an order arrives after its estimated date, from what is known when it is placed.

The model is a logistic regression over the promised time, the order's contents, its
route, its payment and the season. It learns from past orders as they stood at one
moment, so that it can be judged on the orders placed after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: An order that has been on its way for so many days after its estimate counts as lost, not as late.
LOST_DAYS = 60

NUMBERS = ["promised_days", "log_promised_days", "lines", "log_weight", "freight", "within_state", "by_slip", "installments"]
CATEGORIES = ["state", "weekday", "month"]


def placed_orders(orders: DataFrame) -> DataFrame:
    """One row per order id with a purchase and an estimate: its first purchase, and how it went.

    ``was_late`` is true if any row of the order was delivered late, false if any was in
    time and none late, and NULL if none was delivered.
    """
    first = F.min(F.struct("purchased_at", "estimated_delivery_at", "customer_id"))
    return (
        orders.where("order_id is not null and purchased_at is not null and estimated_delivery_at is not null")
        .groupBy("order_id")
        .agg(
            first.alias("first"),
            F.min("delivered_to_carrier_at").alias("handed_over_at"),
            F.min("delivered_to_customer_at").alias("delivered_at"),
            F.max(F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")).alias("was_late"),
        )
        .select("order_id", "first.*", "handed_over_at", "delivered_at", "was_late")
    )


def late_by(moment: Column) -> Column:
    """Whether an order was late, as far as anyone could tell at ``moment``.

    Nothing is said before the estimate has passed, even of orders that have arrived: of
    those placed last only the fastest have, and they would make the rest look fast too.
    An order on its way after its estimate is late, until it counts as lost.
    """
    overdue = F.date_diff(moment, "estimated_delivery_at") <= LOST_DAYS
    return F.when(
        F.col("estimated_delivery_at") <= moment,
        F.when(F.col("delivered_at") <= moment, F.col("delivered_at") > F.col("estimated_delivery_at")).when(
            (F.col("handed_over_at") <= moment) & overdue, F.lit(True)
        ),
    )


def with_order_details(
    placed: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add what the model looks at, all of it known when the order is placed; unknown numbers are 0."""
    weights = products.groupBy("product_id").agg(F.max("weight_g").alias("weight_g"))
    origins = sellers.groupBy("seller_id").agg(F.max("state").alias("origin"))
    contents = items.join(weights, "product_id", "left").join(origins, "seller_id", "left").groupBy("order_id").agg(
        F.count("*").cast("double").alias("lines"),
        F.log1p(F.greatest(F.sum("weight_g"), F.lit(0))).alias("log_weight"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.min("origin").alias("origin"),
        F.max("origin").alias("last_origin"),
    )
    paid = payments.groupBy("order_id").agg(
        F.max((F.col("payment_type") == "boleto").cast("double")).alias("by_slip"),
        F.max("payment_installments").cast("double").alias("installments"),
    )
    homes = customers.groupBy("customer_id").agg(F.max("state").alias("state"))
    promised = (F.unix_timestamp("estimated_delivery_at") - F.unix_timestamp("purchased_at")) / 86400
    within = (F.col("state") == F.col("origin")) & (F.col("origin") == F.col("last_origin"))
    known = {
        "promised_days": promised,
        "log_promised_days": F.log1p(F.greatest(promised, F.lit(0))),
        "within_state": within.cast("double"),
    }
    joined = placed.join(contents, "order_id", "left").join(paid, "order_id", "left").join(homes, "customer_id", "left")
    return joined.select(
        *placed.columns,
        *[F.coalesce(known.get(name, F.col(name)), F.lit(0.0)).alias(name) for name in NUMBERS],
        F.coalesce("state", F.lit("unknown")).alias("state"),
        F.weekday("purchased_at").cast("string").alias("weekday"),
        F.month("purchased_at").cast("string").alias("month"),
    )


def learn_lateness(orders: DataFrame, late: Column) -> PipelineModel:
    """Learn from all orders for which ``late`` is known.

    One made-up late order and one in time are added, so that there is a model even when
    nothing, or only one of the two, has happened yet.
    """
    features = [F.col(name) for name in [*NUMBERS, *CATEGORIES]]
    known = orders.select(late.cast("double").alias("late"), *features).where("late is not null")
    prior = orders.sparkSession.range(2).select(
        F.col("id").cast("double").alias("late"),
        *[F.lit(0.0).alias(name) for name in NUMBERS],
        *[F.lit("unknown").alias(name) for name in CATEGORIES],
    )
    places, marks = [f"{name}_place" for name in CATEGORIES], [f"{name}_marks" for name in CATEGORIES]
    steps = [
        StringIndexer(inputCols=CATEGORIES, outputCols=places, handleInvalid="keep"),
        OneHotEncoder(inputCols=places, outputCols=marks),
        VectorAssembler(inputCols=[*NUMBERS, *marks], outputCol="features"),
        LogisticRegression(labelCol="late", regParam=0.01),
    ]
    return Pipeline(stages=steps).fit(known.unionByName(prior))


def score_lateness(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """``order_id``, ``purchased_at``, ``late_probability`` and ``was_late`` of every order."""
    scored = model.transform(orders)
    probability = vector_to_array("probability")[1].alias("late_probability")
    return scored.select("order_id", "purchased_at", probability, "was_late")


def prediction_error(scored: DataFrame) -> DataFrame:
    """One row on how well the scores of delivered orders fit what happened.

    ``late_share`` and ``mean_probability`` should be close. ``squared_error`` is the mean
    one. ``ranked_right`` is the share of pairs of a late and a timely order in which the
    late one scored higher, equal scores counting half; scores are compared to three
    decimals, so that at most 1,001 rows need an order.
    """
    late, probability = F.col("was_late").cast("double"), F.col("late_probability")
    cells = scored.where("was_late is not null").groupBy(F.round("late_probability", 3).alias("score")).agg(
        F.count("*").alias("n"),
        F.sum(late).alias("late"),
        F.sum(probability).alias("expected"),
        F.sum((probability - late) ** 2).alias("squares"),
    )
    timely = F.col("n") - F.col("late")
    lower = F.sum(timely).over(Window.orderBy("score")) - timely / 2
    cells = cells.select("*", (F.col("late") * lower).alias("won"))
    n = F.sum("n")
    return cells.agg(
        F.coalesce(n, F.lit(0)).alias("orders"),
        F.try_divide(F.sum("late"), n).alias("late_share"),
        F.try_divide(F.sum("expected"), n).alias("mean_probability"),
        F.try_divide(F.sum("squares"), n).alias("squared_error"),
        F.try_divide(F.sum("won"), F.sum("late") * F.sum(timely)).alias("ranked_right"),
    )
