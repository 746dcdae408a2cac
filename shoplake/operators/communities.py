"""Communities of products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

ROUNDS = 20


def product_communities(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Group products by spreading labels along pairs that occur more often than chance.

    ``pairs`` are products bought together with their ``lift``; a pair's strength is its
    ``orders``. Every product starts with its own label. In each round all products take the
    strongest label around them at once, where their own counts as much as their strongest
    pair; ties go to the smaller label. This ends when nothing changes, or after ``rounds``.

    Labels and pairs are kept in the checkpoint folder, so each round reads only the last
    labels, and a lost executor repeats no earlier round.
    """
    checkpoint_root(pairs.sparkSession)  # set where the session names none
    strong = pairs.where("lift > 1").select("product_a", "product_b", "orders")
    edges = strong.selectExpr("product_a product_id", "product_b other", "orders strength").unionByName(
        strong.selectExpr("product_b product_id", "product_a other", "orders strength")
    ).checkpoint()
    own = edges.groupBy("product_id").agg(F.max("strength").alias("strength")).checkpoint()
    labels = own.select("product_id", F.col("product_id").alias("label"))
    for _ in range(rounds):
        around = edges.join(labels.withColumnRenamed("product_id", "other"), "other").select("product_id", "label", "strength", F.lit(False).alias("held"))
        votes = around.unionByName(own.join(labels, "product_id").select("product_id", "label", "strength", F.lit(True).alias("held")))
        votes = votes.groupBy("product_id", "label").agg(F.sum("strength").alias("strength"), F.max("held").alias("held"))
        chosen = votes.groupBy("product_id").agg(
            F.min(F.struct(-F.col("strength"), "label"))["label"].alias("label"), F.max(F.when(F.col("held"), F.col("label"))).alias("before")
        ).checkpoint()
        labels = chosen.select("product_id", "label")
        if chosen.where("label != before").isEmpty():
            break
    members = labels.groupBy("label").agg(F.min("product_id").alias("community"), F.count("*").alias("members"))
    ends = edges.join(labels, "product_id").join(labels.select(F.col("product_id").alias("other"), F.col("label").alias("other_label")), "other")
    inside = F.sum(F.when(F.col("label") == F.col("other_label"), F.col("strength")).otherwise(0))
    shares = ends.groupBy("product_id", "label").agg((inside / F.sum("strength")).alias("inside_share"))
    return shares.join(members, "label").select("product_id", "community", "members", "inside_share")
