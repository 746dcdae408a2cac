"""Incremental maintenance of the customer dimension.

Orders, order lines, payments and customers arrive in batches. Each batch is
landed in folders named after its batch id, so a batch that stopped half way
rewrites the same rows instead of adding them twice. A batch whose customers are
merged is marked as applied, and is left alone when it comes again. The dimension
is updated by recomputing only the customers the batch touched:

* customers whose rows arrived in the batch;
* customers of orders that arrived in the batch;
* customers of orders that gained order lines in the batch.

The batch is read once, to land it; all that follows reads its landed rows, and looks
for further customers in the batches before it alone. The touched customers' rows are
rebuilt from everything landed so far, with the same model code as the full build. Since every dimension column depends only on a customer's
own pairs, the result equals a full rebuild whatever the batch boundaries.

Every table lies in buckets of the key it is looked up by, and one that is looked
up by two keys is landed twice. So a batch reads only the buckets that hold its own
orders and customers, and rewrites only the dimension buckets of touched customers.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import marts, orders, staging
from shoplake.session import checkpoint_root, exists
from shoplake.sources.raw import STORE_COLUMNS
from shoplake.sources.tables import mark, replace_buckets, scan_buckets, staged

BASE_TABLES = ["store_orders", "store_customers", "store_order_items", "store_payments"]
# The keys by which each table is looked up.
LOOKUPS = {
    "store_orders": ["order_id", "customer_id"],
    "store_customers": ["customer_id", "customer_unique_id"],
    "store_order_items": ["order_id"],
    "store_payments": ["order_id"],
}
# So many customers are looked up order by order; more of them have a large share of all orders.
FEW = 100_000
DIMENSION_SCHEMA = (
    "customer_unique_id string, order_count bigint, first_order_at timestamp, last_order_at timestamp, "
    "total_items_spent decimal(38,9), last_city string, last_state string, is_repeat_customer boolean"
)


@dataclass(frozen=True)
class CustomerDimensionStore:
    """Where landed batches and the maintained dimension live.

    The number of ``buckets`` is fixed for the life of a store. More of them make a
    small batch touch less data.
    """

    root: str
    database: str = "incremental"
    name: str = "dim_customers"
    buckets: int = 16

    def bucket(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def folder(self, table: str, key: str) -> str:
        return f"{self.root.rstrip('/')}/landed/{table}_by_{key}"

    def land(self, batch_id: int, batch: dict[str, DataFrame]) -> None:
        """Write every table of a batch, one copy for each key; a few tables at a time.

        Copies after the first are made from it, so each table of the batch is read once.
        """

        def write(table: str) -> None:
            rows = batch[table]
            for key in LOOKUPS[table]:
                placed = rows.select(*STORE_COLUMNS[table], self.bucket(key).alias("bucket")).coalesce(self.buckets)
                placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder(table, key)}/batch_id={batch_id}")
                rows = self.landed(rows.sparkSession, table, key).where(F.col("batch_id") == batch_id)

        with ThreadPoolExecutor(max_workers=4) as pool:
            for done in [pool.submit(write, table) for table in LOOKUPS]:
                done.result()

    def touched(self, keys: DataFrame) -> dict[int, int]:
        """The buckets that hold some keys, at most ``buckets`` numbers, and how many keys each has."""
        return dict(keys.groupBy(self.bucket(keys.columns[0])).count().collect())

    def landed(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """All rows of a table that have landed, with their batch and their bucket by ``key``."""
        schema = ", ".join(f"{column} string" for column in STORE_COLUMNS[table])
        return spark.read.schema(f"{schema}, batch_id int, bucket int").parquet(self.folder(table, key))

    def lookup(self, table: str, keys: DataFrame, buckets: Iterable[int] | None = None, but: int | None = None) -> DataFrame:
        """The landed rows with one of the ``keys``, read from the ``buckets`` that can hold them.

        Those of the batch ``but`` are left out.
        """
        key = keys.columns[0]
        landed = self.landed(keys.sparkSession, table, key)
        if but is not None:
            landed = landed.where(F.col("batch_id") != but)
        near = landed.where(F.col("bucket").isin(list(self.touched(keys) if buckets is None else buckets)))
        return near.select(*STORE_COLUMNS[table]).join(keys, key, "left_semi")

    def applied(self, batch_id: int) -> str:
        """The marker of a batch whose customers are merged."""
        return f"{self.root.rstrip('/')}/applied/batch_id={batch_id}"

    def dimension(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """The whole dimension, or some of its buckets."""
        return scan_buckets(spark, self.root, self.database, self.name, DIMENSION_SCHEMA, buckets)


def _keys(rows: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of a key, worked out once for all that look them up."""
    return staged(rows.select(key).where(F.col(key).isNotNull()).distinct(), key)


def touched_customers(store: CustomerDimensionStore, spark: SparkSession, batch_id: int) -> DataFrame:
    """Distinct customer_unique_ids whose customer-order pairs a landed batch changed.

    All orders and customers of the batch count, so only those of other batches are looked up.
    """

    def arrived(table: str, key: str) -> DataFrame:
        return store.landed(spark, table, key).where(F.col("batch_id") == batch_id).select(key)

    of_lines = store.lookup("store_orders", arrived("store_order_items", "order_id"), but=batch_id)
    customer_ids = _keys(arrived("store_orders", "customer_id").unionByName(of_lines.select("customer_id")), "customer_id")
    of_orders = store.lookup("store_customers", customer_ids, but=batch_id)
    people = arrived("store_customers", "customer_unique_id").unionByName(of_orders.select("customer_unique_id"))
    return _keys(people, "customer_unique_id")


def rebuild_customers(store: CustomerDimensionStore, people: DataFrame, buckets: dict[int, int]) -> DataFrame:
    """Dimension rows of the given customers, from everything landed so far.

    ``buckets`` says how many of them each bucket has.
    """
    customers = store.lookup("store_customers", people, buckets)
    if sum(buckets.values()) > FEW:  # the joins of the models leave out what belongs to others
        spark = people.sparkSession
        their_orders, lines, payments = (
            store.landed(spark, table, "order_id") for table in ("store_orders", "store_order_items", "store_payments")
        )
    else:
        their_orders = store.lookup("store_orders", _keys(customers, "customer_id"))
        order_ids = _keys(their_orders, "order_id")
        lines, payments = store.lookup("store_order_items", order_ids), store.lookup("store_payments", order_ids)
    enriched = orders.int_orders_enriched(
        staging.stg_orders(their_orders),
        orders.int_order_items(staging.stg_order_items(lines)),
        orders.int_order_payments(staging.stg_order_payments(payments)),
    )
    return marts.dim_customers(staging.stg_customers(customers), enriched)


def apply_batch(store: CustomerDimensionStore, batch_id: int, batch: dict[str, DataFrame]) -> None:
    """Land one batch of raw store rows and merge its customers into the stored dimension.

    ``batch`` maps each of ``BASE_TABLES`` to that batch's raw text rows.
    A batch that was applied before changes nothing.
    """
    spark = batch["store_orders"].sparkSession
    if exists(spark, store.applied(batch_id)):
        return
    checkpoint_root(spark)  # set where the session names none
    store.land(batch_id, batch)
    people = touched_customers(store, spark, batch_id)
    buckets = store.touched(people)
    if buckets:
        kept = store.dimension(spark, list(buckets)).join(people, "customer_unique_id", "left_anti")
        merged = kept.unionByName(rebuild_customers(store, people, buckets))
        replace_buckets(merged.withColumn("bucket", store.bucket("customer_unique_id")), store.root, store.database, store.name)
    mark(spark, store.applied(batch_id))
