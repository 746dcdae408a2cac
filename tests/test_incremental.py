"""A small batch changes only its own customers and rewrites only their buckets."""

from __future__ import annotations

import os

from shoplake import jobs
from shoplake.plans import incremental
from shoplake.plans.incremental import BASE_TABLES, CustomerDimensionStore, apply_batch
from shoplake.sources.raw import read_store_table


def contents(df):
    return sorted(map(str, df.collect()))


def test_small_batches_rewrite_few_buckets(spark, small_dir, tmp_path):
    store = CustomerDimensionStore(str(tmp_path), buckets=16)
    tables = {name: read_store_table(spark, small_dir, name) for name in BASE_TABLES}
    late = tables["store_orders"].where("order_id is not null").orderBy("order_id").limit(2).select("order_id").collect()
    of_late = tables["store_order_items"]["order_id"].isin([row.order_id for row in late])
    first = tables | {"store_order_items": tables["store_order_items"].where(~of_late | of_late.isNull())}
    second = {name: df.limit(0) for name, df in tables.items()} | {"store_order_items": tables["store_order_items"].where(of_late)}
    apply_batch(store, 0, first)
    loads = set(os.listdir(tmp_path / "incremental.db/dim_customers"))
    for _ in range(2):  # the second time as after a restart
        apply_batch(store, 1, second)
        assert contents(store.dimension(spark)) == contents(jobs.dim_customers(spark, small_dir))
    for load in set(os.listdir(tmp_path / "incremental.db/dim_customers")) - loads:
        written = [name for name in os.listdir(tmp_path / "incremental.db/dim_customers" / load) if name.startswith("bucket=")]
        assert 1 <= len(written) <= 2


def test_an_empty_store_has_an_empty_dimension(spark, small_dir, tmp_path):
    store = CustomerDimensionStore(str(tmp_path))
    apply_batch(store, 0, {name: read_store_table(spark, small_dir, name).limit(0) for name in BASE_TABLES})
    assert store.dimension(spark).count() == 0


def test_a_batch_that_comes_again_writes_nothing(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "FEW", 10)  # so that orders aren't looked up one by one
    store = CustomerDimensionStore(str(tmp_path))
    tables = {name: read_store_table(spark, small_dir, name) for name in BASE_TABLES}
    apply_batch(store, 0, tables)
    written = sorted(tmp_path.rglob("*"))
    apply_batch(store, 0, tables)
    assert sorted(tmp_path.rglob("*")) == written
    assert contents(store.dimension(spark)) == contents(jobs.dim_customers(spark, small_dir))


def test_a_batch_is_read_once(spark, small_dir, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for batch in rows:
            read.add(batch.num_rows)
            yield batch

    tables = {name: read_store_table(spark, small_dir, name) for name in BASE_TABLES}
    apply_batch(CustomerDimensionStore(str(tmp_path)), 0, {name: df.mapInArrow(counted, df.schema) for name, df in tables.items()})
    assert read.value == sum(df.count() for df in tables.values())


def test_tables_may_arrive_one_after_another(spark, odd_dir, tmp_path):
    store = CustomerDimensionStore(str(tmp_path))
    tables = {name: read_store_table(spark, odd_dir, name) for name in BASE_TABLES}
    for batch_id, arrived in enumerate(["store_order_items", "store_customers", "store_orders"]):
        apply_batch(store, batch_id, {name: df if name == arrived else df.limit(0) for name, df in tables.items()})
    # Lines that come late change customers whose orders and rows came before.
    apply_batch(store, 3, {name: df if name == "store_order_items" else df.limit(0) for name, df in tables.items()})
    doubled = {name: df.unionByName(df) if name == "store_order_items" else df for name, df in tables.items()}
    whole = CustomerDimensionStore(str(tmp_path / "whole"))
    apply_batch(whole, 0, doubled)
    assert contents(store.dimension(spark)) == contents(whole.dimension(spark))
