"""Fault injection touches exactly the chosen keys and nothing else."""

from __future__ import annotations

from collections import Counter


from shoplake.operators import faults



def _rows(spark):
    # Small made-up ad records: a repeated key, a NULL key and a NULL spend.
    data = [
        ("ad_1", 10.0), ("ad_2", 20.0), ("ad_2", 20.0), ("ad_3", None), ("ad_4", 40.0),
        ("ad_5", 50.0), (None, 60.0), ("ad_6", -1.0), ("ad_7", 70.0), ("ad_8", 80.0),
    ]
    return spark.createDataFrame(data, "ad_record_id string, spend_brl double")


def _keys(df):
    return {r.ad_record_id for r in df.collect()}


def test_inject_nulls_hits_exactly_n_keys(spark):
    df = _rows(spark)
    out = faults.inject_nulls(df, "ad_record_id", "spend_brl", n=3, seed=7)
    chosen = _keys(faults.pick_keys(df, "ad_record_id", 3, 7, faults.NULL_SALT))
    assert len(chosen) == 3 and None not in chosen
    before = Counter(tuple(r) for r in df.collect())
    expected = Counter()
    for (key, spend), k in before.items():
        expected[(key, None if key in chosen else spend)] += k
    assert Counter(tuple(r) for r in out.collect()) == expected


def test_inject_negatives_makes_chosen_values_negative(spark):
    df = _rows(spark)
    out = faults.inject_negatives(df, "ad_record_id", "spend_brl", n=4, seed=1)
    chosen = _keys(faults.pick_keys(df, "ad_record_id", 4, 1, faults.NEGATIVE_SALT))
    for r in out.collect():
        if r.ad_record_id in chosen and r.spend_brl is not None:
            assert r.spend_brl <= 0
    assert out.count() == df.count()


def test_inject_duplicates_copies_every_row_of_chosen_keys(spark):
    df = _rows(spark)
    out = faults.inject_duplicates(df, "ad_record_id", n=2, seed=3)
    chosen = _keys(faults.pick_keys(df, "ad_record_id", 2, 3, faults.DUPLICATE_SALT))
    before = Counter(tuple(r) for r in df.collect())
    expected = Counter({row: k * (2 if row[0] in chosen else 1) for row, k in before.items()})
    assert Counter(tuple(r) for r in out.collect()) == expected


def test_choice_is_fixed_by_seed_and_ignores_row_order(spark):
    df = _rows(spark)
    shuffled = df.repartition(5).orderBy("spend_brl")
    a = _keys(faults.pick_keys(df, "ad_record_id", 4, 42, faults.NULL_SALT))
    b = _keys(faults.pick_keys(shuffled, "ad_record_id", 4, 42, faults.NULL_SALT))
    c = _keys(faults.pick_keys(df, "ad_record_id", 4, 43, faults.NULL_SALT))
    assert a == b
    assert len(c) == 4


def test_more_keys_asked_than_exist(spark):
    df = _rows(spark)
    chosen = _keys(faults.pick_keys(df, "ad_record_id", 100, 42, faults.NULL_SALT))
    assert chosen == {r.ad_record_id for r in df.collect()} - {None}


def test_injection_jobs_on_ad_spend(spark, small_dir):
    from shoplake import jobs

    raw = jobs.read_ad_spend(spark, small_dir)
    assert jobs.inject_nulls(spark, small_dir).count() == raw.count()
    assert jobs.inject_negatives(spark, small_dir).count() == raw.count()
    dup = jobs.inject_duplicates(spark, small_dir)
    assert dup.count() > raw.count()
    assert dup.columns == raw.columns
