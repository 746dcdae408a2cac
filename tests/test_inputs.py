"""Odd input that must neither vanish nor be misread. All of it is made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.functions.columns import safe_date, safe_decimal, safe_int, safe_rounded_int, safe_timestamp
from shoplake.operators.faults import negate_for_keys
from shoplake.sources.files import read_csv_raw, read_json_envelope, read_json_records
from shoplake.streaming.feed import late_arrival_counts


def test_json_lines_and_documents_keep_every_record(spark, tmp_path):
    records = [{"a": k, "b": str(k)} for k in range(3)]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "array.json").write_text(json.dumps(records, indent=1))
    for name in ("lines", "array"):
        got = read_json_records(spark, str(tmp_path / f"{name}.json")).orderBy("a").collect()
        assert [r.asDict() for r in got] == records
    pages = [{"meta": {}, "orders": records[:2]}, {"meta": {}, "orders": records[2:]}]
    (tmp_path / "pages.json").write_text("\n".join(map(json.dumps, pages)))
    (tmp_path / "page.json").write_text(json.dumps(pages[0], indent=1))
    assert read_json_envelope(spark, str(tmp_path / "pages.json")).count() == 3
    assert read_json_envelope(spark, str(tmp_path / "page.json")).count() == 2


def test_csv_rows_with_surplus_fields_fail(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a,b\n1,2\n3\n")
    assert [tuple(r) for r in read_csv_raw(spark, str(tmp_path / "short.csv")).collect()] == [("1", "2"), ("3", None)]
    (tmp_path / "long.csv").write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="more than the 2 fields"):
        read_csv_raw(spark, str(tmp_path / "long.csv")).collect()


@pytest.mark.parametrize(
    ("parse", "text"),
    [
        (safe_int, "12"),
        (safe_decimal, "1.5"),
        (safe_rounded_int, "16.5"),
        (safe_date, "2018-01-02"),
        (safe_timestamp, "2018-01-02 03:04:05"),
    ],
)
def test_a_trailing_line_feed_is_no_value(spark, parse, text):
    row = spark.createDataFrame([(text, text + "\n")], "good string, bad string").selectExpr(parse("good"), parse("bad")).first()
    assert row[0] is not None and row[1] is None


def test_numbers_are_rounded_once(spark):
    want = {"2.4999999999": 2, "2.4": 2, "16.5": 17, "-16.5": -17, "-0.4": 0, ".5": 1, "225.": 225, "12cm": None, "9" * 30: None}
    frame = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.n for r in frame.select("t", F.expr(safe_rounded_int("t")).alias("n")).collect()} == want


def test_zero_stays_zero_when_negated(spark):
    frame = spark.createDataFrame([("a", 0.0), ("a", 2.0), ("a", -3.0), ("a", None), ("b", 4.0)], "k string, v double")
    chosen = spark.createDataFrame([("a",)], "k string")
    got = [r.v for r in negate_for_keys(frame, "k", "v", chosen).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(map(str, got)) == ["-2.0", "-3.0", "0.0", "4.0", "None"]


def test_days_with_only_empty_pages_are_counted(spark):
    day = datetime(2018, 1, 5, 12)
    rows = [(day, []), (datetime(2018, 1, 6), [("2018-01-01 00:00:00",), (None,)])]
    pages = spark.createDataFrame(rows, "fetched_at timestamp, orders array<struct<ordered_at string>>")
    got = {str(r.arrival_date): (r.arrived, r.late, r.unparsed) for r in late_arrival_counts(pages).collect()}
    assert got == {"2018-01-05": (0, 0, 0), "2018-01-06": (2, 1, 1)}


def test_missing_ad_spend_is_skipped(spark, tmp_path):
    assert jobs.ingest_ad_spend(spark, str(tmp_path)).count() == 0
