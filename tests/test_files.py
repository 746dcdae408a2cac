"""File readers: CSV exports as text, JSON record arrays and page envelopes."""

from __future__ import annotations

import json

import pytest

from shoplake.sources import files
from shoplake.sources.raw import MARKETPLACE_ORDER_SCHEMA


def test_csv_keeps_text_and_nulls_na_tokens(spark, tmp_path):
    # Made-up export: a BOM before the header, leading zeros, NA tokens, a
    # quoted field with a new line and a doubled quote.
    path = tmp_path / "olist_customers_dataset.csv"
    path.write_text(
        '﻿customer_id,zip,city\n'
        'c1,01234,"sao\npaulo"\n'
        'c2,NA,""\n'
        'c3, NA,"say ""hi"""\n'
        'c4,null,N/A\n',
        encoding="utf-8",
    )
    tables = files.ingest_csv_dir(spark, str(tmp_path))
    assert list(tables) == ["olist_customers"]
    df = tables["olist_customers"]
    assert df.columns == ["customer_id", "zip", "city"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("c1", "01234", "sao\npaulo"),
        ("c2", None, None),
        ("c3", " NA", 'say "hi"'),
        ("c4", None, None),
    ]


def test_empty_folder_gives_no_tables(spark, tmp_path):
    assert files.ingest_csv_dir(spark, str(tmp_path)) == {}


def test_json_records_and_missing_file(spark, tmp_path):
    path = tmp_path / "ad_spend.json"
    # Made-up ad records, pretty-printed as one array.
    path.write_text(json.dumps([
        {"ad_record_id": "ad_0000000001", "spend_brl": 12.5, "clicks": 3},
        {"ad_record_id": "ad_0000000002", "spend_brl": None, "clicks": 0},
    ], indent=2))
    df = files.read_json_records(spark, str(path))
    assert sorted(r.ad_record_id for r in df.collect()) == ["ad_0000000001", "ad_0000000002"]
    assert files.read_json_records(spark, str(tmp_path / "missing.json")) is None


def test_json_envelope_unwraps_pages(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    # Made-up API pages: one with two orders, one empty, one re-sent.
    order = {"marketplace_order_id": "mp_0000000001", "ordered_at": "2018-03-05T14:22:10-03:00", "status": "delivered",
             "units": 2, "gross_amount_brl": 100.0, "marketplace_fee_brl": 15.0, "shipping_state": "SP"}
    other = dict(order, marketplace_order_id="mp_0000000002", status=None)
    pages = [
        {"meta": {"page": 1, "total_orders": 2}, "orders": [order, other]},
        {"meta": {"page": 2, "total_orders": 0}, "orders": []},
        {"meta": {"page": 1, "total_orders": 2}, "orders": [order]},
    ]
    for i, page in enumerate(pages):
        (folder / f"page_{i}.json").write_text(json.dumps(page, indent=2))
    df = files.read_json_envelope(spark, str(folder), element_schema=MARKETPLACE_ORDER_SCHEMA)
    assert df.columns == [f.name for f in MARKETPLACE_ORDER_SCHEMA.fields]
    ids = sorted(r.marketplace_order_id for r in df.collect())
    assert ids == ["mp_0000000001", "mp_0000000001", "mp_0000000002"]
    with pytest.raises(FileNotFoundError):
        files.read_json_envelope(spark, str(tmp_path / "nowhere"))
