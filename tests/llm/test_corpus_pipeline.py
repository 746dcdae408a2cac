"""The corpus pipeline over a small folder of made-up documents."""

import random

import pytest

import corpus_pipeline
from shoplake.llm.common import session
from shoplake.llm.exact_dedup import drop_copies
from shoplake.llm.ngram_join import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, _row string, parent string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(6)]
    rows = [(k, text, f"row {k}", None) for k, text in enumerate(texts)]
    rows += [rows[1]] * 3  # repeated rows
    rows += [(20, texts[2].upper(), "copy", None), (21, texts[3] + " more", "near copy", None)]
    rows += [(None, texts[4] + " again", "no id", None), (None, "only here", "no id", None), (30, None, "", None), (31, "", "", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    session(spark).createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, 0) for k in range(6)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_kind_of_document_comes_through_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed if r.doc_id is not None) == [0, 1, 2, 3, 4, 5, 30]
    assert sum(r.doc_id is None for r in packed) == 1


@pytest.mark.parametrize("drop", [drop_copies, drop_near_duplicates])
def test_stored_rows_are_told_apart_without_writing_them(spark, folder, drop):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = sorted(map(str, drop(docs, stored=True).collect()))
    assert stored == sorted(map(str, drop(docs).collect()))
    assert any("row 5" in row for row in stored)  # the column _row is kept


def test_an_id_with_two_texts_keeps_the_links_of_both(spark):
    one, two = "a b c d e f g h i j k l", "m n o p q r s t u v w x"
    rows = [(5, one), (5, two), (6, one + " y"), (7, two + " y")]
    got = near_duplicates(session(spark).createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {5}
