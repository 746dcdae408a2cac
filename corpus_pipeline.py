"""From raw documents to packed training sequences, one written table after another.

The documents that a stage takes come straight from Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.bin_completion import pack_documents
from shoplake.llm.common import session, staged
from shoplake.llm.exact_dedup import drop_copies
from shoplake.llm.ngram_join import drop_near_duplicates
from shoplake.llm.quality import keep_good, learn_quality
from shoplake.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the labels at hand, does not reject."""
    labels = session(spark).read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, learn_quality(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    session(spark)
    return drop_copies(docs, stored=True)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group connected by sharing 80 % of their runs of five words."""
    session(spark)
    return drop_near_duplicates(docs, stored=True)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    session(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact_copies", distinct_documents),
    ("near_copies", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
