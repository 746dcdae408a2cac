"""Text quality by gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import remainder, session
from shoplake.llm.text import Words, grams, pieces

#: Labelled documents that the trees learn from at most.
SAMPLE = 20_000

_KINDS = np.full(256, 7)  # 7: signs
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 3
_KINDS[[32, 9, 11, 12, 13]], _KINDS[10] = 4, 5
_KINDS[[ord(c) for c in ".,;:?'\"-"]] = 6


def statistics(words: Words) -> np.ndarray:
    """One row of numbers for each text: lengths, shares of kinds of bytes, and repetition."""
    n = len(words)
    doc = np.repeat(np.arange(n), np.diff(words.offsets))
    kinds = np.bincount(doc * 8 + _KINDS[words.raw], minlength=8 * n).reshape(n, 8).astype(float)
    size, count = np.diff(words.offsets).astype(float), np.diff(words.first).astype(float)
    owner = np.repeat(np.arange(n), np.diff(words.first))
    lengths = words.ends - words.starts
    squares = np.bincount(owner, weights=lengths.astype(float) ** 2, minlength=n)
    repeats = np.zeros((n, 4))
    for i in range(n):
        own = words.of(i)
        if len(own):
            _, times = np.unique(own, return_counts=True)
            pairs = grams(own, 2)
            repeats[i] = len(times), times.max(), len(np.unique(pairs)) / len(pairs), (own[1:] == own[:-1]).sum()
    per = np.maximum(count, 1)
    mean = np.bincount(owner, weights=lengths, minlength=n) / per
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(count),
            mean,
            np.sqrt(np.maximum(squares / per - mean**2, 0)),
            kinds / np.maximum(size, 1)[:, None],
            repeats[:, 0] / per,
            repeats[:, 1] / per,
            repeats[:, 2],
            repeats[:, 3] / per,
        ]
    )


@dataclass
class Trees:
    """Complete binary trees as arrays: a feature and a cut for each inner node, a value for each leaf."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1, all rows going down a tree together."""
        total = np.full(len(rows), self.base)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32
) -> Trees:
    """Fit trees to the logistic loss, with splits found on histograms of gradients.

    Without labels of both kinds there is nothing to learn, and every score is the
    share of label 1, or a half without any labels.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner = 2**depth - 1
    model = Trees(float(np.log(share / (1 - share))), *(np.zeros((0, k)) for k in (inner, inner, inner + 1)))
    model.feature = model.feature.astype(np.int64)
    if len(np.unique(labels)) < 2:
        return model
    n, width = rows.shape
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(width)])
    total = np.full(n, model.base)
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape = (many, width, bins)
            g, h = (
                np.bincount(at.ravel(), weights=np.repeat(w, width), minlength=many * width * bins).reshape(shape).cumsum(2)
                for w in (slope, bend)
            )
            right_g, right_h = g[..., -1:] - g, h[..., -1:] - h
            gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
            gain[(h < 1) | (right_h < 1)] = 0
            gain = gain[..., :-1].reshape(many, -1)
            best = gain.argmax(1)
            useful = gain[np.arange(many), best] > 1e-9
            f, b = best // (bins - 1), best % (bins - 1)
            feature[first : first + many] = np.where(useful, f, 0)
            cut[first : first + many] = np.where(useful, cuts[b, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > cut[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += value[leaf]
        grown.append((feature, cut, value))
    model.feature, model.cut, model.value = (np.stack(x) for x in zip(*grown, strict=True))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Learn ``labels.quality`` from the texts of at most ``sample`` labelled documents.

    Rows whose fold of three is 1 are held out. The sample is spread evenly over the
    rest by a hash of the id. NULL ids and labels other than 0 and 1 are left out.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & (remainder(F.col("doc_id"), 3) != 1)).select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)  # a bounded table
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    width = statistics(next(pieces(pa.array([""])))[1]).shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in pieces(batch.column("text")):
                quality = batch.column("quality").slice(row, len(words))
                yield pa.RecordBatch.from_arrays(
                    [quality, pa.array(list(statistics(words)), pa.list_(pa.float64()))], ["quality", "statistics"]
                )

    measured = texts.selectExpr("cast(quality as int) quality", "text").mapInArrow(
        measure, "quality int, statistics array<double>"
    )
    found = measured.toPandas()
    rows = np.stack(found["statistics"]) if len(found) else np.zeros((0, width))
    return fit_trees(rows, found["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """The score of every document: ``doc_id``, ``score`` from 0 to 1.

    A NULL text counts as empty and is scored too; every row gives one row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in pieces(batch.column("text")):
                ids = batch.column("doc_id").slice(row, len(words))
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.score(statistics(words)))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Trees, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""

    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = np.concatenate([model.score(statistics(words)) for _, words in pieces(batch.column(at))])
                yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out fold marked."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
