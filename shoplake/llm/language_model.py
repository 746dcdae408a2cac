"""Log probabilities of documents under a class-based maximum-entropy language model.

The probability of a word is that of its class given the two classes before it, times
its share of the class. Frequent words have a class each; all others are classed by
how they end. The class model is a softmax over hashed features: the class before
(bigram), both classes before (trigram) and the class before those alone (skip). Its
features are counted on the cluster once, and every gradient update runs over those
counts there. Shares within a class come from word counts over all training texts.

What followed each word in the training texts corrects that forecast. The more often a
word occurred, the more its own followers count and the less the classes do. Every pair
of neighbouring words is counted, so the model grows with the texts it learns from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import keyed, remainder, session, staged
from shoplake.llm.text import Words, mix, pieces

HEADS, ENDINGS = 24, 40
CLASSES = HEADS + ENDINGS
#: Context of a text's first words.
START = CLASSES
CONTEXTS = (CLASSES + 1) ** 2
#: Words whose counts are sent to every task; the others' counts are joined.
COMMON = 100_000
#: Words whose pairs are counted in one table that every task gets; all other pairs are joined.
FREQUENT = 1000
#: So many occurrences of a word weigh as much as the forecast by classes.
TRUST = 20.0
#: Pairs that are joined in one group, about.
GROUP = 2_000_000
#: Pairs of neighbouring texts that are dealt to the groups at once, about.
BLOCK = 1_000_000
#: The token that ends every text, and what stands before its first word.
END, BEGIN = mix(np.array([1, 2], dtype=np.uint64)).view(np.int64).tolist()
_FEATURES = 1 << 12
#: Features that each context has.
_KINDS = 4


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, an end after each text, and the texts' bounds."""
    n = len(words)
    first = words.first + np.arange(n + 1)
    ends = first[1:] - 1
    is_word = np.ones(first[-1], dtype=bool)
    is_word[ends] = False
    token, ending = np.full(first[-1], END), np.zeros(first[-1], dtype=np.int64)
    token[is_word] = words.hashes.view(np.int64)
    if len(words.ends):
        low = words.raw | np.where((words.raw >= 65) & (words.raw <= 90), np.uint8(32), np.uint8(0))
        last = low[words.ends - 1].astype(np.uint64)
        before = np.where(words.ends - words.starts > 1, low[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
        ending[is_word] = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)
    return token, ending, first


class Vocabulary:
    """Counts of the most frequent words, of which the first have a class each."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(tokens)
        self.tokens, self.counts, self.rank = tokens[order], counts[order], order
        self.frequent = FREQUENT

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token stands here, and whether it does."""
        if not len(self.tokens):
            return np.zeros(len(tokens), dtype=np.int64), np.zeros(len(tokens), dtype=bool)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return at, self.tokens[at] == tokens

    def classes(self, endings: np.ndarray, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        """The class of each token, from its ending and what :meth:`find` gave."""
        out = HEADS + endings
        if known.any():
            head = known & (self.rank[at] < HEADS)
            out[head] = self.rank[at[head]]
        return out

    def pairs(self, tokens: np.ndarray, first: np.ndarray, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each token and the one before, and their cell in the table of frequent pairs or -1."""
        own = np.full(len(tokens), self.frequent + 1)
        own[known] = self.rank[at[known]]
        own[own >= self.frequent] = self.frequent + 1
        before, previous = np.roll(own, 1), np.roll(tokens, 1)
        before[first[:-1]], previous[first[:-1]] = self.frequent, BEGIN
        cells = np.where((before <= self.frequent) & (own < self.frequent), before * self.frequent + own, -1)
        return mix(tokens.view(np.uint64) * np.uint64(3) + previous.view(np.uint64)), cells


def _contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number."""
    one, two = np.full((2, len(classes)), START)
    one[1:], two[2:] = classes[:-1], classes[:-2]
    one[first[:-1]] = START
    two[first[:-1]] = START
    second = first[:-1] + 1
    two[second[second < first[1:]]] = START
    return two * (CLASSES + 1) + one


def _feature_rows(contexts: np.ndarray) -> np.ndarray:
    """The hashed features of each context: always, bigram, skip, trigram."""
    two, one = np.divmod(contexts.astype(np.uint64), np.uint64(CLASSES + 1))
    named = np.stack([np.zeros_like(one), one + np.uint64(1000), two + np.uint64(2000), contexts.astype(np.uint64) + np.uint64(3000)], 1)
    return (mix(named) % np.uint64(_FEATURES)).astype(np.int64)


def _softmax(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    z = weights[_feature_rows(contexts)].sum(1)
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in pieces(batch.column("text")):
                token, ending, _ = _tokens(words)
                token, at, times = np.unique(token, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token), pa.array(ending[at].astype(np.int32)), pa.array(times)], ["token", "ending", "n"]
                )

    rows = texts.select("text").mapInArrow(count, "token long, ending int, n long")
    return rows.groupBy("token").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _cell_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often each class follows each context, and after those cells the frequent pairs of words."""
    size = CONTEXTS * CLASSES
    cells = size + (vocabulary.frequent + 1) * vocabulary.frequent

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            for _, words in pieces(batch.column("text")):
                token, ending, first = _tokens(words)
                at, known = vocabulary.find(token)
                classes = vocabulary.classes(ending, at, known)
                total[:size] += np.bincount(_contexts(classes, first) * CLASSES + classes, minlength=size)
                pairs = vocabulary.pairs(token, first, at, known)[1]
                total[size:] += np.bincount(pairs[pairs >= 0], minlength=cells - size)
        used = np.flatnonzero(total)
        for k in range(0, len(used), 50_000):
            some = used[k : k + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

    return texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def _class_counts(cells: DataFrame) -> DataFrame:
    """How often each class follows each context, one row per context."""
    pair = F.struct((F.col("cell") % CLASSES).alias("class"), "n")
    classes = cells.where(F.col("cell") < CONTEXTS * CLASSES)
    return classes.groupBy(F.floor(F.col("cell") / CLASSES).alias("context")).agg(F.collect_list(pair).alias("next"))


def _frequent_pairs(cells: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each frequent pair occurs: a table of bounded size."""
    out = np.zeros((vocabulary.frequent + 1) * vocabulary.frequent)
    found = cells.where(F.col("cell") >= CONTEXTS * CLASSES).toPandas()
    out[found["cell"] - CONTEXTS * CLASSES] = found["n"]
    return out


def _feature_sums(total: np.ndarray) -> pa.RecordBatch:
    """The features with any sums, one row each."""
    used = np.flatnonzero(total.any(1))
    sums = pa.array(list(total[used]), pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(used), sums], ["feature", "sums"])


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((_FEATURES, 2 * CLASSES))
    for batch in batches:
        np.add.at(total, batch.column("feature").to_numpy(), batch.column("sums").flatten().to_numpy().reshape(-1, 2 * CLASSES))
    yield _feature_sums(total)


def fit_classes(counts: DataFrame, updates: int = 12, prior: float = 2.0) -> np.ndarray:
    """Feature weights of the class model after ``updates`` gradient updates.

    The gradient of a weight is how often its feature and class occur together, less how
    often the model expects them to. Each task adds both up over its contexts, and the tasks'
    sums are added up by feature, so one row a feature comes back however many tasks there are.
    A step is scaled by the expected count, as in iterative scaling, and ``prior`` more
    occurrences of each kind hold rare features back.
    """
    weights, schema = np.zeros((_FEATURES, CLASSES)), "feature long, sums array<double>"

    def gradient(now: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((_FEATURES, 2 * CLASSES))
            for batch in batches:
                contexts = batch.column("context").to_numpy()
                seen = np.zeros((len(contexts), CLASSES))
                for row, cells in enumerate(batch.column("next").to_pylist()):
                    for cell in cells:
                        seen[row, cell["class"]] = cell["n"]
                expected = seen.sum(1, keepdims=True) * _softmax(now, contexts)
                for rows in _feature_rows(contexts).T:
                    np.add.at(total, rows, np.hstack([seen - expected, expected]))
            yield _feature_sums(total)

        return add

    for _ in range(updates):
        parts = counts.mapInArrow(gradient(weights), schema)
        sums = parts.repartition("feature").mapInArrow(_add_sums, schema).toPandas()
        total = np.zeros((_FEATURES, 2 * CLASSES))
        for feature, both in zip(sums["feature"], sums["sums"], strict=True):
            total[feature] = both
        slope, expected = total[:, :CLASSES], total[:, CLASSES:]
        weights = weights + np.log1p(slope / (expected + prior)) / _KINDS
    return weights


def _partial_scores(docs: DataFrame, vocabulary: Vocabulary, chances: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """Per document what is known without rare words' counts and other pairs, and those words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in pieces(batch.column("text")):
                token, ending, first = _tokens(words)
                at, known = vocabulary.find(token)
                classes = vocabulary.classes(ending, at, known)
                counts, weights, followers = np.zeros((3, len(token)))
                seen = vocabulary.counts[at[known]]
                counts[known], weights[known] = np.log10(seen + 0.5), np.log10(seen + TRUST)
                _, cells = vocabulary.pairs(token, first, at, known)
                here = np.flatnonzero(cells >= 0)
                chance = chances[_contexts(classes, first)[here], classes[here]] * (vocabulary.counts[at[here]] + 0.5)
                followers[here] = np.log10(pairs[cells[here]] + TRUST * chance)
                rare = np.where(known, 0, 1)
                rare_first = np.append(0, np.cumsum(rare))[first]
                sums = [pa.array(np.add.reduceat(values, first[:-1])) for values in (1 - rare, counts, followers - weights)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(row, len(words)) for name in ("row", "doc_id")),
                        pa.array(np.diff(first)),
                        *sums,
                        pa.ListArray.from_arrays(pa.array(rare_first, pa.int32()), pa.array(token[~known])),
                    ],
                    ["row", "doc_id", "n_tokens", "n_common", "common", "model", "rare"],
                )

    schema = "row long, doc_id long, n_tokens long, n_common long, common double, model double, rare array<long>"
    return docs.mapInArrow(score, schema)


def _other_pairs(texts: DataFrame, vocabulary: Vocabulary, groups: int, chances: np.ndarray) -> DataFrame:
    """The pairs of words outside the table of frequent pairs, dealt to ``groups`` that have all of a pair.

    A group also has all pairs that end in the same rare word, whose count it needs. Pairs of
    texts marked ``learn`` are to be counted. Those of texts with a ``row`` are to be scored, and
    come with their row and the forecast by classes. A block of many texts gives each group one
    list of pairs, so lists stay long however many groups there are.
    """
    lists = {"pair": pa.int32(), "word": pa.int32(), "chance": pa.float32(), "row": pa.int64()}

    def dealt(block: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        values = {name: np.concatenate([piece[name] for piece in block]) for name in block[0]}
        place = values.pop("place")
        order = np.argsort(place, kind="stable")
        used, starts = np.unique(place[order], return_index=True)
        bounds, none = pa.array(np.append(starts, len(order)), pa.int32()), len(used)
        columns = [
            pa.ListArray.from_arrays(bounds, pa.array(values[name][order], kind)) if name in values else pa.nulls(none, pa.list_(kind))
            for name, kind in lists.items()
        ]
        name = pa.array(np.full(none, values["row"][0])) if "row" in values else pa.nulls(none, pa.int64())
        used = used.astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(used // 2), pa.array(used % 2 == 1), name, *columns], ["group", "learn", "block", *lists])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for row, words in pieces(batch.column("text")):
                token, ending, first = _tokens(words)
                at, known = vocabulary.find(token)
                pair, cells = vocabulary.pairs(token, first, at, known)
                rest = np.flatnonzero(cells < 0)
                if not len(rest):
                    continue
                learn = np.repeat(batch.column("learn").slice(row, len(words)).to_numpy(zero_copy_only=False), np.diff(first))
                place = (np.where(known, pair, token.view(np.uint64)) % np.uint64(groups)).astype(np.int64) * 2 + learn
                small = place[rest].astype(np.uint16 if groups < 1 << 15 else np.int64)  # short numbers sort faster
                values = {"place": small, "pair": _short(pair[rest]), "word": np.where(known[rest], 0, _short(token[rest]) | 1)}
                if "row" in batch.schema.names:
                    classes = vocabulary.classes(ending, at, known)
                    chance = chances[_contexts(classes, first), classes]
                    chance[known] *= vocabulary.counts[at[known]] + 0.5
                    rows = np.repeat(batch.column("row").slice(row, len(words)).to_numpy(), np.diff(first))
                    values |= {"chance": chance[rest].astype(np.float32), "row": rows[rest]}
                block.append(values)
                size += len(rest)
                if size >= BLOCK:
                    yield dealt(block)
                    block, size = [], 0
        if block:
            yield dealt(block)

    schema = "group long, learn boolean, block long, pair array<int>, word array<int>, chance array<float>, row array<long>"
    return texts.mapInArrow(deal, schema)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of each hash; a group holds too few pairs for halves to meet often."""
    return (hashes.view(np.int64) >> 32).astype(np.int32)


def _times(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often each of the ``wanted`` numbers is among the ``values``."""
    values, order, out = np.sort(values), np.argsort(wanted), np.zeros(len(wanted), dtype=np.int64)
    ordered = wanted[order]
    out[order] = np.searchsorted(values, ordered, "right") - np.searchsorted(values, ordered, "left")
    return out


def _score_pairs(group: pa.Table) -> pa.Table:
    """What the pairs of one group add to the scores of their rows, one list for each block of texts."""
    counted = group.filter(group["learn"])
    asked = group.filter(pc.is_valid(group["row"])).combine_chunks()
    pair, word, chance, row = (pc.list_flatten(asked[name]).to_numpy() for name in ("pair", "word", "chance", "row"))
    chance, rare = chance.astype(float), np.flatnonzero(word)
    chance[rare] *= _times(pc.list_flatten(counted["word"]).to_numpy(), word[rare]) + 0.5
    score = np.log10(_times(pc.list_flatten(counted["pair"]).to_numpy(), pair) + TRUST * chance)
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    sums = np.add.reduceat(score, starts) if len(row) else score
    bounds = np.append(0, np.cumsum(pc.list_value_length(asked["row"]).to_numpy()))
    bounds = pa.array(np.searchsorted(starts, bounds), pa.int32())  # no row is in two lists
    lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (row[starts], sums)]
    return pa.table([asked["block"], *lists], ["block", "row", "model"])


def _add_scores(block: pa.Table) -> pa.Table:
    """One row for each text of a block, with what all groups add to its score."""
    row, at = np.unique(pc.list_flatten(block["row"]).to_numpy(), return_inverse=True)
    return pa.table({"row": row, "model": np.bincount(at, pc.list_flatten(block["model"]).to_numpy(), len(row))})


def _pair_scores(pairs: DataFrame) -> DataFrame:
    """What the pairs that :func:`_other_pairs` dealt add to the score of each row."""
    found = pairs.groupBy("group").applyInArrow(_score_pairs, "block long, row array<long>, model array<double>")
    return found.groupBy("block").applyInArrow(_add_scores, "row long, model double")


def score_texts(docs: DataFrame, training: DataFrame | Column, stored: bool = False) -> DataFrame:
    """Score every document of ``docs`` by what the texts of ``training`` hold.

    ``training`` is a table of texts, or a condition that picks rows of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone)
    and ``score`` (by the model). Tokens are the words of a text, A-Z in lower case, and
    one end. A NULL or empty text is an end alone; every row gives one row. Without any
    training text all words are unknown. ``stored`` says that ``docs`` comes straight from
    Parquet files, so that its rows needn't be written again to tell them apart.
    """
    inside = isinstance(training, Column)
    rows, key = keyed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (training if inside else F.lit(False)).alias("learn")), stored)
    rows = rows.select(F.col(key).alias("row"), "doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    training = docs.where(training) if inside else training
    counts = staged(_word_counts(training), "words")
    tops = counts.orderBy(F.desc("n"), "token").limit(COMMON).toPandas()  # a bounded table
    vocabulary = Vocabulary(tops["token"].to_numpy(dtype=np.int64), tops["n"].to_numpy(dtype=float))
    heads = dict(zip(tops["token"][:HEADS].tolist(), range(HEADS), strict=False))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    mass = np.full(CLASSES, 0.5)  # of each class, with room for its unknown words
    for ending, n in (
        counts.where(~F.col("token").isin(list(heads)) if heads else F.lit(True)).groupBy("ending").agg(F.sum(F.col("n") + 0.5)).collect()
    ):
        mass[HEADS + ending] += n
    for rank, n in enumerate(tops["n"][:HEADS]):
        mass[rank] = n + 0.5
    cells = staged(_cell_counts(training, vocabulary), "cells")
    weights = fit_classes(staged(_class_counts(cells), "contexts"))
    chances = _softmax(weights, np.arange(CONTEXTS)) / mass

    found = staged(_partial_scores(rows, vocabulary, chances, _frequent_pairs(cells, vocabulary)), "scores")
    asked = found.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    groups = 1 + (total + asked) // GROUP
    pairs = _other_pairs(rows, vocabulary, groups, chances)
    if not inside:
        pairs = pairs.union(_other_pairs(training.select("text", F.lit(True).alias("learn")), vocabulary, groups, chances))

    # a word is the context of the token after it, and the end stands for the start
    rare = found.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
    seen = F.coalesce("n", F.lit(0))
    rare = rare.select("row", (-F.log10(seen + TRUST)).alias("model"), F.log10(seen + 0.5).alias("common"), "n")
    joined = rare.unionByName(_pair_scores(pairs), allowMissingColumns=True).groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum("common").alias("rare_sum"), F.sum("model").alias("pair_sum")
    )
    words = F.col("common") + F.coalesce("rare_sum", F.lit(0.0))
    return found.drop("rare").join(joined, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("model") + F.coalesce("pair_sum", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learnt from four of five folds."""
    docs = session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    held_out = remainder(F.col("doc_id"), 5) == 1
    scored = score_texts(docs, ~held_out, stored=True)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
