"""Joins on similarity against plain all-pairs versions over small made-up rows."""

import random
import re

import numpy as np
import pytest

from shoplake.llm import ngram_join
from shoplake.llm.common import session
from shoplake.llm.components import components
from shoplake.llm.ngram_join import drop_near_duplicates, near_duplicates
from shoplake.llm.vector_join import near_vectors


def groups_of(nodes, linked):
    """The least node that links reach, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return label


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def made_up_texts(count, seed):
    """Random words, edited copies of some texts in chains, and a passage that many share."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choices("abcdefgh", k=4))

    passage = [word() for _ in range(40)]
    texts = []
    while len(texts) < count:
        words = [word() for _ in range(rng.choice([3, 20, 80, 200]))]
        if rng.random() < 0.4:
            words += passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return [None, "", " \n", "One", "one", "a b c", "A  B\tC", "é É", "É É", *texts][:count]


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 600), (5, 80, 600), (4, 85, 7)])
def test_documents_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block)
    monkeypatch.setattr(ngram_join, "ANCHORS", 3)
    texts = dict(enumerate(made_up_texts(300, 5)))
    sets = {k: shingles(t, width) for k, t in texts.items()}
    linked = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = groups_of(sets, linked)
    docs = session(spark).createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, digest string")
    got = {r.doc_id: r for r in near_duplicates(docs.repartition(5), width, percent).collect()}
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    if block == 600:
        assert {r.doc_id for r in drop_near_duplicates(docs, width, percent).collect()} == set(want.values())


def test_documents_without_rows_or_ids(spark):
    docs = session(spark).createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (8, None), (None, None)], docs.schema)
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in got] == [(7, 7), (7, 7), (8, 8), (None, None), (None, 7)]


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False)) + [(500, 501), (501, 500), (900, 900)]
    got = {r.node: r.component for r in components(session(spark).createDataFrame(links, "a long, b long")).collect()}
    assert {got.get(k, k) for k in range(200)} == {0}
    assert got[501] == 500 and 900 not in got


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = []
    for k in range(700):
        vector = centres[k % 12] + rng.normal(size=8) * rng.choice([0.1, 0.35])
        rows.append((k, [float(x) for x in np.float32(vector)], k % 3 if k % 50 else None))
    rows += [(1000 + k, rows[1][1], rows[1][2]) for k in range(5)]  # exact copies
    rows += [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, [None] * 8, 1), (2004, [], 1)]
    rows += [(2005, [1.0, 2.0], 1), (2006, [2.0, 4.0], 1), (2007, [float("inf"), 1.0], 1)]
    usable = {
        k: (label, np.array(v, dtype=float))
        for k, v, label in rows
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    }
    linked = []
    for a, (la, x) in usable.items():
        for b, (lb, y) in usable.items():
            if a < b and la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                linked.append((a, b))
    want = groups_of([r[0] for r in rows], linked)
    frame = session(spark).createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = near_vectors(frame).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == want[r.vec_id] and r.kept == (r.vec_id == want[r.vec_id])
        assert r.n_links == sum(r.vec_id in pair for pair in linked)
    assert near_vectors(frame.limit(0)).collect() == []
