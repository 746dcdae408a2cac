"""Dedup, archives and text models against plain versions over small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import language_model
from shoplake.llm.common import new_folder, session
from shoplake.llm.exact_dedup import drop_copies, group_copies
from shoplake.llm.language_model import score_texts
from shoplake.llm.licenses import NOTICES, Scanner, find_licenses
from shoplake.llm.ngram_join import drop_near_duplicates
from shoplake.llm.quality import keep_good, learn_quality, score_quality
from shoplake.llm.warc import archive_pages, merge_runs, order


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)])
def test_copies_are_grouped_by_their_bytes(spark, digest):
    texts = [None, "", "Ab", "aB", "É", "é", *"abcdefghijklmnopqrstuvwxyz", "a", "x " * 20000, "X " * 20000]
    rows = [(k, t, 1) for k, t in enumerate(texts)]
    docs = session(spark).createDataFrame(rows, "doc_id long, text string, group_size int")
    want = {}
    for k, text in enumerate(texts):
        want.setdefault(lower(text), []).append(k)
    got = group_copies(docs, keep=F.max, digest=digest).collect()
    assert len(got) == len(texts)
    for r in got:
        members = want[lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (members[-1], len(members), r.doc_id == members[-1])
        assert r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest()
    assert {r.doc_id for r in drop_copies(docs).collect()} == {m[0] for m in want.values()}


@pytest.mark.parametrize("drop", [drop_copies, drop_near_duplicates])
def test_one_row_of_each_group_stays_without_ids_and_with_repeated_ones(spark, drop):
    rows = [
        (None, "a text of its own"), (None, "twice without any id"), (None, "twice without any id"),
        (3, "thrice under one id"), (3, "thrice under one id"), (3, "thrice under one id"),
        (None, "with an id and without"), (9, "with an id and without"), (8, "with an id and without"),
        (3, "another text under that id"),
    ]
    docs = session(spark).createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = {rows[0], rows[1], rows[3], rows[8], rows[9]}
    got = drop(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_archives_hold_every_page(spark):
    long, umlaut = "a" * 1000, "ü" * 500
    html = [None, "", "short", "short", long, long, long[1:], long[1:], umlaut, umlaut, long]
    urls = ["http://a.example/x?q=1", None, "http://[bad", "http://b.a.example/ü\n"]
    rows = [(k, urls[k % 4], h) for k, h in enumerate(html)] + [(None, "http://c.example", long)]
    pages = session(spark).createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_folder(spark, "archives")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    got = archive_pages(pages, f"file://{folder.removeprefix('file://')}").collect()
    assert len(got) == len(rows)
    for r in got:
        payload = (long if r.page_id is None else html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        last = {4: 10, 5: 10, 8: 9}.get(r.page_id)
        assert (r.record_type, r.refers_to) == ("revisit" if last else "response", last)


def test_merged_captures_are_in_order_over_many_tasks(spark):
    rows = [(k, f"http://{'abcdefgh'[k % 8]}.example/{k % 50}", "x") for k in range(600)]
    pages = session(spark).createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    folder = new_folder(spark, "archives")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    size = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(size, "1")  # so that the merge keeps its tasks
    try:
        got = archive_pages(pages, f"file://{folder.removeprefix('file://')}").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(size)
    assert len({r.task for r in got}) > 3
    keys = [(r.url_key.encode(), r.captured) for r in got]
    assert len(keys) == 600 and keys == sorted(keys)


def test_archives_stay_in_order_over_index_files_of_unequal_size(spark):
    rows = [(k, f"http://example.org/{k:04d}" + "x" * (k // 500 * 200), "") for k in range(2000)]
    pages = session(spark).createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_folder(spark, "archives")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several index files
    try:
        got = archive_pages(pages, f"file://{folder.removeprefix('file://')}").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.page_id for r in got] == list(range(2000))


def test_loser_tree_merges_like_sorting():
    rng = random.Random(4)
    for count in range(12):
        runs = []
        for name in range(count):
            run = [(rng.choice("abc"), "t", rng.choice([None, 1, 2]), str(name), k, 0) for k in range(rng.randint(0, 9))]
            runs.append(sorted(run, key=order))
        assert list(merge_runs(runs)) == sorted((c for run in runs for c in run), key=order)


@pytest.mark.parametrize("junk", [lambda words: [w + "$$$" for w in words], lambda words: words[:4] * 9], ids=["signs", "repeats"])
def test_quality_is_learnt_from_other_folds(spark, junk):
    rng = random.Random(6)
    rows, labels, sound = [], [], {}
    for k in range(900):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 60))]
        good = sound[k] = rng.random() < 0.7
        rows.append((k, " ".join(words if good else junk(words))))  # made-up texts
        held_out = zlib.crc32(str(k).encode()) % 3 == 1
        labels.append((k, int(good != held_out)))  # labels of the held-out fold are turned round: they must not count
    docs = session(spark).createDataFrame([*rows, (9000, None), (9001, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, quality int")
    model = learn_quality(docs, marks)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[k] >= 0.5) == good for k, good in sound.items())
    assert right >= 890
    kept = keep_good(docs.withColumn("score", F.lit("x")), model)
    assert kept.columns == ["doc_id", "text", "score"] and {r.doc_id for r in kept.collect()} == {k for k, s in scores.items() if s >= 0.5}
    assert learn_quality(docs, marks.limit(0)).score([[0.0] * 17]).tolist() == [0.5]


def test_language_model_counts_and_gains(spark, monkeypatch):
    monkeypatch.setattr("shoplake.llm.language_model.COMMON", 30)  # so that most words' counts are joined
    rng = random.Random(7)
    tongues = [["".join(rng.choices(letters, k=4)) for _ in range(60)] for letters in ("abcd", "WXYZ")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "new words here", "ABCD abcd"]
    docs = session(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    counts = Counter()
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts]
    for tokens in split[:300]:
        counts.update(tokens)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 300")).collect()}
    assert len(got) == len(texts)
    for k, tokens in enumerate(split):
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        r = got[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(base)
    assert sum(got[k].score - got[k].base_score for k in range(300, 400)) > 100
    assert len(score_texts(docs, docs.limit(0)).collect()) == len(texts)


def test_language_model_learns_which_words_follow_each_other(spark, monkeypatch):
    # made up: the second words share an ending, and each occurs 9 times in all
    follow = {"xay": {"kater": 6, "meter": 2, "never": 1, "ofter": 0}, "xby": {"kater": 3, "meter": 7, "never": 8, "ofter": 9}}
    texts = [f"{one} {two}" for one, after in follow.items() for two, n in after.items() for _ in range(n)]
    asked = [f"{one} {two}" for one, after in follow.items() for two in after]
    frequent = " ".join(f"word{k}" for k in range(24)) + " "  # more frequent than all others
    docs = session(spark).createDataFrame(list(enumerate([*asked, *texts, None, frequent * 50])), "doc_id long, text string")
    docs, learn, first = docs.repartition(3), F.col("doc_id") >= len(asked), None
    # all pairs are in the table of frequent ones, or most are joined, also with rare words
    for table, common, training in ((1000, 1000, learn), (2, 1000, learn), (2, 24, docs.where(learn))):
        monkeypatch.setattr("shoplake.llm.language_model.FREQUENT", table)
        monkeypatch.setattr("shoplake.llm.language_model.COMMON", common)
        scores = {r.doc_id: r.score for r in score_texts(docs, training).collect()}
        first = first or scores
        assert scores == pytest.approx(first, rel=1e-6)
    chance = {text: 10 ** first[k] for k, text in enumerate(asked)}
    assert max(chance.values()) < 1
    never = chance["xay ofter"]
    assert (chance["xay kater"] - never) / (chance["xay meter"] - never) == pytest.approx(6 / 2)
    assert (chance["xay kater"] - never) / (chance["xay never"] - never) == pytest.approx(6 / 1)


def test_more_groups_of_pairs_do_not_give_a_row_for_each_text_and_group(spark, monkeypatch):
    rng, made = random.Random(5), []
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(80)) for _ in range(200)]  # made up for the test; no two pairs share half a hash
    docs = session(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    monkeypatch.setattr(language_model, "FREQUENT", 2)
    grouped = language_model._score_pairs

    def counted(group):
        out = grouped(group)
        rows.add(out.num_rows)
        return out

    monkeypatch.setattr(language_model, "_score_pairs", counted)
    for size in (10**6, 300):
        rows = spark.sparkContext.accumulator(0)
        monkeypatch.setattr(language_model, "GROUP", size)
        made.append(({r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}, rows.value))
    assert made[1][0] == pytest.approx(made[0][0])
    assert 100 <= made[1][1] <= 500  # about 100 groups and at most 2 blocks, each with lists of both folds


def test_notices_are_found_with_their_differences(spark):
    texts = [
        None, "", "My license plate was stolen.", f"Prose.\n{NOTICES['MIT']}\n{NOTICES['CC-BY-NC-4.0']}",
        "word " * 9000 + NOTICES["Apache-2.0"], "licensed under the GNU General Public Licence, version 2",
    ]  # made up for the test
    docs = session(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_licenses(docs).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in got] == [(3, "MIT"), (3, "CC-BY-NC-4.0"), (4, "Apache-2.0"), (5, "GPL-2.0")]
    assert [r.missing_words for r in got] == [[], [], [], ["License"]]
    assert got[2].start == 45000


def test_a_notice_is_found_after_another_mention_of_a_license(spark):
    text = "Software license notice. Licensed under the Apache License, Version 2.0."  # made up for the test
    docs = session(spark).createDataFrame([(1, text)], "doc_id long, text string")
    assert [(r.license, r.start) for r in find_licenses(docs).collect()] == [("Apache-2.0", 25)]


def test_every_usual_wording_is_found_as_itself():
    scanner = Scanner(NOTICES)
    for name, text in NOTICES.items():
        for form in (text, text.upper(), text.replace(" ", "\n * ")):
            assert [hit["notice"] for hit in scanner.scan(f"Some prose before. {form}\nAnd after.")] == [name]


def test_notices_are_found_in_other_wordings():
    scanner = Scanner(NOTICES)
    texts = {
        "GPL-3.0": "You may copy it under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License, or any later version.",
        "CC-BY-4.0": "This file is available under CC BY 4.0",
        "MIT": "PERMISSION IS HEREBY\nGRANTED, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the software without restriction.",
    }  # made up for the test
    for name, text in texts.items():
        assert [hit["license"].startswith(name) for hit in scanner.scan(text)] == [True]


def test_names_and_versions_must_agree():
    scanner = Scanner(NOTICES)
    texts = {
        "Released under the Sleepycat License.": [],
        "The film was released under the new license.": [],
        "Licensed under the Eclipse Public License, version 2.0": ["EPL-2.0"],
        "Licensed under the GNU General Public License, version 1.": [],
        "Licensed under the GNU General Public License, version 2.0.": ["GPL-2.0"],
        "Licensed under the GNU Lesser General Public License, version 2.": [],
        "Licensed under CC BY 2.0.": [],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "SPDX-License-Identifier: MIT; MIT License": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    }  # made up for the test
    for text, licenses in texts.items():
        assert [hit["license"] for hit in scanner.scan(text)] == licenses, text


def test_compression_decides_between_wordings():
    scanner = Scanner({"a": "one two three four five", "b": "one two three four five six seven eight", "c": "nine ten"})
    found = list(scanner.scan("zero one two three four five six seven eight nine ten"))
    assert [(hit["notice"], hit["agreement"]) for hit in found] == [("b", 1.0), ("c", 1.0)]
    assert 0 < found[0]["bytes_saved"] < found[0]["bytes_alone"]


def test_many_notices_in_a_very_long_passage():
    names = [*NOTICES] * 12
    found = Scanner(NOTICES).scan(" license ".join(NOTICES[name] for name in names))
    assert [hit["notice"] for hit in found] == names
