"""Repairing conversations and building their prefix trie, against plain versions."""

import hashlib
import random
import re
from itertools import product

import pytest

from shoplake.llm.common import session
from shoplake.llm.conversation_repair import Audits, Costs, cheapest_audit, repair_conversations
from shoplake.llm.conversation_trie import conversation_trie, end_digests

TURNS = "conv_id long, turn long, role string, text string, cost string"


def every_repair(turns, costs, inserts):
    """Cost and audit of every repair with at most ``inserts`` turns inserted at one place."""
    gaps = [i for n in range(inserts + 1) for i in product("ua", repeat=n)]
    for edits in product(*(("D",) if goes else ("D", "K", "Ru", "Ra") for _, goes, _ in turns)):
        for added in product(gaps, repeat=len(turns) + 1):
            audit, roles, cost = "I" * len(added[0]), "".join(added[0]), costs.insert * sum(map(len, added))
            for (initial, _, truncated), edit, more in zip(turns, edits, added[1:], strict=True):
                audit += edit[0] + "I" * len(more)
                cost += {"D": costs.delete, "K": 0, "R": costs.rerole}[edit[0]] + costs.truncated * (truncated and edit != "D")
                roles += {"D": "", "K": initial or "-"}.get(edit, edit[1:]) + "".join(more)
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit


@pytest.mark.parametrize("costs", [Costs(), Costs(1, 2, 1, 1), Costs(3, 4, 1, 0), Costs(1, 1, 1, 1), Costs(2, 9, 3, 2)])
def test_audit_is_the_cheapest_and_first(costs):
    rng = random.Random(11)
    for _ in range(15):
        turns = [(rng.choice("suaax"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(4))]
        turns = [(initial, goes, truncated and not goes) for initial, goes, truncated in turns]
        assert cheapest_audit(turns, costs) == min(every_repair(turns, costs, 2)), turns


def test_audits_compare_like_text_even_when_hashes_collide():
    rng = random.Random(12)
    for modulus in (Audits.MODULUS, 3):
        audits = Audits()
        audits.MODULUS = modulus
        made = {}
        for _ in range(300):
            edit, text = audits.empty, ""
            for letter in rng.choices("DK", k=rng.randrange(12)):
                edit, text = audits.extend(edit, letter), text + letter
            assert made.setdefault(text, edit) is edit and audits.spell(edit) == text
        some = rng.sample(sorted(made), 60)
        assert all(audits.before(made[a], made[b]) == (a < b) for a in some for b in some)


def test_repaired_conversations(spark):
    # conversations made up for the test
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 0, "user", "Hi!", None), (2, 0, "user", "Hi!", None), (2, 3, "user", "Yes. ", None), (2, None, None, " \n", None),
        (3, 5, "user", "", None), (3, 6, "assistant", None, None),
        (4, 0, "user", "Hm", None), (4, 1, "assistant", "What?", None),
        (None, None, "User", "Why?", None), (None, None, None, "No.", None),
    ]
    found = repair_conversations(session(spark).createDataFrame(rows, TURNS).repartition(3)).collect()
    got = {r.conv_id: (*r[1:8], [tuple(turn) for turn in r.repaired]) for r in found}
    assert len(found) == 5
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")])
    assert got[2] == (2, 1, 1, 0, 3, 5, "DKDR", [("user", "Hi!"), ("assistant", "Yes. ")])
    assert got[3] == (0, 2, 0, 0, 0, 4, "DD", [])
    assert got[4] == (0, 0, 0, 1, 0, 4, "DD", [])
    assert got[None] == (0, 0, 0, 0, 1, 2, "RR", [("user", "No."), ("assistant", "Why?")])
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []


def test_a_long_conversation(spark):
    turns = spark.range(30_001).selectExpr("7 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "id || '.' text")
    found = repair_conversations(turns).first()
    assert (found.cost, found.audit, len(found.repaired)) == (2, "K" * 30_000 + "D", 30_000)


def plain_trie(conversations):
    """Nodes of the trie as rows, from a table of every beginning."""
    through = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            through.setdefault(turns[:depth], []).append(conv_id)
    for node, ids in through.items():
        subtree = [other for other in through if other[: len(node)] == node]
        inner = {other[:-1] for other in through if other}
        saved = sum((len(through[other]) - 1) * len(re.findall(r"[^ \t-\r]+", other[-1][1])) for other in subtree if other)
        ends = ",".join(str(i) for i in sorted(ids) if conversations[i] == node)
        yield (
            min(ids), len(node), min(through[node[:-1]]) if node else None, len(ids), sum(o[:-1] == node for o in through if o),
            sum(other not in inner for other in subtree), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        )


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(13)
    turns = [("user", "a b"), ("user", "a  b\x0bc"), ("", "usera b"), ("assistant", ""), ("assistant", "é x y")]
    conversations = {i: tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 3, 6]))) for i in range(-5, 150)}
    rows = [(i, k or None, r or None, t or None, 0) for i, c in conversations.items() for k, (r, t) in enumerate(c)]
    given = session(spark).createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5)
    names = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    nodes, ends = conversation_trie(given, names)
    got = nodes.join(end_digests(ends), "node", "left").drop("node").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_trie(conversations)))
    assert ends.count() == len(conversations)
    assert [d.count() for d in conversation_trie(given.limit(0))] == [0, 0]


def test_trie_leaves_out_turns_without_ids(spark):
    rows = [(None, None, "user", "b"), (None, None, "user", "a"), (3, None, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, _ = conversation_trie(turns, turns)
    assert sorted(map(tuple, nodes.select("depth", "n_convs").collect())) == [(0, 1), (1, 1), (2, 1), (3, 1)]
