"""Cheapest repair of damaged conversations, with an audit of the edits.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. Each turn is kept, given another role or deleted, and empty turns
may be inserted. The audit spells these edits as K, R, D and I.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.common import rows

WHITE = " \t\n\v\f\r"
STOPS = ".!?"
#: Repaired conversations are passed on in groups of about so many characters.
GROUP_CHARS = 2_000_000

# What the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The only role that may be given or inserted next.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired array<struct<role: string, text: string>>"
)
TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
ARROW = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(TURN))]
)


@dataclass(frozen=True)
class Costs:
    """Cost of each edit, and of each truncated turn that stays; inserting can't be free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@dataclass(eq=False, slots=True)
class Edit:
    """The last edit of an audit. ``back[k]`` is the edit 2**k places before it."""

    letter: str = ""
    length: int = 0
    digest: int = 0
    back: list[Edit] = field(default_factory=list)


class Audits:
    """Audits that share their beginnings. Equal audits are one and the same :class:`Edit`."""

    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self) -> None:
        self.empty = Edit()
        self.known = defaultdict(list)

    def extend(self, audit: Edit, letter: str) -> Edit:
        """``audit`` and one more edit. Its rolling hash finds the same audit built before."""
        digest = (audit.digest * self.BASE + ord(letter)) % self.MODULUS
        for found in self.known[digest]:
            if found.letter == letter and found.back[0] is audit:  # else the hashes collide
                return found
        back = [audit]
        while len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.known[digest].append(made := Edit(letter, audit.length + 1, digest, back))
        return made

    @staticmethod
    def start(audit: Edit, length: int) -> Edit:
        """The first ``length`` edits."""
        while steps := audit.length - length:
            audit = audit.back[steps.bit_length() - 1]
        return audit

    def before(self, a: Edit, b: Edit) -> bool:
        """Whether ``a`` comes first in ASCII order, from the first edits after their longest common prefix."""
        length = min(a.length, b.length)
        x, y = self.start(a, length), self.start(b, length)
        if x is y:
            return a.length < b.length
        for k in reversed(range(len(x.back))):
            if k < len(x.back) and x.back[k] is not y.back[k]:
                x, y = x.back[k], y.back[k]
        return x.letter < y.letter

    @staticmethod
    def spell(audit: Edit) -> str:
        letters = []
        while audit.length:
            letters.append(audit.letter)
            audit = audit.back[0]
        return "".join(reversed(letters))


def cheapest_audit(turns: list[tuple[str, bool, bool]], costs: Costs) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the first in ASCII order.

    A turn is its role's initial, whether it must go, and whether it is truncated. Going
    from turn to turn, the best audit for each possible ending is kept. Two audits of the
    same turns and cost are never one the beginning of the other, since inserting costs
    something, so their order stays as it is whatever follows.
    """
    audits = Audits()
    best = {START: (0, audits.empty)}

    def offer(found: dict[int, tuple[int, Edit]], end: int, cost: int, audit: Edit, letter: str) -> None:
        held = found.get(end)
        if held is None or cost < held[0]:
            found[end] = cost, audits.extend(audit, letter)
        elif cost == held[0]:
            longer = audits.extend(audit, letter)
            if audits.before(longer, held[1]):
                found[end] = cost, longer

    def insert(found: dict[int, tuple[int, Edit]]) -> None:
        for end in (START, SYSTEM, ASSISTANT, USER):
            if end in found:
                cost, audit = found[end]
                offer(found, NEXT[end], cost + costs.insert, audit, "I")

    insert(best)
    for initial, goes, truncated in turns:
        found = {}
        for end, (cost, audit) in best.items():
            offer(found, end, cost + costs.delete, audit, "D")
            if goes:
                continue
            stays = cost + costs.truncated * truncated
            after = NEXT[end]
            if initial == ROLES[after][0]:
                offer(found, after, stays, audit, "K")
            elif initial == "s" and end == START:
                offer(found, SYSTEM, stays, audit, "K")
            offer(found, after, stays + costs.rerole, audit, "R")
        insert(found)
        best = found
    (cost, audit), other = best[START], best[ASSISTANT]
    if other[0] < cost or other[0] == cost and audits.before(other[1], audit):
        cost, audit = other
    return cost, audits.spell(audit)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The repaired turns."""
    left, end, repaired = iter(turns), START, []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        end = SYSTEM if letter == "K" and role[0] == "s" else NEXT[end]
        repaired.append({"role": role if letter == "K" else ROLES[end], "text": text})
    return repaired


def repair(turns: list[tuple[int | None, str, str]], costs: Costs) -> dict:
    """Faults, cheapest audit and repaired turns of one conversation: its number, role and text by turn."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, judged = set(), []
    for _, role, text in turns:
        shown = text.rstrip(WHITE)
        fault = None
        if not shown:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif shown[-1] not in STOPS:
            fault = "truncated"
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        judged.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {number for number, _, _ in turns if number is not None}
    initials = [initial for initial, _, _ in judged]
    cost, audit = cheapest_audit(judged, costs)
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": apply_audit([turn[1:] for turn in turns], audit),
    }


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Find each conversation's faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, missing numbers first, and by role and text where numbers repeat.
    A missing role or text is empty, and turns without a ``conv_id`` are one conversation.
    Blank and repeated turns have to go.

    One row per conversation, none for an empty table: the counts of turn numbers left out
    (``gaps``), of ``blank``, ``duplicate`` and else ``truncated`` turns and of ``illegal``
    neighbours, the ``cost``, the ``audit``, and the ``repaired`` turns. Conversations are
    sorted by Spark and read one after another, so a task holds the turns of one at a time.
    """
    if costs.insert <= 0:
        raise ValueError("inserting a turn must cost something")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conv_id, group in groupby(rows(batches, ["conv_id", "turn", "role", "text"]), lambda row: row[0]):
            conversation = [row[1:] for row in group]
            done.append({"conv_id": conv_id} | repair(conversation, costs))
            size += sum(len(text) for _, _, text in conversation) + 100
            if size > GROUP_CHARS:
                yield pa.RecordBatch.from_pylist(done, ARROW)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, ARROW)

    plain = turns.selectExpr(
        "cast(conv_id as bigint) conv_id", "cast(turn as bigint) turn", "coalesce(role, '') role", "coalesce(text, '') text"
    )
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repaired, SCHEMA)
