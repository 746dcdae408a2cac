"""Level shifts, product communities and return intervals against plain versions and planted cases."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from shoplake import jobs
from shoplake.operators import communities, shifts, timelines


def best_cut(x, shortest):
    """The cheapest cut into periods, by trying every one."""
    n, price = len(x), 2 * np.mean(np.diff(x) ** 2) * np.log(len(x))
    cuts = []
    for periods in range(1, n // shortest + 1):
        for inner in combinations(range(shortest, n), periods - 1):
            edges = [0, *inner, n]
            parts = [x[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() + price for p in parts)
                cuts.append((round(cost, 6), periods, edges[:-1]))
    return min(cuts)[2]


def test_level_starts_are_the_best_cut():
    rng = np.random.default_rng(5)
    for _ in range(60):
        n = int(rng.integers(6, 19))
        levels = np.repeat(rng.integers(0, 40, n // 3 + 1), 3)[:n]
        x = (levels + rng.integers(0, 3, n)).astype(float)
        assert shifts.level_starts(x, 3) == best_cut(x, 3)
    assert shifts.level_starts(np.ones(40)) == [0]
    assert shifts.level_starts(np.arange(13.0) ** 3) == [0]


def test_planted_shifts_are_dated(spark):
    rng, first = np.random.default_rng(6), dt.date(2018, 1, 1)
    levels = {"up": [100] * 40 + [150] * 30, "down": [80] * 25 + [40] * 30 + [0] * 10, "steady": [50] * 60}
    rows = [
        (source, first + dt.timedelta(k), int(level + (rng.integers(-4, 5) if level else 0)))
        for source, days in levels.items() for k, level in enumerate(days)
    ]
    found = shifts.source_level_shifts(spark.createDataFrame(rows, "source string, day date, records long").repartition(4))
    starts = {}
    for r in sorted(found.collect()):
        starts.setdefault(r.source, []).append((r.from_date - first).days)
    assert starts == {"up": [0, 40], "down": [0, 25, 55], "steady": [0]}
    changes = {(r.source, r.from_date): r.change for r in found.collect()}
    assert changes["up", first] is None and changes["up", first + dt.timedelta(40)] == pytest.approx(0.5, abs=0.05)


def plain_communities(pairs, rounds):
    """Label spreading with dictionaries."""
    near = {}
    for a, b, n in pairs:
        near.setdefault(a, {})[b] = near.setdefault(b, {})[a] = n
    labels = {p: p for p in near}
    for _ in range(rounds):
        now = {}
        for p, others in near.items():
            votes = {labels[p]: max(others.values())}
            for o, n in others.items():
                votes[labels[o]] = votes.get(labels[o], 0) + n
            now[p] = min(votes, key=lambda label: (-votes[label], label))
        if now == labels:
            break
        labels = now
    members = {}
    for p, label in labels.items():
        members.setdefault(label, []).append(p)
    return {
        (p, min(members[labels[p]]), len(members[labels[p]]), round(sum(n for o, n in others.items() if labels[o] == labels[p]) / sum(others.values()), 9))
        for p, others in near.items()
    }


@pytest.mark.parametrize("rounds", [1, 20])
def test_communities_equal_plain_label_spreading(spark, rounds):
    rng = random.Random(8)
    names = [f"p{k:02}" for k in range(40)]
    pairs = [
        (a, b, rng.randrange(5, 30) if names.index(a) // 10 == names.index(b) // 10 else 2)
        for a, b in combinations(names, 2) if rng.random() < (0.5 if names.index(a) // 10 == names.index(b) // 10 else 0.05)
    ]
    rows = [(*pair, 2.0) for pair in pairs] + [("p00", "x", 99, 1.0)]  # the last pair is no more frequent than chance
    frame = spark.createDataFrame(rows, "product_a string, product_b string, orders long, lift double")
    for parts in (1, 5):
        got = communities.product_communities(frame.repartition(parts), rounds).collect()
        assert {(r.product_id, r.community, r.members, round(r.inside_share, 9)) for r in got} == plain_communities(pairs, rounds)


def test_communities_of_the_sold_products(spark, small_dir):
    pairs = jobs.products_bought_together(spark, small_dir).where("lift > 1").select("product_a", "product_b", "orders").collect()
    got = jobs.product_communities(spark, small_dir).collect()
    assert {(r.product_id, r.community, r.members, round(r.inside_share, 9)) for r in got} == plain_communities(pairs, 20)


def test_return_intervals_count_customers_who_are_still_away(spark):
    day = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    # intervals of 2, 4 and 4 days; open ones of 10, 4 and 1 days
    orders = {"a": [0], "b": [0, 2, 6], "c": [5, 9]}
    rows = [(c, f"{c}{d}", day + dt.timedelta(d)) for c, days in orders.items() for d in days] + [("a", None, day)]
    rows = rows * 2 + [("d", "d", day + dt.timedelta(10))]
    pairs = spark.createDataFrame(rows, "customer_unique_id string, order_id string, purchased_at timestamp")
    got = {r.percentile: (r.cohort_year, r.intervals, r.days, round(r.returned_share, 9)) for r in timelines.customer_return_intervals(pairs).collect()}
    # of seven intervals one ends after 2 days, and of the five of at least 4 days two do then
    share = {2: 1 - (1 - 1 / 5), 4: 1 - (1 - 1 / 5) * (1 - 2 / 4)}
    assert got == {p: (2018, 3, float(d), round(share[d], 9)) for p, d in {10: 2, 25: 2, 50: 4, 75: 4, 90: 4}.items()}
