"""Density groups, item groups, following centres and sessions against plain Python on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from furrow.operators.density import density_groups
from furrow.operators.item_groups import item_groups, merge_groups
from furrow.streaming.sessions import EVENTS, SessionSink, sessions


def grouped_by_hand(points, radius, least):
    """Kind of each point and, for dense ones, the smallest index of their group."""
    x = np.array(points)
    near = ((x[:, None] - x[None]) ** 2).sum(-1) <= radius**2 + 1e-9
    dense = near.sum(1) >= least
    group = np.where(dense, np.arange(len(x)), -1)
    for _ in x:
        for i in np.flatnonzero(dense):
            group[i] = group[near[i] & dense].min()
    kinds = np.where(dense, "dense", np.where((near & dense).any(1), "edge", "outlier"))
    return kinds.tolist(), group.tolist()


@pytest.mark.parametrize("width,radius", [(1, 1.0), (2, 1.0), (4, 2.5)])
def test_density_groups_equal_brute_force(spark, width, radius):
    rng = np.random.default_rng(width)
    middles = rng.uniform(-8, 8, (4, width))
    points = np.round(np.concatenate([m + rng.normal(0, 0.9, (60, width)) for m in middles] + [rng.uniform(-15, 15, (40, width))]), 1)
    points = [*points.tolist(), *[[20.0] * width] * 6, [1e100] * width]  # equal points, and one far away
    df = spark.createDataFrame([(f"f{i % 3}", i, p) for i, p in enumerate(points)], "file_name string, line_no int, features array<double>")
    got = {r["line_no"]: r for r in density_groups(df, ["file_name", "line_no"], width, radius, 6).collect()}
    kinds, group = grouped_by_hand(points, radius, 6)
    assert [got[i]["kind"] for i in range(len(points))] == kinds
    sizes = {g: group.count(g) for g in set(group) - {-1}}
    first = {g: min((f"f{i % 3}", i) for i, h in enumerate(group) if h == g) for g in sizes}
    number = {g: n for n, g in enumerate(sorted(sizes, key=lambda g: (-sizes[g], first[g])))}
    x = np.array(points)
    for i, kind in enumerate(kinds):
        if kind == "dense":
            assert got[i]["grp"] == number[group[i]]
        elif kind == "outlier":
            assert got[i]["grp"] is None
        else:
            gaps = np.where(np.array(kinds) == "dense", ((x - x[i]) ** 2).sum(1), np.inf)
            assert got[i]["grp"] in {number[group[j]] for j in np.flatnonzero(gaps <= gaps.min() + 1e-9)}


def test_density_groups_of_nothing(spark):
    df = spark.createDataFrame([], "file_name string, line_no int, features array<double>")
    assert density_groups(df, ["file_name", "line_no"], 2, 1.0, 3).count() == 0


def test_items_bought_together_share_a_group(spark):
    rng = random.Random(4)
    shelves = [["a", "b", "c"], ["x", "y", "z"]]
    rows = [([*rng.sample(rng.choice(shelves), 2), "rare"] if i == 0 else rng.sample(rng.choice(shelves), 2) * 2,) for i in range(300)]
    rows += [([],)] * 10
    got = item_groups(spark.createDataFrame(rows, "items array<string>")).collect()
    assert {r["item"]: r["grp"] for r in got} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "x"}
    freq = {i: sum(i in b for b, in rows) for i in "abcxyz"}
    assert {r["item"]: r["freq"] for r in got} == freq
    ties = {(p, q): max(sum(p in b and q in b for b, in rows) - freq[p] * freq[q] / len(rows), 0) for p in freq for q in freq if p != q}
    total = sum(ties.values())
    want = sum(
        sum(t for (p, q), t in ties.items() if p in s and q in s) / total - (sum(t for (p, _), t in ties.items() if p in s) / total) ** 2
        for s in shelves
    )
    assert all(abs(r["modularity"] - want) < 1e-9 for r in got) and want > 0.1


def test_item_groups_without_baskets_or_ties(spark):
    assert item_groups(spark.createDataFrame([], "items array<string>")).count() == 0
    assert merge_groups(np.zeros((3, 3))) == ([0, 1, 2], 0.0)


def test_late_events_bridge_sessions(spark, scratch):
    day = dt.datetime(2026, 11, 1, 23, 0)

    def events(*rows):
        return spark.createDataFrame([(i, day + dt.timedelta(minutes=m), u, t) for i, m, u, t in rows], EVENTS)

    sink = SessionSink(scratch)
    assert sink.sessions(spark).count() == 0
    sink(events((1, 0, 7, "view"), (2, 50, 7, "buy"), (3, 80, 7, None), (4, 0, None, "view")), 0)
    assert sorted(r["events"] for r in sink.sessions(spark).collect()) == [1, 1, 1]
    sink(events((5, 25, 7, "view"), (1, 0, 7, "view"), (6, 79, 7, "add")), 1)
    got = sink.sessions(spark).collect()
    assert [tuple(r) for r in got] == [(7, day, day + dt.timedelta(minutes=80), 5, ["add", "buy", "view"])]


def test_sessions_equal_a_walk_through_each_users_events(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 11, 1)
    rows = [(i % 500, start + dt.timedelta(minutes=rng.randrange(6000)), rng.randrange(5), rng.choice(["a", "b", None])) for i in range(600)]
    want = []
    for user in range(5):
        current = []
        for event in sorted((r for r in rows if r[2] == user), key=lambda r: r[1]):
            if current and event[1] - current[-1][1] >= dt.timedelta(minutes=30):
                want.append(current)
                current = []
            current.append(event)
        want.append(current)
    want = {(s[0][2], s[0][1], s[-1][1], len({e[0] for e in s}), tuple(sorted({e[3] for e in s} - {None}))) for s in want}
    got = sessions(spark.createDataFrame(rows + rows[:50], EVENTS))
    assert {(*r[:4], tuple(r[4])) for r in got.collect()} == want
