"""Scroll merges, pagination chains and breadth-first depths against brute force."""

import random
from collections import deque

import pytest
from trawl.operators.scroll import final_links, window_links

SNAP = "session_id bigint, step int, taken_at timestamp, links array<string>, list_kind string"


def _snap(spark, rows):
    return spark.createDataFrame([(s, i, None, l, k) for s, i, l, k in rows], SNAP)


def test_window_links(spark):
    df = _snap(spark, [
        (1, 0, ["a", "b"], "window"), (1, 1, ["b", "c"], "window"), (1, 1, ["b", "c"], "window"),
        (1, 2, ["b", "c"], "window"), (1, 3, ["d"], "window"),
        (2, 0, ["x"], "window"), (2, 1, ["y"], "window"),  # never repeats: all steps
        (3, 0, [], "window"),
        (4, 0, ["g"], "growing"),
    ])
    got = sorted(tuple(r) for r in window_links(df).collect())
    assert got == [(1, "a"), (1, "b"), (1, "c"), (2, "x"), (2, "y")]


def test_final_links(spark):
    df = _snap(spark, [
        (1, 0, ["a"], "growing"), (1, 1, ["a", "b"], "growing"), (1, 2, ["a", "b"], "growing"),
        (1, 3, ["a", "b", "c"], "growing"),
        (2, 0, ["x"], "growing"), (2, 1, ["x", "x", "y"], "growing"),  # keeps growing: last step, repeats kept
    ])
    got = sorted(tuple(r) for r in final_links(df).collect())
    assert got == [(1, 1, "a", 2), (1, 2, "b", 2), (2, 1, "x", 1), (2, 2, "x", 1), (2, 3, "y", 1)]


def _bfs(seeds, edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    best = {}
    for seed in sorted(set(seeds)):
        dist = {seed: 0}
        q = deque([seed])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for node, d in dist.items():
            if node not in best or (d, seed) < best[node]:
                best[node] = (d, seed)
    return sorted((n, d, s) for n, (d, s) in best.items())


def test_previous_row_across_buckets(spark):
    import random

    from trawl.operators.ordering import with_previous

    rng = random.Random(3)
    rows = []
    for key in range(3):
        steps = sorted(rng.sample(range(200), 60 if key else 120))  # gaps, uneven groups
        rows += [(key, s, f"v{key}-{s}") for s in steps]
    df = spark.createDataFrame(rows, "k int, s int, v string")
    got = {(r.k, r.s): r.prev_v for r in with_previous(df, "k", "s", ["v"], bucket_width=7).collect()}
    want = {}
    for key in range(3):
        prev = None
        for k, s, v in sorted(r for r in rows if r[0] == key):
            want[(k, s)] = prev
            prev = v
    assert got == want


def test_previous_row_with_composite_order_and_bucket(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from trawl.operators.ordering import with_previous

    t = dt.datetime(2024, 1, 1)
    rows = [("a", t, 3, 10), ("a", t, 1, 20), ("a", t + dt.timedelta(days=2), 0, 30), ("a", t + dt.timedelta(days=9), 5, 40),
            ("b", t + dt.timedelta(days=1), 9, 50)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, pid int, v int")
    day = F.floor(F.unix_micros(F.col("ts")) / F.lit(86_400_000_000))
    got = {(r.k, r.pid): r.prev_v for r in with_previous(df, "k", ["ts", "pid"], ["v"], bucket=day).collect()}
    assert got == {("a", 1): None, ("a", 3): 20, ("a", 0): 10, ("a", 5): 30, ("b", 9): None}
