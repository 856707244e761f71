import datetime as dt
import random

import numpy as np

from viewtrail.operators.graph import connected_components, pagerank
from viewtrail.operators.series import change_point, daily_series


def test_pagerank_matches_dense_power_iteration(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(9)]
    edges = [(rng.choice(nodes[:7]), rng.choice(nodes), float(rng.randint(1, 3))) for _ in range(20)]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert set(got) == set(names)
    for name in names:
        assert abs(got[name] - r[idx[name]]) <= 1e-6 * r[idx[name]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    rng = random.Random(5)
    verts = [f"c{i:02d}" for i in range(30)]
    pairs = [(rng.choice(verts), rng.choice(verts)) for _ in range(18)]
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for v in verts:
        expected[v] = min(u for u in verts if find(u) == find(v))
    e = spark.createDataFrame(pairs, "a string, b string")
    vdf = spark.createDataFrame([(v,) for v in verts], "v string")
    got = {r.v: r.component for r in connected_components(e, vdf).collect()}
    assert got == expected


def test_long_chain_component(spark):
    chain = [(f"x{i:03d}", f"x{i + 1:03d}") for i in range(60)]
    e = spark.createDataFrame(chain, "a string, b string")
    vdf = spark.createDataFrame([(f"x{i:03d}",) for i in range(61)], "v string")
    got = {r.component for r in connected_components(e, vdf).collect()}
    assert got == {"x000"}


def test_change_point_matches_brute_force(spark):
    rng = random.Random(11)
    counts = [rng.randint(0, 3) for _ in range(20)] + [rng.randint(4, 9) for _ in range(15)]
    start = dt.date(2020, 1, 1)
    daily = [("a", start + dt.timedelta(days=i), c) for i, c in enumerate(counts) if c > 0]
    df = spark.createDataFrame(daily, "account_id string, day date, n long")
    got = change_point(daily_series(df)).first()
    first = min(d for _, d, _ in daily)
    last = max(d for _, d, _ in daily)
    series = [dict((d, c) for _, d, c in daily).get(first + dt.timedelta(days=i), 0)
              for i in range((last - first).days + 1)]
    best = None
    for k in range(7, len(series) - 6):
        a, b = series[:k], series[k:]
        cost = sum((x - np.mean(a)) ** 2 for x in a) + sum((x - np.mean(b)) ** 2 for x in b)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, k, np.mean(a), np.mean(b))
    assert got.change_day == first + dt.timedelta(days=best[1])
    assert abs(got.mean_before - best[2]) < 1e-9 and abs(got.mean_after - best[3]) < 1e-9


def test_short_series_has_no_change_point(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 1, 1), 1), ("a", dt.date(2020, 1, 13), 2)],
                               "account_id string, day date, n long")
    assert change_point(daily_series(df)).count() == 0
