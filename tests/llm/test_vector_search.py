import math
import os

import numpy as np

from viewtrail.llm import jobs, vector_search


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def brute_force(rows, k, chosen):
    data = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v in rows if i is not None and usable(v)]
    out = []
    for q, x in data:
        if chosen(q):
            best = sorted((-int(x @ y), i) for i, y in data if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def searched(spark, rows, k, n_pivots=8):
    df = vector_search.integer_vectors(
        spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cell string"))
    return sorted(tuple(r) for r in vector_search.top_k(df.where("vec_id % 5 = 0"), df, k, n_pivots).collect())


def test_equals_brute_force_with_odd_vectors(spark, monkeypatch):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 8)) * 3
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.1).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 420)]
    rows += [(500, None), (501, []), (505, [None] * 8), (510, [float("nan")] * 8), (515, [float("inf")] + [0.0] * 7),
             (520, [0.0] * 8), (None, rows[1][1])]
    expected = brute_force(rows, 7, lambda q: q % 5 == 0)
    assert searched(spark, rows, 7) == expected
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 10)
    assert searched(spark, rows, 7) == expected


def test_groups_meet_when_partitions_stay_apart(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist()) for i in range(100)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert searched(spark, rows, 3) == brute_force(rows, 3, lambda q: q % 5 == 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_large_components(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * 1e6).astype(np.float32).tolist()) for i in range(200)]
    data = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows]
    want = []
    for q, x in data[::5]:
        best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in data if i != q)[:4]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert searched(spark, rows, 4) == want


def test_few_rows(spark):
    assert searched(spark, [], 3) == []
    assert searched(spark, [(5, [1.0, 2.0])], 3) == []
    assert searched(spark, [(5, [1.0, 2.0]), (6, [1.0, 1.0])], 3) == [(5, 1, 6, 64 * 64 * 3)]


def test_corpus_equals_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = sorted(tuple(r) for r in jobs.nearest_vectors(spark, folder).collect())
    assert got == brute_force(rows, 20, lambda q: q % 20 == 0)
