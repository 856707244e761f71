import math

import numpy as np
import pytest

from viewtrail.llm import hard_negatives, products


def brute_force(rows, scale, is_anchor, positives=5, negatives=10):
    """rows: vec_id, vector, label. All scores, sorted."""
    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v)

    data = [(i, [math.floor(float(np.float32(x)) * scale) for x in v], y) for i, v, y in rows
            if i is not None and y is not None and usable(v)]
    out = []
    for a, x, label in data:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, v)), i, y) for i, v, y in data if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [(i, -t) for t, i, y in scored if y != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out += [(a, p, n + 1, i, -s, t) for n, (i, t) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows, scale, condition):
    df = hard_negatives.scaled_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS tile", "1 AS part"), scale)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(df, df.where(condition)).collect())


def test_equals_brute_force_with_odd_rows(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) * 0.7).astype(np.float32).tolist(), i % 3) for i in range(500)]
    rows += [(i, rows[0][1], i % 3) for i in range(500, 700)]  # many equal vectors
    rows += [(700, None, 1), (701, [], 1), (710, [None] * 6, 0), (720, [float("nan")] * 6, 0), (730, rows[3][1], None),
             (740, [float("inf")] + [0.0] * 5, 0), (750, [0.0] * 6, 0), (None, rows[1][1], 1)]
    expected = brute_force(rows, 256, lambda i: i % 10 == 0)
    assert len(expected) > 1000
    assert mined(spark, rows, 256, "vec_id % 10 = 0") == expected
    for name, value in {"TILE_ROWS": 60, "ANCHOR_ROWS": 30, "LEAF_ROWS": 8, "FANOUT": 3}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    assert mined(spark, rows, 256, "vec_id % 10 = 0") == expected


def test_large_components_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=4) * 1e6 + 5e5).astype(np.float32).tolist(), i % 2) for i in range(120)]
    assert mined(spark, rows, 256, "vec_id % 10 = 0") == brute_force(rows, 256, lambda i: i % 10 == 0)
    assert mined(spark, rows[:1], 256, "vec_id % 10 = 0") == []
    assert mined(spark, [], 256, "vec_id % 10 = 0") == []
    with pytest.raises(OverflowError):
        products.inner_products(np.full((1, 2), 1 << 40), np.full((1, 2), 1 << 40))
