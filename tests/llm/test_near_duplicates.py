import os
import tracemalloc
from collections import Counter

import numpy as np

from viewtrail.llm import near_duplicates as nd
from viewtrail.llm.windows import mix


def bag(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(x, y):
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def brute_force(rows, threshold=0.8):
    """All pairs of texts, then the smallest id reachable over links."""
    bags = {t: bag(t) for _, t in rows}
    texts = [t for t in bags if bags[t]]
    parent = {t: t for t in texts}

    def root(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for i, x in enumerate(texts):
        for y in texts[:i]:
            if bags[x].keys() & bags[y].keys() and similarity(bags[x], bags[y]) >= threshold:
                parent[root(x)] = root(y)
    least = {}
    for doc, t in rows:
        if t in parent:
            least[root(t)] = min(doc, least.get(root(t), doc))
    return sorted((doc, least[root(t)] if t in parent else doc) for doc, t in rows)


def grouped(df):
    return sorted((r.doc_id, r.group_id) for r in nd.near_duplicate_groups(df).collect())


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = mix(np.arange(1, 301, dtype=np.uint64))
    x, y = rng.uniform(0.2, 4, 300), rng.uniform(0.2, 4, 300)
    x[:50], y[250:] = 0.5, 0.25
    signatures = nd.dart_signatures(np.tile(elements, 2), np.concatenate([x, y]), np.array([300, 300]), 4000)
    expected = np.minimum(x, y).sum() / np.maximum(x, y).sum()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.03


def test_short_texts_are_signed_in_little_memory():
    elements, counts = mix(np.arange(1, 30001, dtype=np.uint64)), np.full(3000, 10)
    tracemalloc.start()
    signatures = nd.text_signatures(elements, np.ones(30000), counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
    assert (signatures[-3:] == nd.dart_signatures(elements[-30:], np.ones(30), counts[-3:], nd.BANDS * nd.ROWS)).all()


def test_odd_texts(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choice(words, 200).tolist()
    rows = [(i, " ".join(base[:i * 4] + [f"new{i}"] + base[i * 4 + 1:])) for i in range(30)]
    rows += [(100 + i, " ".join(base)) for i in range(5)]
    rows += [(200, None), (201, None), (202, ""), (203, "  "), (204, "two words"), (205, "two words"),
             (206, "two other"), (207, "same " * 30000), (208, "same " * 29000), (209, "same " * 100)]
    rows += [(300 + i, " ".join(rng.choice(words, 100))) for i in range(30)] + [(300, rows[40][1])]
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, item int, bands string")
    assert grouped(df) == brute_force(rows)


def test_alike_texts_below_the_threshold_form_few_pairs(spark):
    """Copies of one text with two other words each: similar only where a word
    was replaced at the same place by the same one."""
    base = [f"w{i}" for i in range(80)]

    def changed(i, j, word):
        return " ".join(base[:i] + [word] + base[i + 1:j] + [word] + base[j + 1:])

    texts = [" ".join(base)] + [changed(i, j, f"{word}{i}") for i in range(8, 36, 3) for j in range(44, 72, 3) for word in "xy"]
    rows = [(k, t) for k, t in enumerate(texts)]
    items = spark.createDataFrame([(k, 0, k, True) for k in range(1, len(texts))],
                                  "item long, leader long, own long, outside boolean")
    got = {(r.a, r.b) for r in nd.differing_alike(items, spark.createDataFrame(rows, "item long, text string"), 0.8).collect()}
    bags = [bag(t) for t in texts]
    assert all(similarity(bags[0], b) < 0.8 for b in bags[1:])
    expected = {(a, b) for b in range(1, len(texts)) for a in range(1, b) if similarity(bags[a], bags[b]) >= 0.8}
    assert expected and expected <= got
    assert len(got) < len(texts) ** 2 / 6


def test_empty_table(spark):
    assert grouped(spark.createDataFrame([], "doc_id long, text string")) == []


def test_corpus_finds_the_links_of_brute_force(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got, expected = dict(grouped(docs)), dict(brute_force(rows))
    assert sum(got[d] != expected[d] for d in got) <= 2
    assert len(set(got.values())) < len(got)
