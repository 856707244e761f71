import hashlib
import os
import re

import numpy as np

from viewtrail.llm import jobs, substring_dedup


def brute_force(rows, length=13):
    """Window by window, straight from the definition."""
    words = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    least = {}
    for doc, ws in words:
        for i in range(len(ws) - length + 1):
            key = tuple(ws[i:i + length])
            least[key] = min(doc, least.get(key, doc))
    out = []
    for doc, ws in words:
        gone = {i + k for i in range(len(ws) - length + 1) if least[tuple(ws[i:i + length])] < doc
                for k in range(length)}
        out.append((doc, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)))
    return sorted(out)


def kept(df, length=13):
    return sorted(tuple(r) for r in substring_dedup.remove_repeats(df, length).collect())


def test_small_texts_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(i, " ".join(rng.choice(list("abc"), rng.integers(0, 60)))) for i in range(60)]
    rows += [(100 + i, f"x{i} {passage} y{i}") for i in range(30)]
    rows += [(200, None), (201, ""), (202, passage[:40]), (203, "a b \x1cc\t\n\x0bd " * 20), (204, "same " * 3000),
             (205, "same " * 14), (206, passage), (206, passage), (207, "x " + passage.replace("w20", "w20 z"))]
    for length in (13, 4, 1):
        assert kept(spark.createDataFrame(rows, "doc_id long, text string"), length) == brute_force(rows, length)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, kept int, version string, starts int")
    assert substring_dedup.remove_repeats(df).columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert kept(df) == []


def test_corpus_equals_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in jobs.documents_without_repeats(spark, folder).collect())
    assert got == [(d, n, m, hashlib.sha256(k.encode()).hexdigest()) for d, n, m, k in brute_force(rows)]
    assert sum(m for _, _, m, _ in got) > 0
