import os

import numpy as np

from viewtrail.llm import decontamination, jobs


def closest(item, text):
    """Smallest edit distance between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        old, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return min(row)


def test_equals_exhaustive_alignment(spark):
    rng = np.random.default_rng(8)
    letters = list("abcdefg ")
    items = [(i, "x" + "".join(rng.choice(letters, n)) + "x") for i, n in enumerate([13, 40, 80, 120, 200])]
    docs = []
    for i in range(60):
        text = items[i % 5][1]
        for _ in range(int(rng.integers(0, 14))):
            at = int(rng.integers(0, len(text)))
            text = [text[:at] + "q" + text[at:], text[:at] + text[at + 1:], text[:at] + "r" + text[at + 1:]][i % 3]
        around = ["".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(2)]
        docs.append((i, around[0] + text.upper() + around[1]))
    docs += [(100, None), (101, ""), (102, "a b " * 60000 + items[3][1]), (103, "nothing here at all, truly")]
    items += [(90, None), (91, ""), (92, "short")]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()

    def clean(text):
        return " ".join((text or "").lower().split())

    expected = {(d, i): n for d, t in docs if d != 102 for i, item in items if len(clean(item)) >= decontamination.Q
                if (n := closest(clean(item), clean(t))) <= decontamination.budget(len(clean(item)))}
    assert {(r.doc_id, r.item_id): r.edits for r in got if r.doc_id != 102} == expected
    assert [(r.item_id, r.edits) for r in got if r.doc_id == 102] == [(3, 0)]
    assert len(expected) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text that is longer")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text that is longer")], "item_id long, text string")
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_corpus_leaks_whole_passages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert got and got >= {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
