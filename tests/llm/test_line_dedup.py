import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtrail.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def brute_force(rows, max_edits=2, min_chars=30):
    """Compare every two lines; keep the first place of each group."""
    places = sorted((doc, at, line) for doc, text in rows if text is not None
                    for at, line in enumerate(text.split("\n")) if line.strip())
    lines = list(dict.fromkeys(line for *_, line in places))
    parent = {x: x for x in lines}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(lines):
        for b in lines[:i]:
            if min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= max_edits and root(a) != root(b) and distance(a, b) <= max_edits:
                parent[root(a)] = root(b)
    seen, gone = set(), set()
    for doc, at, line in places:
        if root(line) in seen:
            gone.add((doc, at))
        seen.add(root(line))
    out = []
    for doc, text in rows:
        parts = [] if text is None else text.split("\n")
        left = [line for at, line in enumerate(parts) if (doc, at) not in gone]
        out.append((doc, len(parts), len(parts) - len(left), None if text is None else "\n".join(left)))
    return sorted(out, key=repr)


def cleaned(df):
    return sorted((tuple(r) for r in line_dedup.remove_repeated_lines(df).collect()), key=repr)


def edited(line, edits, rng):
    for _ in range(edits):
        at = int(rng.integers(0, len(line)))
        line = [line[:at] + "é" + line[at:], line[:at] + line[at + 1:], line[:at] + "z" + line[at + 1:]][rng.integers(3)]
    return line


def test_small_texts_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = ["".join(rng.choice(list("abcdeü "), rng.integers(28, 45))) for _ in range(12)]
    rows = [(i, "\n".join(edited(base[rng.integers(12)], rng.integers(0, 4), rng) for _ in range(4)))
            for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "short\nshort"), (54, "x" * 50000), (55, "x" * 50001 + "\nend"),
             (56, base[0] + "\n" + base[0]), (57, "\n".join(base))]
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, line string, item int")
    expected = brute_force([r for r in rows if r[0] not in (54, 55)])
    # Two edits apart at most, so the second of the long lines goes.
    expected = sorted([*expected, (54, 1, 0, "x" * 50000), (55, 2, 1, "end")], key=repr)
    assert cleaned(df) == expected


def test_empty_table_and_repeated_rows(spark):
    assert cleaned(spark.createDataFrame([], "doc_id long, text string")) == []
    twice = spark.createDataFrame([(1, "a line that is long enough to count")] * 2, "doc_id long, text string")
    assert [r[2] for r in cleaned(twice)] == [0, 0]


def test_main_path_stays_in_the_engine(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    out = line_dedup.remove_repeated_lines(docs)
    assert out.where(F.col("n_removed") > 0).count() > 0
    plan = out._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_sentence_with_another_word_each(spark):
    """Many lines share all but one word; only few of them are within two edits."""
    rng = np.random.default_rng(8)
    words = "every copy of this long sentence has one word that none of the others has".split()
    lines = []
    for i in range(60):
        at = int(rng.integers(len(words)))
        word = "".join(rng.choice(list("abcdefgh"), 7))
        lines += [" ".join([*words[:at], w, *words[at + 1:]]) for w in (word, word[:3] + "x" + word[4:])[:1 + i % 2]]
    rows = [(i, line) for i, line in enumerate(lines)]
    assert cleaned(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "All rights reserved.\n\nfirst"), (2, "All rights reserved.\n\nsecond\n \t\n \t"), (3, "All rights reserved!"),
            (4, "first")]
    assert cleaned(spark.createDataFrame(rows, "doc_id long, text string")) == [
        (1, 3, 0, rows[0][1]), (2, 5, 1, "\nsecond\n \t\n \t"), (3, 1, 0, rows[2][1]), (4, 1, 1, "")]


@pytest.mark.parametrize("n", [150, 600])
def test_lines_that_differ_in_a_word_form_few_pairs(spark, n):
    """Lines made up for the test: one sentence, each with another word in it."""
    rng = np.random.default_rng(n)
    words = {"".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(n)}
    rows = [(i, f"The same sentence with one other {w} in its middle.", i, i % 2 == 0) for i, w in enumerate(sorted(words))]
    lines = spark.createDataFrame(rows, "item long, line string, own long, outside boolean")
    assert line_dedup.sharing_rare_pieces(lines, 2, line_dedup.PIECE).count() < n


def test_lines_are_counted_without_sorting_them(spark, monkeypatch):
    class Planned(Exception):
        pass

    def stop(df):
        raise Planned(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(line_dedup, "cut", stop)
    with pytest.raises(Planned) as planned:
        line_dedup.remove_repeated_lines(spark.createDataFrame([(1, "a line of text")], "doc_id long, text string"))
    assert "HashAggregate" in str(planned.value) and "SortAggregate" not in str(planned.value)
