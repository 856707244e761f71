import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewtrail.llm import stages
from viewtrail.llm.tables import DOCUMENT_COLUMNS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, item int, gone string"
LINE = "this is one quite ordinary line number {} of the text"


def documents(spark):
    words = "\n".join(LINE.format(f"{i}{i}{i}{i}") for i in range(8))
    rows = [(1, words, "en"), (2, words, "en"), (3, "Une autre phrase toute simple et claire", "fr"), (4, None, None),
            (5, "", "en"), (6, "123 456", None), (7, "Une autre phrase avec des mots", None), (7, None, "fr")]
    return spark.createDataFrame([(d, t, lang, None, len(t or ""), 1, "x") for d, t, lang in rows], SCHEMA)


def test_stages_decide_and_keep_the_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = documents(spark)
    kept = stages.known_languages(spark, docs, folder)
    assert kept.columns == DOCUMENT_COLUMNS
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 7]
    lines = stages.without_repeated_lines(spark, kept, folder)
    assert lines.columns == DOCUMENT_COLUMNS
    assert sorted(r.doc_id for r in lines.collect()) == [1, 3, 7]
    single = stages.one_of_each_group(spark, docs, folder)
    assert single.columns == DOCUMENT_COLUMNS
    assert sorted(r.doc_id for r in single.collect()) == [1, 3, 4, 5, 6, 7, 7]
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    leaking = docs.withColumn("text", F.when(F.col("doc_id") == 3, "before " + item).otherwise(F.col("text")))
    clean = stages.without_benchmark_items(spark, leaking, folder)
    assert clean.columns == DOCUMENT_COLUMNS
    assert 3 not in {r.doc_id for r in clean.collect()} and clean.count() == 7
    assert {r.doc_id: r.n_tokens for r in stages.tokenized(spark, docs, folder).collect()}[5] == 0


def test_stages_accept_an_empty_table(spark, data_dir):
    empty = documents(spark).limit(0)
    for stage in (stages.known_languages, stages.without_repeated_lines, stages.one_of_each_group,
                  stages.without_benchmark_items, stages.tokenized):
        assert stage(spark, empty, os.path.join(data_dir, "sf0.001")).count() == 0


def test_languages_are_filled_in_and_unclear_texts_dropped(spark, data_dir):
    docs = documents(spark).where("text != ''")
    mixed = "quite ordinary line number autre phrase toute simple gewöhnlicher Satz über Wetter"
    german = "Ein gewöhnlicher Satz über das Wetter von heute"
    more = spark.createDataFrame([(8, mixed, None, None, len(mixed), 1, "x"), (9, german, "de", None, 1, 1, "x")], SCHEMA)
    kept = stages.known_languages(spark, docs.union(more), os.path.join(data_dir, "sf0.001"))
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "en", 3: "fr", 7: "fr", 9: "de"}


def test_missing_and_repeated_ids(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    other = "nothing of this sentence stands in any of the other texts here"
    texts = [(None, LINE), (None, other), (1, LINE), (1, "a text that is all its own\n" + LINE), (2, item), (None, item)]
    docs = spark.createDataFrame([(d, t, "en", str(i), len(t), 1, "x") for i, (d, t) in enumerate(texts)], SCHEMA)

    def sources(stage):
        return sorted(r.source for r in stage(spark, docs, folder).collect())

    assert sources(stages.without_repeated_lines) == ["0", "1", "3", "5"]
    assert sources(stages.one_of_each_group) == ["0", "1", "3", "5"]
    assert sources(stages.without_benchmark_items) == ["0", "1", "2", "3"]


def shuffled(spark):
    """Size of each shuffle file there is."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {p: p.stat().st_size for folder in disk.localDirsString() for p in Path(folder).rglob("shuffle_*.data")}


@pytest.mark.parametrize("stage", [stages.without_repeated_lines, stages.one_of_each_group, stages.without_benchmark_items])
def test_texts_without_a_match_are_not_shuffled(spark, data_dir, scratch, stage):
    """Texts of random letters, made up for the test; one in 60 has a copy."""
    rng = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ       "))
    texts = ["\n".join("".join(rng.choice(letters, 2500)) for _ in range(8)) for _ in range(240)]
    rows = [(i, t, "en", "x", len(t)) for i, t in enumerate(texts + texts[:4])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for it
    try:
        before = shuffled(spark)
        kept = stage(spark, spark.read.parquet(f"{scratch}/docs"), os.path.join(data_dir, "sf0.001")).collect()
        written = sum(size for p, size in shuffled(spark).items() if p not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(kept) == (244 if stage is stages.without_benchmark_items else 240)
    assert written < sum(map(len, texts)) / 3


def test_long_texts_reach_python_a_thousand_at_a_time(spark, data_dir):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 10000)
    try:
        stages.tokenized(spark, documents(spark), data_dir)
        sizes = spark.range(2500, numPartitions=1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()
        assert [r.n for r in sizes] == [1000, 1000, 500]
    finally:
        spark.conf.set(name, before)
