import itertools
import os

import numpy as np
import pytest

from viewtrail.llm import jobs, language_id

# Made up for the test.
WORDS = {"aa": "kotu rimo satu welo nika pado".split(), "bb": "blint dregg snorf klamp trusk grelt".split()}


def labelled(n=60):
    rng = np.random.default_rng(3)
    return [(i, " ".join(rng.choice(WORDS[lang], 30)), lang) for i, lang in enumerate(["aa", "bb"] * n)]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(spark.createDataFrame(labelled(), "doc_id long, text string, lang string"))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    scores, move, lengths = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([2, 4, 1])
    got, _ = language_id.forward_backward(scores, lengths, move)
    at = 0
    for n in lengths:
        own, expected = scores[at:at + n], np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(own[i, k] for i, k in enumerate(path))
                            + sum(move[a, b] for a, b in zip(path, path[1:])))
            expected[range(n), path] += weight
        assert np.allclose(got[at:at + n], expected / expected.sum(axis=1, keepdims=True))
        at += n


def test_words_of_mixed_text_follow_their_language(model):
    words = ["satu", "welo", "rimo", "trusk", "blint", "klamp"]
    each, _ = language_id.forward_backward(model.score_rows(words), np.array([6]), model.transitions)
    assert [model.labels[k] for k in each.argmax(axis=1)] == ["aa"] * 3 + ["bb"] * 3


def test_odd_texts(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "123 ... !", "x"), (4, "kotu satu " * 20000, "x"), (5, "trusk", "x"),
            (5, "trusk", "x"), (6, "\u00bd \u2461 \u2167", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(df, model).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (5, "bb"), (5, "bb"), (6, "und")]


def test_without_labels_everything_is_undetermined(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(df, language_id.train(df)).first().lang_pred == "und"
    assert language_id.identify(df.limit(0), language_id.train(df.limit(0))).count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 250
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
