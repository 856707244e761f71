import hashlib
import os
import re

import numpy as np
import pytest

from viewtrail.llm import jobs, personal_data

# Every name, address and number here is made up for the test.
TEXTS = [None, "", "mail a.b+c@d-e.example.com, or @x.y@z.w and x@a.b@c.d", "1.2.3.4.5.6.7.8 300.1.1.1 0255.1.1.1 1.2.3",
         "4111 1111 1111 1111 and 4111-1111-1111-1112 12345678901234567890", "+1 (017) 555-7713 +12 +49 30 123456 7 +",
         "é🙂 a@b.cd é 10.0.0.1", "a" * 100000 + "@" + "b" * 100000 + " " + "9" * 100000 + ".", "a@b" * 20 + ".c"]


def literal_spans(text):
    """The patterns as written, each over the whole text."""
    def number(t):
        return re.sub("[^0-9]", "", t)

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(number(m[0])) <= 19 and personal_data.luhn(number(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(number(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(i, "the quick brown fox jumps over the lazy dog and runs home " * 3) for i in range(5)]
    return personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))


def test_luhn():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_patterns_equal_their_literal_form():
    rng = np.random.default_rng(7)
    texts = [t or "" for t in TEXTS if t is None or len(t) < 1000]
    texts += ["".join(rng.choice(list("ab@@..19+ -("), 60)) for _ in range(3000)]
    for text in texts:
        assert personal_data.pattern_spans(text) == literal_spans(text)


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    tagger = personal_data.Tagger.random(rng)
    windows, truth = rng.integers(0, personal_data.N_CLASSES, (2, 5)), rng.integers(0, personal_data.TAGS, (2, 5))

    def loss():
        scores = tagger.features(windows) @ tagger.output
        total = 0.0
        for s, tags in zip(scores, truth):
            ways = s[0]
            for row in s[1:]:
                ways = np.log(np.exp(ways[:, None] + tagger.transitions).sum(axis=0)) + row
            total += np.log(np.exp(ways).sum()) - s[range(5), tags].sum() - tagger.transitions[tags[:-1], tags[1:]].sum()
        return total / windows.size

    for weights, gradient in zip([tagger.inputs, tagger.recurrent, tagger.output, tagger.transitions],
                                 tagger.gradients(windows, truth)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = weights[at]
        weights[at] = kept + 1e-5
        above = loss()
        weights[at] = kept - 1e-5
        assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-5
        weights[at] = kept


def test_model_finds_values_it_has_not_seen(tagger):
    rng = np.random.default_rng(99)
    hits = total = wrong = 0
    for i in range(400):
        kind = ("", *personal_data.KINDS)[i % 5]
        value = personal_data.invented_value(kind, ["river", "stone"], rng)
        text = f"some words before {value} and after"
        found = personal_data.model_spans([text], tagger)[0]
        if kind:
            total += 1
            hits += (kind, 18, 18 + len(value)) in found
        else:
            wrong += bool(found)
    assert hits >= 0.85 * total and wrong <= 4


def test_odd_texts_keep_their_pattern_spans(spark, tagger):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, base int")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(df, tagger).collect()}
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in rows[i].base] == personal_data.pattern_spans(text or "")
        for s in rows[i].added:
            assert all(s.end <= b.start or s.start >= b.end for b in rows[i].base)
    assert personal_data.find_personal_data(df.limit(0), tagger).count() == 0


def test_corpus_digests(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in jobs.documents_personal_data(spark, folder).collect():
        base = literal_spans(texts[r.doc_id])
        written = [":".join(map(str, s)) for s in base]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in base) for k in personal_data.KINDS]
        assert set(written) <= set(r.spans.split(","))
