import os

import numpy as np
from tokenizers import Tokenizer

from viewtrail.llm import jobs, token_counts

# Made up for the test: odd spacing, special strings, long runs, many scripts.
TEXTS = [None, "", " ", "  ", "\n\n  x", "a  b", "a \n b", "it's 12345 o'clock,  isn't it?\t\x1c\x1d \x85ok", "l'été, déjà!",
         "<|endoftext|>", "a<|endoftext|> b <|endoftext|><|endoftext|>", "<|endoftext", "Çéñß 漢字かな 🙂🙂 ՘꟎ x՘",
         "    indented\r\n\r\ntext   ", "abababababab" * 300, "zzzzzzzz" * 5000, "the cat " * 4000, "a 　 b", "word, word. word!? 'll"]


def expected(texts):
    own = Tokenizer.from_file(token_counts.default_vocabulary())
    return [len(e.ids) for e in own.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + TEXTS[:3])], "doc_id long, text string, n_tokens string")
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(df, limit=100).collect()}
    texts = TEXTS + TEXTS[:3]
    assert got == {(i, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(texts, expected(texts)))}
    assert token_counts.count_tokens(df.limit(0)).count() == 0


def test_merging_equals_the_library_on_random_pieces(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 50)
    with open(token_counts.default_vocabulary(), encoding="utf-8") as f:
        counter = token_counts.Counter(f.read())
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("aeinrsth é."), rng.integers(1, 60))) for _ in range(3000)]
    assert [n for i in range(0, 3000, 100) for n in counter.count(texts[i:i + 100])] == expected(texts)


def test_corpus_equals_the_library(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r.n_tokens for r in jobs.token_counts_of_documents(spark, folder).collect()}
    assert got == dict(zip([d.doc_id for d in docs], expected([d.text for d in docs])))
