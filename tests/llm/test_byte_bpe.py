import hashlib
import os

import numpy as np
import tiktoken

from viewtrail.llm import byte_bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made up for the test: odd spacing, repeated letters, mixed scripts, markup.
TEXTS = [None, "", " ", "\n\n  x", "aaaaaaaaaaaaaaa", "it's 12345 o'clock,  isn't it?\t\x1c\x1d \x85ok",
         "Çéñß 漢字かな 🙂🙂 <|endoftext|>", "    indented\r\n\r\ntext   ", "abababababab" * 300,
         "zzzzzzzz" * 5000, "the cat " * 4000, "the cat",
         "a  b", "a   b", "a \n b", "a\n b \n", " a", "a ", "a \u3000 b", "x \n\ny", "one\t two", "x " * 50 + " y"]


def reference(vocabulary):
    with open(vocabulary, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    own = reference(byte_bpe.default_vocabulary())
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = byte_bpe.round_trip_digests(df).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        text = TEXTS[row.doc_id] or ""
        ids = own.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_corpus_equals_tiktoken(spark, data_dir):
    own = reference(byte_bpe.default_vocabulary())
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = byte_bpe.encode_texts(docs).select("text", "token_ids").collect()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == own.encode_ordinary(row.text or "")


def test_replay_equals_merging_each_piece():
    with open(byte_bpe.default_vocabulary(), "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    rng = np.random.default_rng(5)
    pieces = [bytes(rng.choice(list(b"aeinrst h"), rng.integers(1, 25)).tolist()) for _ in range(3000)]
    merges = byte_bpe.Merges(ranks)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in merges.replay(pieces)] == [merges.merge_one(p) for p in pieces]


def test_empty_table_and_clashing_column(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert byte_bpe.encode_texts(empty).columns == ["doc_id", "text", "token_ids"]
    assert byte_bpe.round_trip_digests(empty).count() == 0


def test_groups_of_texts_are_equally_large():
    encoder, sizes = byte_bpe.Encoder.__new__(byte_bpe.Encoder), []
    encoder._encode_group = lambda texts: sizes.append(sum(map(len, texts))) or [b""] * len(texts)
    assert len(list(encoder.encode(["x" * 3200] * 1000))) == 1000
    assert len(sizes) == 2 and max(sizes) < 1_700_000
