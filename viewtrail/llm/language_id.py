"""Language identification of documents, also of texts that mix languages.

A linear-chain conditional random field labels every word with a language.
A word's features are its character n-grams (those at an edge are its
affixes) and its entries in per-language lexicons of frequent words; learned
transitions tie a word to its neighbours. The forward-backward algorithm
gives each word's posterior over languages, and a document's language is the
one with the largest share of the posterior mass.

The model is fitted on a bounded sample of labelled documents. Languages are
labels of whole documents, so training sequences splice segments of
different documents: the joins show the model where languages switch.

Defined cases: a null text, or one without a letter, is ``und`` with score
0; very long texts are labelled whole; without labelled documents every text
is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.tables import slices, string_column

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 15
#: Remembered words per task; beyond this the memory starts afresh.
REMEMBERED_WORDS = 300_000


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of ``^word$`` for all words at once: the feature
    buckets, and where each word's features start."""
    raw = [b"\x02" + w.encode() + b"\x03" for w in words]
    lengths = np.array([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(raw)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))  # bytes up to the word's end
    code = np.zeros(len(data), np.uint64)
    buckets, owners = [], []
    for n in range(1, max(ORDERS) + 1):
        code[:len(data) - n + 1] = code[:len(data) - n + 1] * np.uint64(257) + data[n - 1:] + np.uint64(n)
        if n in ORDERS:
            fits = left >= n
            mixed = code[fits] * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - 15)).astype(np.int64))
            owners.append(owner[fits])
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(raw))
    return buckets[order], np.concatenate([[0], np.cumsum(counts)[:-1]])


def time_major(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the sequences, longest first, and how many reach each step."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(lengths.max())
    return order, np.searchsorted(-lengths[order], -steps, "left")


def forward_backward(scores: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores`` holds the words of all sequences one after another (words x
    labels). Returns the posterior of every word's label, and its distribution
    given only the words up to it.
    """
    order, active = time_major(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    forward = np.empty_like(emit)
    state = emit[starts]
    state /= state.sum(axis=1, keepdims=True)
    forward[starts] = state
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        state = (state[:active[t]] @ move) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    post = forward.copy()
    backward = np.ones((len(lengths), scores.shape[1]), emit.dtype)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        after = starts[:n] + t + 1
        ahead = (backward[:n] * emit[after]) @ move.T
        ahead /= ahead.sum(axis=1, keepdims=True)
        backward[:n] = ahead
        post[after - 1] *= ahead
    return post / post.sum(axis=1, keepdims=True), forward


@dataclass
class LanguageModel:
    labels: list[str]
    ngrams: np.ndarray  # BUCKETS x labels
    lexicon: dict[str, np.ndarray]  # frequent word -> score by label
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    rows: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        buckets, starts = ngram_features(words)
        scores = np.add.reduceat(self.ngrams[buckets], starts)
        for i, word in enumerate(words):
            if word in self.lexicon:
                scores[i] += self.lexicon[word]
        return scores

    def score_rows(self, tokens: list[str]) -> np.ndarray:
        """Scores of each token, computing only words not met before."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.rows = {}, None
        new = list(set(tokens).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            rows = self.word_scores(new).astype(np.float32)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        return self.rows[np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))]

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        group, size = [], 0
        for text in texts:
            group.append(words_of(text))
            size += len(group[-1])
            if size > 400_000:
                yield from self._predict(group)
                group, size = [], 0
        yield from self._predict(group)

    def _predict(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        out = [(UNDETERMINED, 0.0)] * len(texts)
        full = [i for i, words in enumerate(texts) if words]
        if not full or not self.labels:
            return out
        lengths = np.array([len(texts[i]) for i in full])
        scores = self.score_rows([w for i in full for w in texts[i]])
        each, _ = forward_backward(scores, lengths, self.transitions.astype(np.float32))
        share = np.add.reduceat(each, np.cumsum(lengths) - lengths, dtype=np.float64) / lengths[:, None]
        best = share.argmax(axis=1)
        for i, k, s in zip(full, best.tolist(), share.max(axis=1).tolist()):
            out[i] = (self.labels[k], min(1.0, s))
        return out


def labelled_segments(df: DataFrame, per_language: int, words: int) -> DataFrame:
    """A bounded sample to learn from: of ``per_language`` documents of each
    language, chosen by a hash of the id, one run of ``words`` words from a
    hashed position."""
    labelled = df.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED))
    chosen = (labelled.select("doc_id", "lang")
              .withColumn("n", F.row_number().over(
                  Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("n") <= per_language).select("doc_id").distinct())
    parts = F.split(F.col("text"), r"\s+")
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.size(parts) - words, F.lit(0)) + 1)
    # The chosen ids are few by their definition, so the texts need no shuffle.
    return (labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
            .select("doc_id", "lang", F.array_join(F.slice(parts, start.cast("int") + 1, words), " ").alias("text"))
            .orderBy("doc_id", "lang", "text"))


def train(df: DataFrame, per_language: int = 300, words: int = 40, lexicon_size: int = 300,
          steps: int = 40, seed: int = 1) -> LanguageModel:
    """Fit the model on ``df`` (doc_id, text, lang).

    At most ``per_language`` documents of each language are used, with at
    most ``words`` words of each; that bounds what reaches the Spark driver.
    """
    sample = [(r.lang, words_of(r.text)) for r in labelled_segments(df, per_language, words).collect()]
    sample = [(lang, w) for lang, w in sample if w]
    labels = sorted({lang for lang, _ in sample})
    if not labels:
        return LanguageModel([], np.zeros((BUCKETS, 0)), {}, np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    n = len(labels)

    frequent = {lang: Counter(w for x, ws in sample if x == lang for w in ws) for lang in labels}
    entries = {lang: {w for w, c in frequent[lang].most_common(lexicon_size) if c > 1} for lang in labels}
    listed = {w: np.array([w in entries[lang] for lang in labels], float)
              for w in sorted(set().union(*entries.values()))}

    # Three segments to a sequence, so that most sequences switch languages.
    shuffled = [sample[i] for i in rng.permutation(len(sample))]
    sequences = [shuffled[i:i + 3] for i in range(0, len(shuffled), 3)]
    tokens = [w for seq in sequences for _, ws in seq for w in ws]
    truth = np.array([labels.index(lang) for seq in sequences for lang, ws in seq for _ in ws])
    lengths = np.array([sum(len(ws) for _, ws in seq) for seq in sequences])
    types = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
    ids = np.array([types[w] for w in tokens])
    buckets, starts = ngram_features(list(types))
    per_type = np.diff([*starts, len(buckets)])
    in_lexicon = np.array([listed.get(w, np.zeros(n)) for w in types])

    weights = {"ngrams": np.zeros((BUCKETS, n)), "lexicon": np.zeros((n, n)), "transitions": np.zeros((n, n))}
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    firsts = np.cumsum(lengths) - lengths
    inner = np.ones(len(tokens), bool)
    inner[firsts] = False  # words with a predecessor
    second = np.flatnonzero(inner)
    for step in range(1, steps + 1):
        scores = (np.add.reduceat(weights["ngrams"][buckets], starts) + in_lexicon @ weights["lexicon"])[ids]
        post, forward = forward_backward(scores, lengths, weights["transitions"])
        wrong = post.copy()
        wrong[np.arange(len(truth)), truth] -= 1
        by_type = np.stack([np.bincount(ids, wrong[:, k], len(types)) for k in range(n)], axis=1)
        spread = np.repeat(by_type, per_type, axis=0)
        grads = {"ngrams": np.stack([np.bincount(buckets, spread[:, k], BUCKETS) for k in range(n)], axis=1),
                 "lexicon": in_lexicon.T @ by_type,
                 "transitions": pair_expectation(scores, post, forward, second, weights["transitions"])}
        np.subtract.at(grads["transitions"], (truth[second - 1], truth[second]), 1)
        for k, w in weights.items():
            g = grads[k] / len(tokens) + 1e-6 * w
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(labels, weights["ngrams"], {w: row @ weights["lexicon"] for w, row in listed.items()},
                         weights["transitions"])


def pair_expectation(scores: np.ndarray, post: np.ndarray, forward: np.ndarray, second: np.ndarray,
                     transitions: np.ndarray) -> np.ndarray:
    """Expected number of moves from each label to each other one, summed
    over the words ``second`` that have a predecessor."""
    ahead = np.exp(scores - scores.max(axis=1, keepdims=True)) * post / np.maximum(forward, 1e-300)
    joint = forward[second - 1][:, :, None] * np.exp(transitions) * ahead[second][:, None, :]
    return (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the share of the text's words
    in that language. Input columns of these names are replaced."""
    df = df.drop("lang_pred", "score")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches):
            texts = string_column(batch, text_col)
            # Signs like \u00bd can stand in words, but make no language alone.
            found = [f if any(map(str.isalpha, t)) else (UNDETERMINED, 0.0) for t, f in zip(texts, own.predict(texts))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(label, f"{fields}, lang_pred string, score double")
