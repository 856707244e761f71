"""Removal of passages that documents repeat word for word.

A passage is repeated if ``length`` consecutive words also start in a
document with a smaller id. Comparing every window of that length would
shuffle the whole corpus several times over, so windows grow level by level:

1. Short windows, under half the length. Of the short windows inside each
   long one, only the one with the smallest hash is looked at. Equal long
   windows choose equal short ones, so no repeat is lost, and about one word
   in four starts a chosen window.
2. Only where a chosen window occurs in several documents are the long
   windows around it formed and compared. What survives is a repeat.

The first level is by far the largest, so its rows hold a hash and a document id
only; the places are found again in the few documents that go on.

Frequent passages are reduced to their smallest document id before the
shuffle, and adaptive execution splits the joins on them.

Defined cases: null and empty texts have no words; texts are never cut;
repeated rows of one document never remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.tables import cut, drop, id_and_text, slices
from viewtrail.llm.windows import WordHashes, starts_inside, window_hashes, word_groups


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width`` values, by doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def chosen_windows(words: np.ndarray, lengths: np.ndarray, short: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short windows that some long window chooses, and where
    they start."""
    hashes, width = window_hashes(words, short), length - short + 1
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    least[~starts_inside(lengths, length)[:len(least)]] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero((sliding(padded, width, np.maximum) == hashes) & (hashes > 0))
    return hashes[at], at


def repeated_passages(df: DataFrame, length: int = 13) -> DataFrame:
    """Per document and distinct text, the starts of windows to remove:
    doc_id, version (a hash of the text), starts (array of word positions)."""
    short = max(1, length // 2)
    docs = df.withColumn("version", F.xxhash64("text"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in slices(batches):
            for first, words, lengths in word_groups(batch.column("text").to_pylist(), memory):
                found, at = chosen_windows(words, lengths, short, length)
                rows = pa.array(np.searchsorted(np.cumsum(lengths), at, "right") + first)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch.column("doc_id").take(rows)],
                                                 ["hash", "doc_id"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in slices(batches):
            alive = batch.column("alive")
            for first, words, lengths in word_groups(batch.column("text").to_pylist(), memory):
                offsets = np.cumsum(lengths) - lengths
                found, at = chosen_windows(words, lengths, short, length)
                owner = np.searchsorted(np.cumsum(lengths), at, "right")
                around = np.zeros(len(words) + length, np.int64)
                edges = np.searchsorted(owner, np.arange(len(lengths) + 1)).tolist()
                for i, offset in enumerate(offsets.tolist()):
                    own = slice(edges[i], edges[i + 1])
                    places = at[own][np.isin(found[own].view(np.int64), alive[first + i].values.to_numpy())]
                    np.add.at(around, np.maximum(places - (length - short), offset), 1)
                    np.add.at(around, places + 1, -1)
                at = np.flatnonzero((np.cumsum(around)[:len(words)] > 0) & starts_inside(lengths, length))
                row = np.searchsorted(np.cumsum(lengths), at, "right")
                rows = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window_hashes(words, length)[at].view(np.int64)), batch.column("doc_id").take(rows),
                     batch.column("version").take(rows), pa.array((at - offsets[row]).astype(np.int32))],
                    ["hash", "doc_id", "version", "at"])

    chosen = docs.select("doc_id", "text").mapInArrow(choose, "hash long, doc_id long")
    repeated = (chosen.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                .where("least < most").select("hash"))
    alive = cut(chosen.join(repeated, "hash", "left_semi").groupBy("doc_id").agg(F.collect_set("hash").alias("alive")))
    windows = cut(docs.join(alive, "doc_id").mapInArrow(extend, "hash long, doc_id long, version long, at int"))
    drop(alive)
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("least"))
    starts = cut(windows.join(first, "hash").where("doc_id > least")
                 .groupBy("doc_id", "version").agg(F.collect_set("at").alias("starts")))
    drop(windows)
    return starts


def remove_repeats(df: DataFrame, length: int = 13) -> DataFrame:
    """Every document without its repeated passages.

    Returns doc_id, n_words, n_removed and ``kept``, the remaining words
    joined by single spaces.
    """
    docs = id_and_text(df)
    found = (docs.withColumn("version", F.xxhash64("text"))
             .join(repeated_passages(docs, length), ["doc_id", "version"], "left"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if starts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.array(starts) + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (found.select("doc_id", "text", "starts")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))
