"""Finding benchmark items inside documents, also with small edits.

An item of m characters leaks if some stretch of a document is within an edit
budget of it (5 % of its length). By the q-gram lemma such a stretch shares at
least m + 1 - q (budget + 1) of the item's q-grams, and all of them lie near
one diagonal (place in the document minus place in the item). So shared
q-grams are counted in overlapping bands of diagonals, only bands that reach
the bound are kept, and a banded alignment checks those.

Texts are compared in lower case with single spaces. Benchmark items are a
stated query set: they are sent to the tasks in blocks of bounded size.

Defined cases: null and empty texts or items match nothing, and neither do
items under ``Q`` characters; very long documents are searched whole;
repeated rows give repeated matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.tables import id_and_text, slices

Q = 12
BUDGET = 0.05
#: Characters of benchmark text that tasks hold at a time.
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 20


def characters(text: str | None) -> np.ndarray:
    """Code points of the text in lower case with single spaces."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), np.uint32)


def qgram_codes(chars: np.ndarray) -> np.ndarray:
    """Hash of each run of Q characters (Q = 8 + 4)."""
    code = chars.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    spans = {1: code}
    for n in (1, 2, 4):
        code = code[:-n] * np.uint64(0xC2B2AE3D27D4EB4F) + (code[n:] ^ (code[n:] >> np.uint64(29)))
        spans[2 * n] = code
    return spans[8][:len(chars) - Q + 1] * np.uint64(0x165667B19E3779F9) + spans[4][8:]


def budget(length: int) -> int:
    return min(int(BUDGET * length), (length + 1) // Q - 1)


def align(item: np.ndarray, region: np.ndarray, limit: int) -> tuple[int, int] | None:
    """Smallest edit distance between the item and a stretch of the region,
    and where the stretch ends. A column is a diagonal of the band, and any
    one may start the stretch."""
    outside = np.full(limit, 0xFFFFFFFF, np.uint32)  # an item may reach over the region's ends
    padded = np.concatenate([outside, region, outside])
    width = len(padded) - len(item) + 1
    place = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, char in enumerate(item):
        new = row + (padded[i:i + width] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - place) + place
    best = int(row.argmin())
    return (int(row[best]), min(len(item) + best - limit, len(region))) if row[best] <= limit else None


class Benchmark:
    """Q-gram index of a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        kept = [(i, c) for i, t in items if len(c := characters(t)) >= Q]
        self.ids = [i for i, _ in kept]
        self.texts = [c for _, c in kept]
        self.limits = np.array([budget(len(c)) for c in self.texts], np.int64)
        self.least = np.array([len(c) + 1 - Q * (e + 1) for c, e in zip(self.texts, self.limits)], np.int64)
        codes = [qgram_codes(c) for c in self.texts]
        flat = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.codes = flat[order]
        self.owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes])[order] if codes else np.zeros(0, np.int64)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.codes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """Items in the text: item id, edits, end of the match."""
        chars = characters(text)
        if len(chars) < Q or not self.texts:
            return []
        codes = qgram_codes(chars)
        at = np.flatnonzero(self.seen[codes >> np.uint64(64 - _FILTER_BITS)])
        if not len(at):
            return []
        first = np.searchsorted(self.codes, codes[at], "left")
        many = np.searchsorted(self.codes, codes[at], "right") - first
        entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner, diagonal = self.owner[entry], np.repeat(at, many) - self.place[entry]
        step = self.limits[owner] + 1
        band = diagonal // step
        keys = np.concatenate([owner, owner]) << 40 | (np.concatenate([band, band - 1]) + (1 << 39))
        keys, counts = np.unique(keys, return_counts=True)
        owner = keys >> 40
        found: dict[int, tuple[int, int]] = {}
        for key, k in zip(keys[counts >= self.least[owner]].tolist(), owner[counts >= self.least[owner]].tolist()):
            limit, item = int(self.limits[k]), self.texts[k]
            low = ((key & ((1 << 40) - 1)) - (1 << 39)) * (limit + 1)
            start = max(0, low - limit)
            region = chars[start:low + 2 * (limit + 1) + len(item) + limit]
            match = align(item, region, limit) if len(region) >= len(item) - limit else None
            if match and match[0] < found.get(k, (limit + 1, 0))[0]:
                found[k] = (match[0], start + match[1])
        return [(self.ids[k], edits, end) for k, (edits, end) in sorted(found.items())]


def find_leaks(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, edits and
    ends_at (a place in the text in lower case with single spaces)."""
    docs = id_and_text(df)
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1

    def search_block(k: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        shared = df.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(shared.value)
            for batch in slices(batches):
                found = [(i, *match) for i, text in enumerate(batch.column("text").to_pylist())
                         for match in index.search(text)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                     *(pa.array([f[c] for f in found], pa.int64()) for c in (1, 2, 3))],
                    ["doc_id", "item_id", "edits", "ends_at"])

        return docs.mapInArrow(search, "doc_id long, item_id long, edits long, ends_at long")

    return reduce(DataFrame.union, [search_block(k) for k in range(blocks)])
