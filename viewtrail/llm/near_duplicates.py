"""Near-duplicate documents, by weighted MinHash signatures made of darts.

A document is a weighted set: its runs of five words, each weighted by how
often it occurs. An element owns a region as wide as its weight. Hashed darts
fall on the regions, the same for every document that has the element; each
dart has a rank and belongs to one coordinate of the signature, where the
dart of the lowest rank stays. Two documents agree in a coordinate with
probability equal to their weighted Jaccard similarity. A document needs
about k log k darts in all, not k for every element.

Bands of coordinates are the buckets in which similar texts meet; a link
between two texts is checked exactly, and groups are the connected
components of the links. Equal texts are one item from the start.

Defined cases: texts under five words are one element; null texts and texts
without words are similar to nothing, so each such document is its own
group; very long texts are used whole; rows repeating a doc_id are grouped
like other documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.key_filter import may_match
from viewtrail.llm.linking import group_similar, shared_buckets
from viewtrail.llm.tables import cut, drop, id_and_text, slices
from viewtrail.llm.windows import WordHashes, mix, starts_inside, window_hashes, word_groups

BANDS, ROWS = 48, 10
SHINGLE = 5
#: Texts signed at once. Even a short text takes thousands of darts.
SIGNED_TEXTS = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Cumulative probabilities of the number of darts on a unit of area.
_DARTS = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Signatures of many weighted sets.

    ``elements`` (hashes) and ``weights`` (above 0) list the sets one after
    another, ``counts`` has each set's number of elements (at least 1).
    Returns sets x k values. A region is cut into strips of width 1, and the
    ranks into cells of length 1; each strip and cell has its own darts.
    """
    signature = np.full((len(counts), k), np.iinfo(np.uint64).max, np.uint64)
    strips = np.ceil(weights).astype(np.int64)
    of_strip = np.repeat(np.arange(len(elements)), strips)
    level = np.arange(len(of_strip)) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.minimum(weights[of_strip] - level, 1.0)
    strip = mix(elements[of_strip] + level.astype(np.uint64) * _STEP)
    owner = np.repeat(np.arange(len(counts)), counts)[of_strip]
    total = np.bincount(owner, width, len(counts))
    needed = np.ceil((k * np.log(k) + 2 * k) / total).astype(np.int64)
    done = np.zeros(len(counts), np.int64)
    while len(owner):
        cells = (needed - done)[owner]
        at = np.repeat(np.arange(len(owner)), cells)
        cell = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells) + done[owner][at]
        area = mix(strip[at] ^ mix(cell.astype(np.uint64) + _STEP))
        darts = np.searchsorted(_DARTS, (area >> np.uint64(11)) * 2.0 ** -53)
        which = np.repeat(np.arange(len(at)), darts)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(area[which] + (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
        place = mix(dart ^ _STEP)
        keep = (place >> np.uint64(32)) * 2.0 ** -32 < width[at][which]
        coordinate = (place & np.uint64(0xFFFFFFFF)) % np.uint64(k)
        # Rank in the upper bits; the lower ones tell darts apart.
        value = (cell[which].astype(np.uint64) << np.uint64(48)) | (dart >> np.uint64(16))
        np.minimum.at(signature.reshape(-1), (owner[at][which] * k + coordinate.astype(np.int64))[keep], value[keep])
        missing = (signature == np.iinfo(np.uint64).max).any(axis=1)
        done, needed = needed, np.where(missing, 2 * needed, needed)
        left = missing[owner]
        owner, strip, width = owner[left], strip[left], width[left]
    return signature


def text_signatures(elements: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``dart_signatures`` of any number of texts, a few at a time: the darts
    of many short texts would take far more memory than the texts."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    parts = []
    for first in range(0, len(counts), SIGNED_TEXTS):
        some = counts[first:first + SIGNED_TEXTS]
        here = slice(ends[first], ends[first + len(some)])
        parts.append(dart_signatures(elements[here], weights[here], some, BANDS * ROWS))
    return np.concatenate(parts)


def shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of joined texts, how often each occurs,
    and each text's number of them."""
    inside = starts_inside(lengths, SHINGLE)
    hashes = np.zeros(len(words), np.uint64)
    every = window_hashes(words, SHINGLE)
    hashes[:len(every)] = every
    ends = np.cumsum(lengths)
    for i in np.flatnonzero((lengths > 0) & (lengths < SHINGLE)).tolist():
        first = ends[i] - lengths[i]
        hashes[first] = window_hashes(words[first:ends[i]], int(lengths[i]))[0]
        inside[first] = True
    owner = np.repeat(np.arange(len(lengths)), lengths)[inside]
    hashes = hashes[inside]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (hashes[1:] != hashes[:-1])])[:len(owner)])
    return hashes[new], np.diff([*new, len(owner)]).astype(float), np.bincount(owner[new], minlength=len(lengths))


def text_bands(texts: DataFrame) -> DataFrame:
    """``texts`` (item, text) as item, bands: the hash of every band."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in slices(batches):
            for first, words, lengths in word_groups(batch.column("text").to_pylist(), memory, 200_000):
                elements, weights, counts = shingles(words, lengths)
                full = np.flatnonzero(counts)
                if not len(full):
                    continue
                signature = text_signatures(elements, weights, counts[full])
                bands = np.full((len(full), BANDS), 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * _STEP + signature[:, row::ROWS])
                flat = pa.array(bands.reshape(-1).view(np.int64))
                offsets = pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(full + first)), pa.ListArray.from_arrays(offsets, flat)],
                    ["item", "bands"])

    return texts.mapInArrow(sign, "item long, bands array<long>")


class ShingleSets(dict):
    """Distinct runs of five words of each text, and how often each occurs."""

    def __init__(self, memory: WordHashes):
        super().__init__()
        self.memory = memory

    def __missing__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        words = self.memory.of(text.encode().split())
        value = self[text] = shingles(words, np.array([len(words)]))[:2]
        return value


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("item").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("item").alias("b"), F.col("text").alias("text_b")), "b"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose texts have a weighted Jaccard similarity of at
    least ``threshold``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in slices(batches):
            keep = []
            sets = ShingleSets(memory)
            for x, y in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                (hx, wx), (hy, wy) = sets[x], sets[y]
                _, ix, iy = np.intersect1d(hx, hy, assume_unique=True, return_indices=True)
                common = np.minimum(wx[ix], wy[iy]).sum()
                keep.append(bool(common >= threshold * (wx.sum() + wy.sum() - common)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_texts(pairs, texts).mapInArrow(compare, "a long, b long")


def differences(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """For pairs (a, b) the elements that only one of the two texts has, a
    repeated run being as many elements: a, b, size_a, size_b, elements."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in slices(batches, 500):
            sets = ShingleSets(memory)
            sizes_a, sizes_b, found = [], [], []
            for x, y in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                (hx, wx), (hy, wy) = sets[x], sets[y]
                every = np.union1d(hx, hy)
                uses = np.zeros((2, len(every)), np.int64)
                uses[0, np.searchsorted(every, hx)] = wx
                uses[1, np.searchsorted(every, hy)] = wy
                low, more = uses.min(axis=0), np.abs(uses[0] - uses[1])
                nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + np.repeat(low, more)
                found.append(mix(np.repeat(every, more) + nth.astype(np.uint64) * _STEP).view(np.int64))
                sizes_a.append(int(wx.sum()))
                sizes_b.append(int(wy.sum()))
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            elements = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(sizes_a, pa.int64()),
                                              pa.array(sizes_b, pa.int64()), elements],
                                             ["a", "b", "size_a", "size_b", "elements"])

    return with_texts(pairs, texts).mapInArrow(compare, "a long, b long, size_a long, size_b long, elements array<long>")


def differing_alike(items: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of ``items`` (item, leader, own, outside) that may be
    similar, among them every similar pair with one leader of which one text
    is outside.

    Texts that resemble one leader share most of their elements, so these tell
    nothing. But two similar texts must differ from the leader in the same
    way. With n elements in a text, of which or of the leader's d are not in
    both, and r = (1 - threshold) / (1 + threshold), similar texts x and y have
    at least (d_x + d_y - r (n_x + n_y)) / 2 such differences in common. This
    is above 0 if x isn't similar to the leader. So the differences are put in
    order, rare ones first, and the first common one must come early enough.
    """
    ratio = (1 - threshold) / (1 + threshold)
    items = items.groupBy("leader", "item", "own").agg(F.max("outside").alias("outside"))
    told = differences(items.select(F.col("item").alias("a"), F.col("leader").alias("b")), texts)
    excess = F.size("elements") - ratio * F.col("size_a")
    each = cut(told.select(F.col("a").alias("item"), F.col("b").alias("leader"), excess.alias("excess"),
                           (ratio * F.col("size_b")).alias("slack"), F.explode("elements").alias("element"))
               .join(items, ["leader", "item"]))
    uses = each.groupBy("leader", "element").agg(F.count("*").alias("uses"))
    order = Window.partitionBy("leader", "item").orderBy(F.desc("uses"), "element")
    placed = (each.join(uses, ["leader", "element"]).withColumn("left", F.row_number().over(order) + 1e-6)
              .where("uses > 1"))
    x = (placed.where(F.col("outside") & (F.col("left") >= (F.col("excess") - F.col("slack")) / 2))
         .select("leader", "element", F.col("item").alias("x"), F.col("own").alias("x_own"),
                 F.col("excess").alias("x_excess"), F.col("left").alias("x_left")))
    return (placed.where(F.col("left") >= (F.col("excess") + F.col("slack")) / 2).join(x, ["leader", "element"])
            .where((F.col("own") != F.col("x_own")) & (~F.col("outside") | (F.col("item") < F.col("x")))
                   & (F.least("left", "x_left") >= (F.col("excess") + F.col("x_excess")) / 2))
            .select(F.least("item", "x").alias("a"), F.greatest("item", "x").alias("b")).distinct())


def near_duplicate_groups(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group of every document: doc_id, item (a hash of its text) and
    group_id, the smallest doc_id among documents linked by similar texts."""
    docs = id_and_text(df).withColumn("item", F.xxhash64("text"))
    bands = cut(text_bands(docs.select("item", "text")).dropDuplicates(["item"]))
    worded = cut(bands.select("item", F.lit(True).alias("has_words")))
    members = cut(shared_buckets(bands.select("item", F.explode(F.array_distinct("bands")).alias("bucket"))))
    items = members.select("item").distinct()
    texts = cut(may_match(docs.select("item", "text"), items, "item").join(items, "item", "left_semi")
                .dropDuplicates(["item"]))
    groups = group_similar(members, lambda pairs: similar_pairs(pairs, texts, threshold),
                           lambda unsure, leaders: differing_alike(unsure.join(leaders, "bucket"), texts, threshold))
    drop(bands, members, texts)
    placed = (docs.select("doc_id", "item").join(worded, "item", "left")
              .join(groups, "item", "left").withColumn("group", F.coalesce("group", "item")))
    least = placed.where("has_words").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (placed.join(least, "group", "left")
            .select("doc_id", "item", F.when(F.col("has_words"), F.col("least")).otherwise(F.col("doc_id"))
                    .alias("group_id")))
