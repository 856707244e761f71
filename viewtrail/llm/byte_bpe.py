"""Byte-level BPE: texts to token ids and back.

The vocabulary is a file of ranks (base64 token, rank per line); a token's
rank is both its merge priority and its id. A text is cut into pieces by a
split pattern and every piece is merged on its own, lowest rank first.

Pieces are not merged one by one. All distinct new pieces of a batch are
laid out in one array of symbols with an inverted index from merge rank to
the positions where that merge applies. The merges are then replayed in rank
order over all pieces at once; a merge touches only its two neighbours'
index entries. Finished words are remembered, so frequent ones are merged
once per task.

Defined cases: a null text encodes like an empty one (no tokens); texts of
any length are encoded whole; repeated rows give repeated results; special
tokens' strings are ordinary text.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.tables import slices, string_column

# Split pattern of the rank files. \s of the vocabulary's own library is the
# Unicode property White_Space, which Python's \s exceeds.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Characters encoded at once.
GROUP_CHARS = 2_500_000
#: Remembered chunks per task; beyond this the memory starts afresh.
REMEMBERED_CHUNKS = 350_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


class Merges:
    """The mergeable pairs of a vocabulary, and how to apply them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(self.pairs), np.int64)
        self.values = np.array([self.pairs[k] for k in self.keys.tolist()], np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which each pair of ids merges, -1 where it doesn't; an id
        of -1 merges with nothing."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], -1)

    def merge_one(self, piece: bytes) -> list[int]:
        """Merge a single piece: always the lowest rank, leftmost first."""
        ids = [*self.byte_ids[list(piece)].tolist(), -1]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and ids[after[at]] >= 0:
                rank = self.pairs.get(ids[at] << 32 | ids[after[at]])
                if rank is not None:
                    heappush(queue, (rank, at))

        for at in range(len(piece)):
            offer(at)
        while queue:
            rank, at = heappop(queue)
            if ids[at] < 0 or ids[after[at]] < 0 or self.pairs.get(ids[at] << 32 | ids[after[at]]) != rank:
                continue
            gone = after[at]
            ids[at], ids[gone] = rank, -1
            after[at] = after[gone]
            before[after[gone]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece (four bytes each), by replaying the merges over all.

        A merge can create a pair of a rank not above its own; the order
        within that piece then differs from the order over all pieces, and
        the piece is merged again by itself.
        """
        if not pieces:
            return []
        lengths = np.array([len(p) for p in pieces])
        starts = np.concatenate([[1], 1 + np.cumsum(lengths + 1)])  # a boundary before every piece
        ids = np.full(starts[-1], -1, np.int64)
        inside = np.ones(len(ids), bool)
        inside[starts - 1] = False
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(ranks: np.ndarray, places: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
                rank = int(ranks[a])
                if rank in index:
                    index[rank].append(places[a:b])
                else:
                    index[rank] = [places[a:b]]
                    heappush(queue, rank)

        ranks = self.rank(ids[:-1], ids[1:])
        if (ranks >= 0).any():
            add(ranks[ranks >= 0], np.flatnonzero(ranks >= 0))
        alone: set[int] = set()
        while queue:
            rank = heappop(queue)
            found = index.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[self.rank(ids[at], ids[after[at]]) == rank]
            if not len(at):
                continue
            gone = after[at]
            if (chained := gone[:-1] == at[1:]).any():  # as in "aaaa": every other pair, from the left
                place = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.concatenate([[True], ~chained]), place, 0))
                at = at[(place - first) % 2 == 0]
                gone = after[at]
            ids[at], ids[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([before[at], at])
            new = self.rank(ids[touched], ids[after[touched]])
            if ((new >= 0) & (new <= rank)).any():
                early = touched[(new >= 0) & (new <= rank)]
                alone.update((np.searchsorted(starts, early, "right") - 1).tolist())
            if (new > rank).any():
                add(new[new > rank], touched[new > rank])
        kept = np.flatnonzero(ids >= 0)
        coded = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.searchsorted(kept, starts[1:])).tolist()
        out = [coded[a:b] for a, b in zip([0, *ends], ends)]
        for k in alone:
            out[k] = np.array(self.merge_one(pieces[k]), "<u4").tobytes()
        return out


class Encoder:
    """Encodes batches of texts to little-endian unsigned 32-bit ids.

    The pattern never joins a space to what stands before it, except inside
    a run of white space. So a text is first cut before its spaces into
    chunks, whose ids are remembered; only new chunks meet the pattern.
    Texts where a space has white space on both sides are cut by the pattern.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merges = Merges(ranks)
        self.split = regex.compile(PATTERN).findall
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.spaced: set[str] = set()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """One bytes object per text, memory bounded by a group of texts. Groups
        are about equally large: a small one left over takes nearly as many merges."""
        size = sum(map(len, texts))
        most = max(1, size / max(1, math.ceil(size / GROUP_CHARS)))
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= most:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self.later) + len(self.first) > REMEMBERED_CHUNKS:
            self.first, self.later, self.spaced = {}, {}, set()
        split = [t.split(" ") for t in texts]
        later = {c for chunks in split for c in chunks[1:]}.difference(self.later)
        self.spaced.update(c for c in later if not c or c[0].isspace())
        whole = [not self.spaced.isdisjoint(chunks[1:]) for chunks in split]
        first = {t if w else chunks[0] for t, chunks, w in zip(texts, split, whole)}.difference(self.first)
        cut = [(self.later, c, self.split(" " + c)) for c in later]
        cut += [(self.first, c, self.split(c)) for c in first]

        tokens = {p: None for _, _, pieces in cut for p in pieces}
        raw = {p: p.encode() for p in tokens}
        unknown = [p for p, b in raw.items() if b not in self.ranks]
        merged = dict(zip(unknown, self.merges.replay([raw[p] for p in unknown])))
        for p, b in raw.items():
            tokens[p] = merged[p] if p in merged else self.ranks[b].to_bytes(4, "little")
        for memory, chunk, pieces in cut:
            memory[chunk] = b"".join([tokens[p] for p in pieces])
        out = [self.first[t] if w else b"".join([self.first[chunks[0]], *map(self.later.__getitem__, chunks[1:])])
               for t, chunks, w in zip(texts, split, whole)]
        for t, w in zip(texts, whole):
            if w:
                self.first.pop(t, None)
        return out


def encode_texts(df: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """``df`` with ``token_ids``: the text's ids, binary, four bytes each
    (little-endian). An input column of that name is replaced."""
    with open(vocabulary or default_vocabulary(), "rb") as f:
        content = df.sparkSession.sparkContext.broadcast(f.read())
    df = df.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(parse_ranks(content.value))
        for batch in slices(batches):
            ids = pa.array(encoder.encode(string_column(batch, text_col)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(encode, f"{fields}, token_ids binary")


def decode_ids(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``df`` with ``decoded``: the bytes that ``token_ids`` stand for."""
    with open(vocabulary or default_vocabulary(), "rb") as f:
        content = df.sparkSession.sparkContext.broadcast(f.read())
    df = df.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in parse_ranks(content.value).items()}
        for batch in slices(batches):
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(decode, f"{fields}, decoded binary")


def round_trip_digests(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids and of the bytes
    decoded from them, to compare runs and prove the round trip."""
    coded = decode_ids(encode_texts(df.select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
