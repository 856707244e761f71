"""Token counts of texts under a byte-level BPE vocabulary, without ids.

Every merge turns two symbols into one, so a piece has as many tokens as it
has bytes, less its merges. The symbols of a piece form a linked list, and a
heap holds its mergeable neighbours by rank. The lowest rank is popped and
merged until no neighbours merge.

The vocabulary is a tokenizer file in JSON. Its own pre-tokenizer cuts texts
into pieces, so that characters of newer Unicode versions are cut as there.
Counts of frequent words are remembered within a task.

Defined cases: a null text counts like an empty one (no bytes, no tokens);
texts of any length are counted whole; strings of special tokens inside a text
are one token each; repeated rows give repeated results.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewtrail.llm.tables import id_and_text, slices, string_column

#: Remembered words per task; beyond this the memory starts afresh.
REMEMBERED_WORDS = 400_000
#: Marks words that can't be counted apart from the text before them.
_JOINED = 1 << 60


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Merges:
    """The merges of a vocabulary, by the numbers of their two symbols."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.number: dict[str, int] = {}
        for left, right in merges:
            for symbol in (left, right, left + right):
                self.number.setdefault(symbol, len(self.number))
        self.ranks = {self.number[left] << 32 | self.number[right]: rank for rank, (left, right) in enumerate(merges)}
        self.made = [self.number[left + right] for left, right in merges]

    def count(self, piece: str) -> int:
        """How many symbols are left of a piece when always the pair of the
        lowest rank, the leftmost first, has been merged."""
        size, ranks, made = len(piece), self.ranks, self.made
        symbols = [self.number.get(c, -1) for c in piece]
        symbols.append(-1)  # the end merges with nothing
        after, before = list(range(1, size + 2)), list(range(-1, size))
        queue = []
        for at in range(size - 1):
            rank = ranks.get(symbols[at] << 32 | symbols[at + 1])
            if rank is not None:
                queue.append(rank << 32 | at)
        heapify(queue)
        left = size
        while queue:
            top = heappop(queue)
            rank, at = top >> 32, top & 0xFFFFFFFF
            gone = after[at]
            if gone > size or ranks.get(symbols[at] << 32 | symbols[gone]) != rank:
                continue  # one of the two was merged meanwhile
            left -= 1
            symbols[at], symbols[gone] = made[rank], -1
            following = after[at] = after[gone]
            before[following] = at
            new = ranks.get(made[rank] << 32 | symbols[following])
            if new is not None:
                heappush(queue, new << 32 | at)
            previous = before[at]
            if previous >= 0:
                new = ranks.get(symbols[previous] << 32 | made[rank])
                if new is not None:
                    heappush(queue, new << 32 | previous)
        return left


class Counter:
    """Counts the tokens of texts, one vocabulary per object."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        self.merges = Merges([tuple(m if isinstance(m, list) else m.split(" ")) for m in content["model"]["merges"]])
        special = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.cut = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        self.written = {c: "".join(p for p, _ in self.cut(chr(c))) for c in range(0x250)}
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def piece(self, piece: str) -> int:
        n = self.pieces.get(piece)
        if n is None:
            n = self.pieces[piece] = self.merges.count(piece)
        return n

    def whole(self, text: str) -> int:
        """Tokens of a text that is cut into pieces as a whole."""
        return sum(self.piece(piece) for piece, _ in self.cut(text))

    def word(self, word: str) -> int:
        """Tokens of a word that stands after a space. The space belongs to
        the word, unless the word starts with white space."""
        if not word or word[0].isspace():
            return _JOINED
        if word.isalpha() and max(word) < "\u0250":  # one piece, in letters that all Unicode versions know
            return self.piece(f" {word}".translate(self.written))
        if word[-1] in ".,;:!?" and word[:-1].isalpha() and max(word) < "\u0250":
            return self.word(word[:-1]) + self.piece(word[-1])
        return self.whole(f" {word}")

    def plain(self, texts: list[str]) -> list[int]:
        """Tokens of texts without special tokens."""
        split = [text.split(" ") for text in texts]
        for word in {w for _, *words in split for w in words}.difference(self.words):
            self.words[word] = self.word(word)
        out = []
        for text, (first, *words) in zip(texts, split):
            total = sum(map(self.words.__getitem__, words))
            out.append(self.whole(text) if total >= _JOINED else total + self.whole(first))
        for memory in (self.words, self.pieces):
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        return out

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        counts = iter(self.plain([p for own in parts for p in own]))
        return [sum(next(counts) for _ in own) + len(own) - 1 for own in parts]


def count_tokens(df: DataFrame, limit: int = 512, vocabulary: str | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit, whether
    it has more than ``limit`` tokens."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        content = df.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(content.value)
        for batch in slices(batches, 500):
            totals = pa.array(counter.count(string_column(batch, "text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), totals],
                                             ["doc_id", "n_bytes", "n_tokens"])

    docs = id_and_text(df)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
