"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual form. A character-level
model finds more: numbers that fail a checksum because a digit is mistyped,
phone numbers without a country code, addresses with stray spaces. It is a
bidirectional LSTM whose outputs score the tags of a linear-chain CRF, with
numpy alone, trained on spans written into pieces of the corpus.

A text is read in overlapping windows. A span counts if some window holds it
entirely with room at both edges; spans of all windows are then reconciled
over the whole text: patterns first, then longer spans before shorter ones.
Every kind needs a digit or an @ sign, so windows with neither can only yield
spans that are rejected, and they are passed over.

Defined cases: a null text is empty and has no spans; texts of any length are
read whole; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.language_id import forward_backward, pair_expectation
from viewtrail.llm.tables import id_and_text, slices

KINDS = ("email", "ip", "card", "phone")
# What follows the name in an e-mail address; the name is read backwards from
# the @ sign, which keeps very long words linear.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
EMAIL_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NEEDED = re.compile(r"[0-9@]")
WINDOW, STRIDE = 96, 48
HIDDEN = 12
#: Tags: 0 outside, then for each kind its first and its further characters.
TAGS = 1 + 2 * len(KINDS)
_CLASSES = "@.-+() \n_%/:=\"',"
N_CLASSES = len(_CLASSES) + 5


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(number: str) -> bool:
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in double) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[str, int, int]]:
    free = 0
    for m in EMAIL_HOST.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < m.start():
            free = m.end()
            yield "email", start, free


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by start, then kind."""
    found = []
    if "@" in text:
        found += email_spans(text)
    if NEEDED.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text)
                  if 12 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def acceptable(kind: str, text: str) -> bool:
    """What a span of the model must look like at least."""
    n = len(digits(text))
    return {"email": re.fullmatch(r"\S+ ?@ ?[^\s@]+\.[^\s@]+", text) is not None,
            "ip": re.fullmatch(r"[0-9]{1,3}( ?\. ?[0-9]{1,3}){3}", text) is not None,
            "card": 12 <= n <= 19 and re.fullmatch(r"[0-9][0-9 -]+[0-9]", text) is not None,
            "phone": 9 <= n <= 15 and re.fullmatch(r"[+(0-9][0-9 ().-]+[0-9]", text) is not None}[kind]


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(128, N_CLASSES - 2, np.int8)
    for i, c in enumerate(_CLASSES):
        table[ord(c)] = i
    table[48:58], table[65:91], table[97:123] = len(_CLASSES), len(_CLASSES) + 1, len(_CLASSES) + 2
    return np.where(codes < 128, table[np.minimum(codes, 127)], len(_CLASSES) + 2).astype(np.int8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Tagger:
    """Weights of the network; one LSTM for each direction."""

    inputs: np.ndarray  # 2 x classes x 4 hidden
    recurrent: np.ndarray  # 2 x hidden x 4 hidden
    output: np.ndarray  # 2 hidden + 1 x tags
    transitions: np.ndarray  # tags x tags

    @classmethod
    def random(cls, rng: np.random.Generator) -> Tagger:
        inputs = rng.normal(0, 0.3, (2, N_CLASSES, 4 * HIDDEN))
        inputs[:, :, HIDDEN:2 * HIDDEN] += 1  # remember by default
        return cls(inputs, rng.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)),
                   rng.normal(0, 0.2, (2 * HIDDEN + 1, TAGS)), np.zeros((TAGS, TAGS)))

    def run(self, windows: np.ndarray, direction: int, memory: list | None = None) -> np.ndarray:
        """States of one direction for all windows (windows x places x hidden)."""
        n, length = windows.shape
        state = cell = np.zeros((n, HIDDEN))
        out = np.empty((n, length, HIDDEN))
        for t in range(length) if direction == 0 else range(length - 1, -1, -1):
            z = self.inputs[direction][windows[:, t]] + state @ self.recurrent[direction]
            gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            enter, keep, show = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before, previous = cell, state
            cell = keep * cell + enter * new
            state = show * np.tanh(cell)
            out[:, t] = state
            if memory is not None:
                memory.append((t, enter, keep, show, new, before, cell, previous))
        return out

    def features(self, windows: np.ndarray, memory: tuple[list, list] | None = None) -> np.ndarray:
        sides = [self.run(windows, d, memory[d] if memory else None) for d in (0, 1)]
        return np.concatenate([*sides, np.ones((*windows.shape, 1))], axis=2)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """Best tags of each window (Viterbi)."""
        scores = self.features(windows) @ self.output
        best, back = scores[:, 0], []
        for t in range(1, windows.shape[1]):
            ways = best[:, :, None] + self.transitions[None]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(windows)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the CRF's negative log-likelihood for each character."""
        n, length = windows.shape
        memory: tuple[list, list] = ([], [])
        features = self.features(windows, memory)
        flat, target = (features @ self.output).reshape(-1, TAGS), truth.reshape(-1)
        post, forward = forward_backward(flat, np.full(n, length), self.transitions)
        second = np.flatnonzero(np.arange(n * length) % length)
        moves = pair_expectation(flat, post, forward, second, self.transitions)
        np.subtract.at(moves, (target[second - 1], target[second]), 1)
        wrong = post.copy()
        wrong[np.arange(len(target)), target] -= 1
        d_output = features.reshape(-1, features.shape[2]).T @ wrong
        d_features = (wrong @ self.output.T).reshape(n, length, -1)
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        for side in (0, 1):
            d_state = d_cell = np.zeros((n, HIDDEN))
            for t, enter, keep, show, new, before, cell, previous in reversed(memory[side]):
                d_state = d_state + d_features[:, t, side * HIDDEN:(side + 1) * HIDDEN]
                shown = np.tanh(cell)
                d_cell = d_cell + d_state * show * (1 - shown ** 2)
                d_z = np.concatenate([d_cell * new * enter * (1 - enter), d_cell * before * keep * (1 - keep),
                                      d_state * shown * show * (1 - show), d_cell * enter * (1 - new ** 2)], axis=1)
                onehot = windows[:, t][None] == np.arange(N_CLASSES)[:, None]
                d_inputs[side] += onehot @ d_z
                d_recurrent[side] += previous.T @ d_z
                d_state, d_cell = d_z @ self.recurrent[side].T, d_cell * keep
        return [g / (n * length) for g in (d_inputs, d_recurrent, d_output, moves)]


def invented_value(kind: str, words: list[str], rng: np.random.Generator) -> str:
    """A made-up value of a kind, in one of its usual or careless forms; kind
    "" gives numbers and codes that are no personal data."""
    def number(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def word() -> str:
        return re.sub(r"[^a-z]", "", words[rng.integers(len(words))].lower()) or "x"

    at = rng.integers(4)
    if kind == "email":
        sign = " @ " if at == 0 else "@"
        return f"{word()}{['', '.', '_'][rng.integers(3)]}{number(rng.integers(0, 3))}{sign}{word()}{number(at // 2)}.{word()}"
    if kind == "ip":
        dot = " . " if at == 0 else "."
        return dot.join(str(x) for x in rng.integers(0, 256, 4))
    if kind == "card":
        n = 16 if at else int(rng.integers(13, 20))
        return ["", "", " ", "-"][rng.integers(4)].join(re.findall("....|.+$", number(n)))
    if kind == "phone":
        return [f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}",
                f"+{number(2)} {number(3)} {number(7)}", f"{number(3)}-{number(3)}-{number(4)}"][at]
    code = "".join(rng.choice(list("0123456789abcdef"), 40))
    return [f'token = "{code}"', f"{number(1)}.{number(1)}", number(rng.integers(1, 8)),
            f"20{number(2)}-0{number(1)}-1{number(1)}", f"{number(2)}:{number(2)}", f"@{word()}"][rng.integers(6)]


def labelled_window(text: str, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A window of corpus text with a few values written into it."""
    words = text.split() or ["x"]
    start = int(rng.integers(0, len(words)))
    pieces, tags = [], []
    while sum(map(len, pieces)) < 2 * WINDOW:
        context = " ".join(NEEDED.sub("", w) for w in words[start:start + int(rng.integers(1, 7))]) or "x"
        start = (start + 6) % len(words)
        kind = ("", *KINDS)[rng.integers(5)]
        value = invented_value(kind, words, rng)
        first = 2 * KINDS.index(kind) + 1 if kind else 0
        end = ["", "", ".", "!!", "***"][rng.integers(5)]
        pieces += [context + " ", value, end + " "]
        tags += [0] * (len(context) + 1) + [first] + [first + bool(kind)] * (len(value) - 1) + [0] * (len(end) + 1)
    cut = int(rng.integers(0, WINDOW))
    return character_classes("".join(pieces))[cut:cut + WINDOW], np.array(tags[cut:cut + WINDOW])


def train(df: DataFrame, documents: int = 200, steps: int = 150, batch: int = 64, seed: int = 1) -> Tagger:
    """Fit the tagger on values written into pieces of ``documents`` texts of
    ``df``, chosen by a hash of the id; that bounds what reaches the driver."""
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.char_length("text") - 4000, F.lit(0)) + 1)
    rows = (df.where("text is not null and doc_id is not null").select("doc_id", "text")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
            .select(F.substring("text", start.cast("int") + 1, F.lit(4000)).alias("text")).collect())
    texts = sorted(r.text for r in rows) or ["some words to write values between"]
    rng = np.random.default_rng(seed)
    tagger = Tagger.random(rng)
    weights = [tagger.inputs, tagger.recurrent, tagger.output, tagger.transitions]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        pairs = [labelled_window(texts[rng.integers(len(texts))], rng) for _ in range(batch)]
        grads = tagger.gradients(np.stack([p[0] for p in pairs]), np.stack([p[1] for p in pairs]))
        rate = 0.03 * min(1.0, 2 - 2 * step / (steps + 1))
        for w, g, (m, v) in zip(weights, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return tagger


def model_spans(texts: list[str], tagger: Tagger) -> list[set[tuple[str, int, int]]]:
    """Acceptable spans that the tagger sees in each text."""
    found: list[set[tuple[str, int, int]]] = [set() for _ in texts]
    places, windows = [], []

    def decode() -> None:
        for (i, start), tags in zip(places, tagger.decode(np.stack(windows))):
            length = min(WINDOW, len(texts[i]) - start)
            for first in np.flatnonzero((tags[:length] % 2 == 1)).tolist():
                end = first + 1
                while end < length and tags[end] == tags[first] + 1:
                    end += 1
                # A span at an edge may go on outside; the next window has it whole.
                if (first == 0 and start) or (end == WINDOW and start + WINDOW < len(texts[i])):
                    continue
                kind = KINDS[(tags[first] - 1) // 2]
                if acceptable(kind, texts[i][start + first:start + end]):
                    found[i].add((kind, start + first, start + end))
        places.clear()
        windows.clear()

    for i, text in enumerate(texts):
        starts = sorted({s for m in NEEDED.finditer(text) for k in (m.start() // STRIDE,)
                         for s in (STRIDE * max(0, k - 1), STRIDE * k)})
        for start in starts:
            own = character_classes(text[start:start + WINDOW])
            places.append((i, start))
            windows.append(np.concatenate([own, np.full(WINDOW - len(own), N_CLASSES - 1, np.int8)]))
            if len(windows) == 2048:
                decode()
    if windows:
        decode()
    return found


def reconcile(base: list[tuple[str, int, int]], more: set[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The model's spans that overlap neither a pattern's nor a longer one."""
    taken, added = [(a, b) for _, a, b in base], []
    for span in sorted(more, key=lambda s: (s[1] - s[2], s[1], s[0])):
        if all(span[2] <= a or span[1] >= b for a, b in taken):
            taken.append(span[1:])
            added.append(span)
    return sorted(added, key=lambda s: s[1])


def find_personal_data(df: DataFrame, tagger: Tagger) -> DataFrame:
    """Spans of every document: doc_id, ``base`` (found by the patterns) and
    ``added`` (by the model), arrays of kind, start, end in code points."""
    shared = df.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [pattern_spans(t) for t in texts]
            added = [reconcile(b, more) for b, more in zip(base, model_spans(texts, shared.value))]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side],
                                pa.list_(span)) for side in (base, added)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "added"])

    kind = "array<struct<kind: string, start: long, end: long>>"
    return id_and_text(df).mapInArrow(find, f"doc_id long, base {kind}, added {kind}")
