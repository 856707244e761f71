"""Hashes of runs of words, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

_ODD = np.array([xxhash.xxh3_64_intdigest(b"place", seed) | 1 for seed in range(64)], np.uint64)


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a number of words."""

    def __init__(self, remembered: int = 400_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """Words as UTF-8, separated by space, tab and line-end characters only."""
    return (text or "").encode().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _ODD[0]
    for k in range(1, length):
        total += words[k:k + n] * _ODD[k]
    return mix(total)


def word_groups(texts: list[str | None], hashes: WordHashes,
                size: int = 500_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, joined up to about ``size`` words:
    the first text's index, the hashes, and each text's number of words."""
    first, words, lengths = 0, [], []
    for i, text in enumerate(texts):
        own = words_of(text)
        words += own
        lengths.append(len(own))
        if len(words) >= size or i == len(texts) - 1:
            yield first, hashes.of(words), np.array(lengths)
            first, words, lengths = i + 1, [], []


def starts_inside(lengths: np.ndarray, length: int) -> np.ndarray:
    """For joined texts, whether a window of ``length`` words that starts at a
    word ends within that word's text."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    return np.arange(len(ends)) + length <= ends
