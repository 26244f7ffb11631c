"""Array functions over UTF-8 text: word boundaries, hashes of byte ranges, and encoding by distinct word."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np

#: Bytes of a word up to which its polynomial hash is relied on.
SHORT = 64

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20260105)
_SUBST = _rng.integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64; those for a very long text aren't kept."""
    if len(_powers[0]) > n:
        return _powers
    made = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(max(n + 1, 1 << 21), base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    if n < 1 << 22:
        _powers[:] = made
    return made


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes or of 64-bit values, from which ``range_hash`` reads any range."""
    out = np.zeros(len(values) + 1, np.uint64)
    values = _SUBST[values] if values.dtype == np.uint8 else values
    np.cumsum(values * _power_tables(len(values))[0][:len(values)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges [start, end): equal ranges have equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _power_tables(len(prefix))[1][starts])


def grams_hash(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on."""
    n = max(0, len(prefix) - size)
    return mix((prefix[size:] - prefix[:n]) * _power_tables(len(prefix))[1][:n])


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts that stand end to end; ``between`` marks the bytes that no word has."""
    word = ~between[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def spaced_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts texts before each run of ASCII white space, so a span is white space and the word after it.

    No cut follows a byte that may end a wider Unicode space: such runs of spaces stay whole.
    """
    space = SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    last, before, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    wide = ((last >= 0x1C) & (last <= 0x1F) | (before == 0xC2) & ((last == 0x85) | (last == 0xA0))
            | (third == 0xE1) & (before == 0x9A) | (third == 0xE2) & ((before == 0x80) | (before == 0x81))
            | (third == 0xE3) & (before == 0x80))
    starts = np.union1d(at[~wide], offsets[:-1][offsets[:-1] < offsets[1:]])
    return starts, np.append(starts[1:], len(data))[:len(starts)]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of each range, end to end."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


class HashIndex:
    """Numbers 64-bit keys in order of arrival: open addressing in arrays, looked up many keys at a time."""

    def __init__(self, limit: int):
        self.limit, self.size = limit, 0
        self.bits = int(limit - 1).bit_length() + 1
        self.keys, self.codes = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers, -1 for new ones."""
        slots = self._slots(keys)
        out = self.codes[slots]
        left = np.flatnonzero((out >= 0) & (self.keys[slots] != keys))
        while len(left):
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)
            out[left] = self.codes[slots[left]]
            left = left[(out[left] >= 0) & (self.keys[slots[left]] != keys[left])]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys; the caller keeps within the limit."""
        codes = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.codes[slots[left]] < 0]
            self.codes[slots[free]] = codes[free]
            won = free[self.codes[slots[free]] == codes[free]]
            self.keys[slots[won]] = keys[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)


class WordEncoder:
    """Encodes texts to ids word by word and each distinct word only once.

    ``encode`` turns a list of words (bytes) into their ids, end to end, and the number of ids of each.  That is exact
    where no token spans two of the words that ``spans`` cuts.  At most ``limit`` words are remembered (about 50 bytes
    each); then the memory starts anew.  Words are told apart by 64-bit hashes: a polynomial one for the many short words,
    and BLAKE2 for those above ``SHORT`` bytes, as long words can be made to agree in the former.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 spans: Callable = word_spans, limit: int = 1 << 20):
        self.encode_words, self.spans, self.limit = encode, spans, limit
        self._forget()

    def _forget(self) -> None:
        self.index = HashIndex(self.limit)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.sizes = np.zeros(self.limit, np.int32), np.zeros(self.limit, np.int32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        ids, sizes = self.encode_words([data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(max(len(self.ids), len(ids)), np.int32)])
        new = slice(self.index.size, self.index.size + len(keys))
        self.starts[new], self.sizes[new] = self.used + np.cumsum(sizes) - sizes, sizes
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.index.add(keys)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and the ``n + 1`` offsets of the texts in them."""
        starts, ends = self.spans(data, offsets)
        keys = range_hash(prefix_hash(data), starts, ends)
        for k in np.flatnonzero(ends - starts > SHORT).tolist():
            keys[k] = int.from_bytes(blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest(), "little")
        codes = self.index.find(keys)
        if (codes < 0).any():
            new, at = np.unique(keys[codes < 0], return_index=True)
            at = np.flatnonzero(codes < 0)[at]
            if self.index.size + len(new) > self.limit:
                new, at = np.unique(keys, return_index=True)
                self.limit = max(self.limit, len(new))
                self._forget()
            self._learn(data, new, starts[at], ends[at])
            codes = self.index.find(keys)
        sizes = self.sizes[codes].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ragged(self.starts[codes].astype(np.int64), sizes)], total[np.searchsorted(starts, offsets)]
