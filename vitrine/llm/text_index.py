"""A full-text index over words: counts and finds phrases without reading the text again.

``PhraseIndex`` is an FM-index. It keeps the Burrows-Wheeler transform of a sequence of word numbers in
a wavelet matrix (one bit vector for each bit of a word number) and the text position of every 16th
word. A phrase is looked up from its last word to its first; each word takes two rank queries,
however long the text is.
"""

from __future__ import annotations

import numpy as np

# Words of an index: three numbers below this fit a 64-bit sort key.
MOST_WORDS = 2**21 - 2
SAMPLED = 16


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``words`` in sorted order, by prefix doubling.

    ``words`` are numbers below ``MOST_WORDS``. A suffix that is the start of another comes first.
    """
    n = len(words)
    bits = np.uint64(21)
    low = np.uint64(2**21 - 1)

    def sort_key(first: np.ndarray, second: np.ndarray, at: np.ndarray) -> np.ndarray:
        key = first.astype(np.uint64) << bits
        key |= second.astype(np.uint64)
        key <<= bits
        key |= at.astype(np.uint64)
        key.sort()
        return key

    key = sort_key(words, np.append(words[1:] + 1, 0), np.arange(n))
    order, rank = np.empty(n, np.int64), np.zeros(2 * n + 1, np.int64)
    places, depth = np.arange(n), 2
    while len(places):
        at = (key & low).astype(np.int64)
        order[places] = at
        new = np.append(True, key[1:] >> bits != key[:-1] >> bits)
        # A group of equal suffixes is numbered by its first place, which no later step changes.
        rank[at] = np.maximum.accumulate(np.where(new, places, 0)) + 1
        alone = new & np.append(new[1:], True)
        places, at = places[~alone], at[~alone]
        key = sort_key(rank[at], rank[at + depth], at)
        depth = min(2 * depth, n)
    return order


class BitVector:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        whole = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        whole[:len(bits)] = bits
        self.words = np.packbits(whole, bitorder="little").view("<u8")
        counts = np.bitwise_count(self.words)
        self.before = np.cumsum(counts, dtype=np.int32) - counts
        self.zeros = len(bits) - int(counts.sum())

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones before each ``end``."""
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[end >> 6] + np.bitwise_count(self.words[end >> 6] & below).astype(np.int64)


class WaveletMatrix:
    """A sequence of numbers that answers how often a number occurs before a place."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for b in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = values & (1 << b) != 0
            self.levels.append((b, BitVector(bits)))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each ``value`` before its ``end``."""
        start = np.zeros_like(end)
        for b, bits in self.levels:
            one = (value >> b & 1).astype(bool)
            a, z = bits.ones(start), bits.ones(end)
            start, end = np.where(one, bits.zeros + a, start - a), np.where(one, bits.zeros + z, end - z)
        return end - start

    def value_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place and how often it occurs before."""
        value, start, end = np.zeros_like(at), np.zeros_like(at), at
        for _, bits in self.levels:
            one = bits[end]
            a, z = bits.ones(start), bits.ones(end)
            start, end = np.where(one, bits.zeros + a, start - a), np.where(one, bits.zeros + z, end - z)
            value = 2 * value + one
        return value, end - start


class PhraseIndex:
    """Finds phrases in ``words``, numbers from 1. A 0 separates texts; no phrase reaches across it."""

    def __init__(self, words: np.ndarray):
        words = np.concatenate([[0], words, [0]]).astype(np.int32)
        gaps = np.flatnonzero(words == 0)
        # Every gap is a number of its own when suffixes are compared, so that equal texts differ at their end.
        told_apart = words + (len(gaps) - 1)
        told_apart[gaps] = np.arange(len(gaps))
        order = suffix_order(told_apart)
        self.transformed = WaveletMatrix(words[order - 1])
        counts = np.bincount(words)
        self.first = np.cumsum(counts) - counts
        self.counts = counts
        # The first word of a text is sampled too: no search has to step over a gap.
        sampled = (order % SAMPLED == 0) | (words[order - 1] == 0)
        self.is_sampled, self.samples = BitVector(sampled), (order[sampled] - 1).astype(np.int32)

    def ranges(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that occur, by row of ``phrases``, with their range of sorted suffixes.

        A row holds the ``sizes`` words of a phrase at its end.
        """
        which, width = np.arange(len(phrases)), phrases.shape[1]
        last = phrases[:, -1]
        start, end = self.first[last], self.first[last] + self.counts[last]
        done = []
        for step in range(1, width + 1):
            found = end > start
            which, start, end = which[found], start[found], end[found]
            whole = sizes[which] == step
            done.append((which[whole], start[whole], end[whole]))
            which, start, end = which[~whole], start[~whole], end[~whole]
            if not len(which):
                break
            word = phrases[which, width - 1 - step]
            start, end = (self.first[word] + self.transformed.rank(word, x) for x in (start, end))
        return tuple(np.concatenate(x) for x in zip(*done, strict=True))

    def positions(self, at: np.ndarray) -> np.ndarray:
        """Places in ``words`` where the sorted suffixes ``at`` start, by steps back to the next sample."""
        out, which, steps = np.zeros(len(at), np.int64), np.arange(len(at)), 0
        while len(at):
            here = self.is_sampled[at]
            out[which[here]] = self.samples[self.is_sampled.ones(at[here])] + steps
            at, which, steps = at[~here], which[~here], steps + 1
            word, before = self.transformed.value_and_rank(at)
            at = self.first[word] + before
        return out
