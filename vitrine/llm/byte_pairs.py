"""Token ids of many texts at a time under byte-pair merges, as the tokenizers library gives them.

White space always ends a word, so each different text between two spaces is split into words once, and
each different word is merged once. Words of about the same length are merged side by side: in every
step each of them joins its best pair of neighbours.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from vitrine.llm.transducer import byte_symbols
from vitrine.llm.words import WordSplitter

LONGEST = 32  # bytes of a word that is merged with others; longer ones are rare and go to the library
WORDS = 8_000  # words merged side by side
SLOT_BITS = 20


class PairRanks:
    """Ranks of pairs of neighbours, looked up for whole arrays; ``none`` is that of pairs that never merge.

    Pairs are hashed into a table, those whose slot is taken into another one, and so on.
    """

    def __init__(self, pairs: np.ndarray, n_tokens: int):
        self.n_tokens, self.none = n_tokens, len(pairs)
        self.keys = np.append(pairs[:, 0] * n_tokens + pairs[:, 1], -1)
        self.tables: list[tuple[np.uint64, np.ndarray]] = []
        rest, random = np.arange(len(pairs)), np.random.default_rng(0)
        while len(rest):
            factor = random.integers(2**62, 2**63, dtype=np.uint64) * np.uint64(2) - np.uint64(1)
            slots, table = self._slots(self.keys[rest], factor), np.full(1 << SLOT_BITS, self.none, np.int32)
            table[slots] = rest
            self.tables.append((factor, table))
            rest = rest[table[slots] != rest]

    @staticmethod
    def _slots(keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((keys.view(np.uint64) * factor) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a.astype(np.int64) * self.n_tokens + b
        out = np.full(keys.shape, self.none, np.int32)
        for factor, table in self.tables:
            ranks = table[self._slots(keys, factor)]
            np.copyto(out, ranks, where=self.keys[ranks] == keys)
        out[b < 0] = self.none
        return out


class WordMerger:
    """Merges the bytes of words into tokens."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.inner = np.array([vocab[s] for s in byte_symbols()], np.int32)
        self.last = np.array([vocab[s + end] for s in byte_symbols()], np.int32)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.ranks, self.made = PairRanks(pairs, max(vocab.values()) + 1), pairs[:, 2].astype(np.int32)

    def merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A column of token ids for each word, filled up with -1. A word is ``sizes`` bytes of ``data`` from ``starts``."""
        at, words = np.arange(sizes.max())[:, None], np.arange(len(sizes))
        text = data[np.minimum(starts + at, len(data) - 1)]
        tokens = np.where(at < sizes, self.inner[text], -1)
        tokens[sizes - 1, words] = self.last[text[sizes - 1, words]]
        out = np.full(tokens.shape, -1, np.int32)
        ranks = self.ranks.find(tokens[:-1], tokens[1:])
        while len(ranks):
            best = (ranks.astype(np.int64) * LONGEST + at[:len(ranks)]).min(0)  # of equal pairs the leftmost
            more = best < self.ranks.none * LONGEST
            out[:len(tokens), words[~more]] = tokens[:, ~more]
            words, tokens, ranks, best = words[more], tokens[:, more], ranks[:, more], best[more]
            left, column = best % LONGEST, np.arange(len(words))
            stays = at[:len(ranks)] <= left
            tokens = np.where(stays, tokens[:-1], tokens[1:])
            tokens[left, column] = self.made[best // LONGEST]
            ranks = np.where(stays[:-1], ranks[:-1], ranks[1:])
            for first in (left - 1, left):
                new = np.flatnonzero((first >= 0) & (first < len(ranks)))
                i = first[new]
                ranks[i, new] = self.ranks.find(tokens[i, new], tokens[i + 1, new])
        out[:len(tokens), words] = tokens
        return out


def joined(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ``values``, which end at ``ends``, as binary values."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def runs(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids in all values of a binary array, and where each value begins and the last ends."""
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1] // 4
    return np.frombuffer(array.buffers()[2] or b"", "<u4")[:offsets[-1]], offsets


class TextEncoder:
    """Token ids of texts by the definition in a tokenizer's JSON file."""

    def __init__(self, definition: str):
        self.splitter = WordSplitter(definition)
        self.library = self.splitter.library
        self.pattern = regex.compile(f"\n|{self.splitter.pattern.pattern}")
        model = json.loads(definition)["model"]
        self.merger = WordMerger(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each of ``texts``; a null has none."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        different = parts.flatten().dictionary_encode()
        ids, at = runs(self._between_spaces(different.dictionary).take(different.indices))
        ends = at[parts.offsets.to_numpy()]
        return (ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))

    def _between_spaces(self, texts: pa.Array) -> pa.Array:
        """Ids of texts without white space."""
        special = np.zeros(len(texts), bool)
        for token in self.splitter.special:
            special |= pc.match_substring(texts, token.decode()).to_numpy(zero_copy_only=False)
        ordinary = pc.if_else(pa.array(special), "", texts) if special.any() else texts
        plain = pc.binary_join(pa.LargeListArray.from_arrays([0, len(texts)], ordinary), "\n")[0].as_py() + "\n"
        if unicodedata.is_normalized("NFC", plain) and "\u03a3" not in plain:
            plain = plain.lower()
        else:
            plain = "".join([self.splitter.normalized(t) + "\n" for t in ordinary.to_pylist()])
        words = pa.array(self.pattern.findall(plain), pa.string()).dictionary_encode()
        ids, at = runs(self._words(words.dictionary).take(words.indices))
        line_end = pc.index(words.dictionary, "\n").as_py()
        out = joined(ids, at[np.flatnonzero(words.indices.to_numpy() == line_end)])
        if special.any():
            found = out.to_pylist()
            for i in np.flatnonzero(special).tolist():
                found[i] = np.array(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
            out = pa.array(found, pa.large_binary())
        return out

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of single words; a line feed has none."""
        starts = np.frombuffer(words.buffers()[1] or bytes(4), np.int32)[:len(words) + 1].astype(np.int64)
        data, sizes = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(starts)
        order = np.argsort(sizes, kind="stable")
        short = order[:np.searchsorted(sizes[order], LONGEST, "right")]
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i in range(0, len(short), WORDS):
            block = short[i:i + WORDS]
            merged = self.merger.merge(data, starts[block], sizes[block]).T
            merged[(sizes[block] == 1) & (data[starts[block]] == ord("\n"))] = -1
            ids.append(merged[merged >= 0])
            counts.append((merged >= 0).sum(1))
        for i in order[len(short):].tolist():
            symbols = words[i].as_py().encode().decode("latin-1").translate(self.splitter.symbols)
            ids.append(np.array([t.id for t in self.library.model.tokenize(symbols)], np.int32))
            counts.append(np.array([len(ids[-1])]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return joined(np.concatenate(ids), np.cumsum(np.concatenate(counts))).take(pa.array(place))
