"""Finds passages of evaluation benchmarks in training documents.

Documents are indexed in shards of about a million words as they are read (see ``text_index``), and every
ten-word window of the benchmark is looked up in each shard. Windows that occur merge into the spans
to remove. Documents never leave their partition, and a text longer than a shard is indexed in
overlapping pieces.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.llm.text_index import MOST_WORDS, PhraseIndex

SHARD_WORDS = 1_000_000
# Text that a task holds until its shard is full, and text of benchmark items sent to the tasks at a time.
HELD_BYTES = 32_000_000
ITEM_BYTES = 2_000_000

# Words are runs of digits, letters of either case and all characters beyond ASCII.
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

SPAN = [(name, pa.int64()) for name in ("start", "end", "word", "n_words")]
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct(SPAN)))])
FOUND_SQL = ("struct<n_words: long, n_hit: long, items: array<string>, "
             "spans: array<struct<start: long, end: long, word: long, n_words: long>>>")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Windows:
    """The windows of benchmark items: each ``window`` consecutive words, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.window = window
        owners = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for at in range(max(len(words) - window + 1, min(len(words), 1))):
                owners[tuple(words[at:at + window])].add(item)
        self.owners = list(owners.values())
        self.sizes = np.array([len(p) for p in owners], np.int64)
        self.words = {w: i for i, w in enumerate(sorted({w for p in owners for w in p}), 1)}
        self.phrases = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.phrases, owners, strict=True):
            row[window - len(phrase):] = [self.words[w] for w in phrase]

    def search(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """``(window, position)`` of every occurrence in ``shard``."""
        index = PhraseIndex(np.frombuffer(shard.words, np.int32))
        numbers = np.array([0, *map(shard.numbers.get, self.words, [0] * len(self.words))])
        phrases = numbers[self.phrases]
        known = ((phrases > 0) | (self.phrases == 0)).all(1)
        which, start, end = index.ranges(phrases[known], self.sizes[known])
        times = end - start
        rows = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(np.flatnonzero(known)[which], times), index.positions(rows)


class Shard:
    """Texts as word numbers, one after another with a 0 between."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        self.words = array("i")
        self.pieces: list[tuple[int, int, int]] = []  # first place in the shard, document, place in the document

    def add(self, document: int, at: int, words: list[bytes]) -> None:
        self.pieces.append((len(self.words), document, at))
        self.words.extend(map(self.numbers.__getitem__, words))
        self.words.append(0)


def merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping and touching ``[start, end)`` intervals as rows of maximal ones."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return np.stack([starts[new], reach[np.append(new[1:], True)]], axis=1)


class Search:
    """Collects documents until a shard is full and then reports what was found in each."""

    def __init__(self, windows: Windows, shard_words: int):
        self.windows, self.shard_words = windows, min(shard_words, MOST_WORDS // 2 - windows.window)
        self.clear()

    def clear(self) -> None:
        self.texts: list[bytes] = []
        self.sizes: list[int] = []
        self.before: list[list | None] = []
        self.n_bytes = 0
        self.first_with: dict[bytes, int] = {}
        self.hits: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        self.shard = Shard()

    def is_full(self) -> bool:
        return len(self.shard.words) >= self.shard_words or self.n_bytes >= HELD_BYTES

    def add(self, text: bytes, before: dict | None) -> None:
        """Takes a document with what an earlier search found in it. Equal texts of a shard are indexed once."""
        document = len(self.texts)
        is_new = self.first_with.setdefault(text, document) == document
        words = words_of(text) if is_new else []
        self.texts.append(text)
        self.sizes.append(len(words))
        self.before.append(before)
        self.n_bytes += len(text) + 100
        for at in range(0, len(words), self.shard_words):
            if self.is_full():
                self.look_up()
            # Pieces overlap by a window less one word, so that each window lies whole in one of them.
            self.shard.add(document, at, words[at:at + self.shard_words + self.windows.window - 1])

    def look_up(self) -> None:
        if self.shard.words:
            window, place = self.windows.search(self.shard)
            first, document, at = np.array(self.shard.pieces).T
            piece = np.searchsorted(first, place, side="right") - 1
            order = np.argsort(document[piece], kind="stable")
            document, window, place = document[piece][order], window[order], (place - first[piece] + at[piece])[order]
            edges = [*np.flatnonzero(np.diff(document, prepend=-1)), len(document)]
            for a, z in pairwise(edges):
                self.hits[int(document[a])].append((window[a:z], place[a:z]))
        self.shard = Shard()

    def found(self, document: int) -> dict:
        text = self.texts[document]
        original, before = self.first_with[text], self.before[document]
        if original not in self.hits:
            return before or {"n_words": self.sizes[original], "n_hit": 0, "items": [], "spans": []}
        window, start = (np.concatenate(x) for x in zip(*self.hits[original], strict=True))
        end, items = start + self.windows.sizes[window], set().union(*(self.windows.owners[w] for w in np.unique(window)))
        if before:
            start = np.append(start, [s["word"] for s in before["spans"]]).astype(np.int64)
            end = np.append(end, [s["word"] + s["n_words"] for s in before["spans"]]).astype(np.int64)
            items.update(before["items"])
        runs = merged(start, end).tolist()
        letters = [m.span() for m in WORD.finditer(text.decode())]
        return {"n_words": self.sizes[original], "n_hit": sum(z - a for a, z in runs), "items": sorted(items - {None}),
                "spans": [{"start": letters[a][0], "end": letters[z - 1][1], "word": a, "n_words": z - a} for a, z in runs]}

    def results(self) -> pa.Array:
        self.look_up()
        out = pa.array([self.found(d) for d in range(len(self.texts))], FOUND)
        self.clear()
        return out


def find_passages(documents: DataFrame, items: DataFrame, window: int = 10, shard_words: int = SHARD_WORDS,
                  item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``documents`` with the struct ``found``: where texts of ``items`` occur in ``text``.

    ``items`` has ``item_id`` and ``text``. Words are compared without regard to the case of A to Z and to
    punctuation. An item occurs where ``window`` consecutive words of it do, or all its words if it has
    fewer. The struct holds ``n_words``, ``n_hit`` (words inside occurrences), ``items`` (sorted ids as
    text) and ``spans``: what occurrences cover, merged, from code point ``start`` to before ``end``, which
    is from word number ``word`` on ``n_words`` words.

    A null or empty text has no words, neither as document nor as item. Items without an id are found
    but not listed; rows with one id are one item. Other columns stay; a column named ``found`` is
    replaced. Items are sent to the tasks; more than ``item_bytes`` of text are searched for in turns.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).where("text is not null")
    turns = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes + 1
    text, found = F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.lit(None).cast(FOUND_SQL)
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn).distinct().collect()
        found = search_for(Windows([(r[0], bytes(r[1])) for r in rows], window), shard_words)(text, found)
    return documents.withColumn("found", found)


def search_for(windows: Windows, shard_words: int):
    """A column function of a text and what an earlier search found in it."""
    @F.arrow_udf(FOUND_SQL)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        held = Search(windows, shard_words)
        for texts, before in batches:
            for text, known in zip(texts, before, strict=True):
                held.add(text.as_py(), known.as_py())
                if held.is_full():
                    yield held.results()
        yield held.results()

    return search


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the benchmark items found."""
    found = find_passages(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))
