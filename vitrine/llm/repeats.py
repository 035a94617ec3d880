"""Removes passages that repeat earlier text, word for word.

Every window of ``window`` consecutive words gets a rolling (Rabin-Karp) hash. Of equal windows the
one that starts earliest stays; the words that the others cover go, so that repeated windows merge
into maximal intervals. The hashes are dealt by value over buckets and compared there. Each task
first settles the windows that repeat within what it holds and sends only the earliest of them, so a
window that a third of all documents share is as light as any other. Windows travel packed, many to
a row, which takes about nine bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read

BASE = np.uint64(0x9E3779B97F4A7C15)
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others
# Words that a task hashes at a time, and bytes of text for each bucket of hashes.
BATCH_WORDS = 500_000
BUCKET_BYTES = 24_000_000
PACKED = ("bucket int, ids binary, texts binary, sizes binary, starts binary, hashes binary, "
          "seen_ids binary, seen_texts binary, seen_sizes binary, seen_starts binary")


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Hash of every ``window`` consecutive word hashes, by Horner's rule modulo 2**64, then mixed."""
    n = max(len(words) - window + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(window):
        out *= BASE
        out += words[i:i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def later_ones(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the windows whose hash also occurs at a smaller ``(id, start)``."""
    if not len(hashes):
        return np.zeros(0, bool)
    place = (np.unique(ids, return_inverse=True)[1].astype(np.int64) << 32) | starts
    order = np.argsort(hashes)
    ranked = hashes[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    earliest = np.minimum.reduceat(place[order], first)
    later = np.empty(len(hashes), bool)
    later[order] = place[order] > np.repeat(earliest, np.diff(np.r_[first, len(hashes)]))
    return later


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, all first bytes first: equal bytes then compress well."""
    raw = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)
    return raw[:, :width].T.tobytes()


def _values(planes: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(planes) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return out.reshape(-1).view("<u8")


def pack_places(ids: np.ndarray, texts: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> tuple[bytes, ...]:
    """Windows, ordered by document, as runs of one document and steps between starts."""
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, int)
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    sizes = np.diff(np.r_[first, len(doc)])
    return (_planes(ids[doc[first]], 8), _planes(texts[doc[first]], 4), _planes(sizes, 4), _planes(steps, 4))


def unpack_places(ids: bytes, texts: bytes, sizes: bytes, steps: bytes) -> tuple[np.ndarray, ...]:
    sizes, total = _values(sizes, 4).astype(np.int64), np.cumsum(_values(steps, 4).astype(np.int64))
    first = np.cumsum(sizes) - sizes
    before = np.r_[0, total][first]
    return (np.repeat(_values(ids, 8).astype(np.int64), sizes), np.repeat(_values(texts, 4).astype(np.int64), sizes),
            total - np.repeat(before, sizes))


class WindowBatch:
    """Hashes the windows of some documents and packs them by bucket."""

    def __init__(self, window: int, buckets: int):
        self.window, self.buckets = window, buckets
        self.clear()

    def clear(self) -> None:
        self.docs: dict[tuple[int, int], np.ndarray] = {}
        self.n_words = 0

    def add(self, doc_id: int | None, text_hash: int, text: bytes | None) -> None:
        key = (NO_ID if doc_id is None else doc_id, text_hash)
        if text and key not in self.docs:
            words = text.split()
            if len(words) >= self.window:
                self.docs[key] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                self.n_words += len(words)

    def packed(self) -> Iterator[tuple]:
        if not self.docs:
            return
        ids, texts = (np.array(x, np.int64) for x in zip(*self.docs, strict=True))
        sizes = np.array([len(w) for w in self.docs.values()])
        hashes = window_hashes(np.concatenate([*self.docs.values()]), self.window)
        self.clear()
        doc = np.repeat(np.arange(len(ids)), sizes)[:len(hashes)]
        starts = (np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[doc])
        whole = starts + self.window <= sizes[doc]  # windows don't reach into the next document
        hashes, doc, starts = hashes[whole], doc[whole], starts[whole]
        later = later_ones(hashes, ids[doc], starts)
        bucket = ((hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            sent, seen = part[~later[part]], part[later[part]]
            yield (int(bucket[part[0]]), *pack_places(ids, texts, doc[sent], starts[sent]),
                   _planes(hashes[sent], 7), *pack_places(ids, texts, doc[seen], starts[seen]))


def by_document(ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Numbers the documents of windows that are ordered by document."""
    return np.cumsum(np.r_[False, (np.diff(ids) != 0) | (np.diff(texts) != 0)]) if len(ids) else np.zeros(0, int)


def compare_bucket(rows: pd.DataFrame, groups: int) -> pd.DataFrame:
    """The later windows of one bucket, packed into a row for each of ``groups`` groups of documents."""
    sent = [unpack_places(*r) for r in rows[["ids", "texts", "sizes", "starts"]].itertuples(index=False)]
    seen = [unpack_places(*r) for r in rows[["seen_ids", "seen_texts", "seen_sizes", "seen_starts"]].itertuples(index=False)]
    ids, texts, starts = (np.concatenate(x) for x in zip(*sent, strict=True))
    later = later_ones(np.concatenate([_values(h, 7) for h in rows["hashes"]]), ids, starts)
    ids, texts, starts = (np.concatenate([a[later], *b]) for a, b in
                          zip((ids, texts, starts), zip(*seen, strict=True), strict=True))
    group = (ids ^ texts) % groups
    order = np.lexsort((starts, texts, ids, group))
    parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
    packed = []
    for part in parts:
        doc = by_document(ids[part], texts[part])
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        packed.append((int(group[part[0]]), *pack_places(ids[part][first], texts[part][first], doc, starts[part])))
    return pd.DataFrame(packed, columns=["docs", "ids", "texts", "sizes", "starts"])


def merge_group(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a group with the starts of its later windows."""
    places = [unpack_places(*r) for r in rows[["ids", "texts", "sizes", "starts"]].itertuples(index=False)]
    ids, texts, starts = (np.concatenate(x) for x in zip(*places, strict=True))
    order = np.lexsort((starts, texts, ids))
    ids, texts, starts = ids[order], texts[order], starts[order].astype("<u4")
    first = np.flatnonzero(np.diff(by_document(ids, texts), prepend=-1))
    return pd.DataFrame({"_id": ids[first], "_text_hash": texts[first],
                         "_starts": [s.tobytes() for s in np.split(starts, first[1:])]})


def cut_words(text: bytes | None, starts: bytes | None, window: int) -> tuple[int, int, str]:
    """Words of ``text``, words that windows at ``starts`` cover, and the others joined by one space."""
    words = (text or b"").split()
    if not starts:
        return len(words), 0, b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.unique(np.frombuffer(starts, "<u4")).astype(np.int64)
    edges[at] += 1
    np.add.at(edges, at + window, -1)
    covered = np.cumsum(edges[:-1]) > 0
    kept = [w for w, c in zip(words, covered.tolist(), strict=True) if not c]
    return len(words), int(covered.sum()), b" ".join(kept).decode()


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """``documents`` with a column ``cut``: ``n_words``, ``n_removed`` and the ``kept`` words.

    A word is removed if it lies in ``window`` consecutive words that also start earlier: in a
    document with a smaller ``doc_id``, or in the same document. Documents without an id come last.
    Rows with one id count as one document, so exact repeats of a row are treated alike. A null text
    has no words. Other columns stay; a column named ``cut`` is replaced.
    """
    spark = documents.sparkSession
    text_hash = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = WindowBatch(window, buckets)
        names = [c.split()[0] for c in PACKED.split(", ")]
        types = [pa.int32()] + [pa.binary()] * (len(names) - 1)

        def rows() -> Iterator[pa.RecordBatch]:
            if out := list(held.packed()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

        for batch in batches:
            for doc_id, key, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                held.add(doc_id.as_py(), key.as_py(), text.as_py())
                if held.n_words >= BATCH_WORDS:
                    yield from rows()
        yield from rows()

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_words(t, s, window) for t, s in zip(texts, starts, strict=True)],
                            columns=["n_words", "n_removed", "kept"])

    later = (documents.select("doc_id", text_hash, F.col("text").cast("binary"))
             .mapInArrow(hash_windows, PACKED)
             .groupBy("bucket").applyInPandas(lambda rows: compare_bucket(rows, buckets),
                                              "docs int, ids binary, texts binary, sizes binary, starts binary")
             .groupBy("docs").applyInPandas(merge_group, "_id long, _text_hash long, _starts binary"))
    here = (F.coalesce(documents["doc_id"], F.lit(int(NO_ID))) == later["_id"]) & (text_hash == later["_text_hash"])
    return (documents.join(later, here, "left")
            .withColumn("cut", cut(F.col("text").cast("binary"), F.col("_starts")))
            .drop("_id", "_text_hash", "_starts"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat earlier text, and the SHA-256 of the others."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "cut.n_words", "cut.n_removed",
                                       F.sha2("cut.kept", 256).alias("kept_sha256"))
