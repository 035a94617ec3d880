"""Packs documents into training sequences with lexically similar neighbours side by side.

Documents are dealt into groups by the seed document they are most similar to, with one seed for each
shard's worth of tokens, and ordered by group. A shard is as many consecutive documents as hold a given
number of tokens. Each shard gets an inverted index with BM25 weights, whose term statistics are those
of all documents. The first unused document seeds a window; the index returns its best unused neighbours,
which fill the window in order. A document that reaches past the end is cut, and what is left of it seeds
the next window. All windows are thus full but for a shard's last, which is cut into sequences whose
lengths are powers of two and so need no padding.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_pairs import TextEncoder
from vitrine.llm.common import read, tokenizer_file
from vitrine.session import materialize

K1, B = 1.2, 0.75
TEXT_BYTES = 8_000_000  # of the texts that a task encodes at a time, if they are more than one
COMMON = 8  # a term that more than one in so many documents has is stored with a weight for each
SCORES = 2_000_000  # scores, or terms of documents, that a task holds at a time
SAMPLED = 100  # documents for each partition from which the partitions' borders are found
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(1)
def encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


class TermStatistics(NamedTuple):
    idf: np.ndarray  # by token id
    mean_length: float


class ShardIndex:
    """Inverted index over a shard's token ids with BM25 weights.

    Terms that many documents hold have a weight for every document, the others a list of documents.
    """

    def __init__(self, docs: list[np.ndarray], statistics: TermStatistics):
        sizes = np.array([len(d) for d in docs])
        pairs, tf = np.unique((np.concatenate(docs).astype(np.int64) << 32)
                              | np.repeat(np.arange(len(docs)), sizes), return_counts=True)
        terms, self.docs = pairs >> 32, pairs & 0xFFFFFFFF
        known, starts, df = np.unique(terms, return_index=True, return_counts=True)
        norm = K1 * (1 - B + B * sizes / statistics.mean_length)
        self.weights = statistics.idf[terms] * tf * (K1 + 1) / (tf + norm[self.docs])
        self.n = len(docs)
        common = df * COMMON > self.n
        order = np.argsort(~common, kind="stable")
        self.n_terms, self.n_common = len(known), int(common.sum())
        self.columns = np.full(len(statistics.idf), self.n_terms)  # the last column is for terms of no document
        self.columns[known[order]] = np.arange(self.n_terms)
        self.starts, self.sizes = starts[order][self.n_common:], df[order][self.n_common:]
        self.common = np.zeros((self.n_common, self.n))
        held = np.repeat(common, df)
        self.common[self.columns[terms[held]], self.docs[held]] = self.weights[held]

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """A row for each of ``docs`` with its similarity to every document of the index."""
        has = np.zeros((len(docs), self.n_terms + 1), bool)
        has[np.repeat(np.arange(len(docs)), [len(d) for d in docs]), self.columns[np.concatenate(docs)]] = True
        out = has[:, :self.n_common].astype(float) @ self.common
        doc, term = np.nonzero(has[:, self.n_common:-1])
        sizes = self.sizes[term]
        at = np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return out + np.bincount(np.repeat(doc, sizes) * self.n + self.docs[at], self.weights[at], out.size).reshape(out.shape)

    def most_similar(self, docs: list[np.ndarray]) -> np.ndarray:
        """For each of ``docs`` the index's document that is most similar to it, or 0."""
        step = max(SCORES // max(self.n, self.n_terms), 1)
        return np.concatenate([self.scores(docs[i:i + step]).argmax(1) for i in range(0, len(docs), step)])

    def neighbours(self, doc: np.ndarray, used: np.ndarray, wanted: int) -> np.ndarray:
        """Unused documents that share a term with ``doc``, best first, at most ``wanted``."""
        scores = self.scores([doc])[0]
        scores[used] = 0
        if wanted < self.n:
            top = np.argpartition(-scores, wanted)[:wanted]
            top.sort()
        else:
            top = np.arange(self.n)
        top = top[np.argsort(-scores[top], kind="stable")]
        return top[scores[top] > 0]


def pack_shard(docs: list[np.ndarray], window: int, statistics: TermStatistics) -> Iterator[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece, sequences counted from 0."""
    index = ShardIndex(docs, statistics)
    used = np.zeros(len(docs), bool)
    pieces: list[tuple[int, int, int]] = []
    room, unused, queue, wanted = window, 0, [], 16
    doc = start = 0
    used[0] = True
    sequence = 0
    while True:
        length = min(room, len(docs[doc]) - start)
        pieces.append((doc, start, length))
        room -= length
        start += length
        if room == 0:
            yield from _sequence(pieces, sequence)
            pieces, room, queue, sequence = [], window, None, sequence + 1
        if start < len(docs[doc]):
            continue
        if not pieces:  # the next document seeds a window
            queue = []
        elif not queue:
            queue = list(index.neighbours(docs[pieces[0][0]], used, wanted)[::-1])
        if queue:
            doc = queue.pop()
        else:
            while unused < len(docs) and used[unused]:
                unused += 1
            if unused == len(docs):
                break
            doc = unused
        used[doc], start = True, 0
    for length in (1 << b for b in reversed(range(window.bit_length())) if (window - room) >> b & 1):
        yield from _sequence(_take(pieces, length), sequence)
        sequence += 1


def _take(pieces: list, length: int) -> list:
    """Removes the first ``length`` tokens from ``pieces`` and returns them."""
    out = []
    while length:
        doc, start, n = pieces.pop(0)
        out.append((doc, start, min(n, length)))
        if n > length:
            pieces.insert(0, (doc, start + length, n - length))
        length -= min(n, length)
    return out


def _sequence(pieces: list, sequence: int) -> Iterator[tuple]:
    offset = 0
    for doc, start, length in pieces:
        yield doc, start, length, sequence, offset
        offset += length


def term_statistics(tokens: DataFrame, n_docs: int, n_tokens: int) -> TermStatistics:
    """Statistics over all rows of ``tokens``. As many numbers as the vocabulary has reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = last = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                terms = np.frombuffer(ids.as_py(), "<u4")
                more = max(int(terms.max()) + 1 - len(df), 0)
                if more:
                    df, last = np.pad(df, (0, more)), np.pad(last, (0, more))
                places = np.arange(len(terms))
                last[terms] = places
                df[terms[last[terms] == places]] += 1
        terms = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(df[terms], pa.int64())], ["term", "df"])

    rows = tokens.select("ids").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(int(rows["term"].max()) + 1 if len(rows) else 0)
    df[rows["term"].to_numpy(np.int64)] = rows["df"]
    return TermStatistics(np.log1p((n_docs - df + 0.5) / (df + 0.5)), n_tokens / max(n_docs, 1))


def deal_by_seed(tokens: DataFrame, seeds: int, statistics: TermStatistics, n_docs: int, partitions: int) -> DataFrame:
    """``tokens`` in ``partitions``, ordered by ``near``, the number of the most similar seed document.

    The seeds are ``seeds`` different documents, chosen by hash. Partitions are ranges of the order. Their
    borders come from a sample, as Spark would search the seeds for every document once more to find them.
    """
    chosen = tokens.select("text_hash").distinct().orderBy("text_hash").limit(seeds)
    rows = tokens.join(F.broadcast(chosen), "text_hash").groupBy("text_hash").agg(F.first("ids").alias("ids")).collect()
    texts = [bytes(r["ids"]) for r in sorted(rows, key=lambda r: r["text_hash"])]
    order = ["near", "text_hash", "id_hash"]
    tokens = tokens.withColumn("id_hash", F.xxhash64("doc_id"))
    if len(texts) < 2:
        return tokens.withColumn("near", F.lit(0)).repartitionByRange(partitions, *order).sortWithinPartitions(*order)

    def placed(rows: DataFrame, borders: list[tuple]) -> DataFrame:
        @F.pandas_udf("near int, part int")
        def place(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
            index = ShardIndex([np.frombuffer(t, "<u4") for t in texts], statistics)
            for ids, *hashes in batches:
                near = index.most_similar([np.frombuffer(i, "<u4") for i in ids]).tolist()
                part = [bisect_right(borders, row) for row in zip(near, *hashes, strict=True)]
                yield pd.DataFrame({"near": near, "part": part}, dtype="int32")

        return rows.withColumn("place", place("ids", "text_hash", "id_hash")).select("doc_id", "ids", "text_hash", "id_hash", "place.*")

    sample = tokens.sample(min(1.0, SAMPLED * partitions / n_docs), seed=0) if partitions > 1 else tokens.limit(0)
    keys = sorted(map(tuple, placed(sample, []).select(*order).collect()))
    borders = [keys[len(keys) * i // partitions] for i in range(1, partitions)] if keys else []
    return placed(tokens, borders).repartitionById(partitions, F.col("part")).sortWithinPartitions(*order)


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
                   shard_tokens: int = 1_000_000) -> DataFrame:
    """Packs every row of ``documents`` into sequences of at most ``window`` tokens.

    A document is its token ids by the tokenizer's JSON file at ``tokenizer`` and then ``end_id``; a
    null text is empty, so it has that one token. Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` of the piece in its document, its ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, and ``sequence_id`` and ``offset``, where it lies. Repeated rows are packed each
    by itself. Other columns are ignored.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            before = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64)) // TEXT_BYTES
            for rows in np.split(np.arange(len(before)), np.flatnonzero(np.diff(before)) + 1):
                part = batch.slice(rows[0], len(rows)) if len(rows) else batch
                ids = [text.tobytes() + end for text in encode(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    tokens = materialize(documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")
                         .withColumn("text_hash", F.xxhash64("ids")), "tokens")
    n_docs, n_bytes = tokens.agg(F.count("*"), F.sum(F.length("ids"))).first()
    n_tokens = (n_bytes or 0) // 4
    shards = n_tokens // shard_tokens + 1
    statistics = term_statistics(tokens, n_docs, n_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        ids, docs, held, group = [], [], 0, None

        def packed() -> pa.RecordBatch:
            nonlocal first, held
            rows = list(pack_shard(docs, window, statistics))
            out = pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d, *_ in rows], pa.int64()),
                pa.array([s for _, s, *_ in rows], pa.int64()),
                pa.array([n for _, _, n, *_ in rows], pa.int64()),
                pa.array([docs[d][s:s + n].tobytes() for d, s, n, *_ in rows], pa.binary()),
                pa.array([len(docs[d]) for d, *_ in rows], pa.int64()),
                pa.array([first + q for *_, q, _ in rows], pa.int64()),
                pa.array([o for *_, o in rows], pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += rows[-1][3] + 1
            held = 0
            ids.clear()
            docs.clear()
            return out

        for batch in batches:
            for doc_id, text, near in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if held >= shard_tokens or near != group and held >= shard_tokens // 2:
                    yield packed()
                group = near
                ids.append(doc_id)
                docs.append(np.frombuffer(text.as_py(), "<u4"))
                held += len(docs[-1])
        if docs:
            yield packed()

    dealt = deal_by_seed(tokens, shards, statistics, n_docs, shards // 2 + 1)
    return dealt.select("doc_id", "ids", "near").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a sequence, its ids given by their CRC-32."""
    pieces = pack_documents(read(spark, root, "documents"), tokenizer_file("TOKENIZER_DIR", "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
