"""Joins texts whose word n-grams overlap, comparing MinHash values only as far as each pair deserves.

Equal texts form one class, which one of them represents. Representatives that agree in a band of
MinHash values share a bucket, and all pairs in a bucket are compared. For each pair, values are compared
step by step. It is dropped once the posterior probability that its similarity reaches the threshold is
below a tolerance. The n-grams of the pairs that remain are compared exactly.

The pairs of small buckets are rows of a table. A large bucket is dealt into blocks, and each task compares
two of them. It returns how many similar texts each text has and one link that connects it to them, so a
group of near copies takes time for all its pairs but no rows for them. A pair counts in the first band
that it agrees in and nowhere else.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.llm.components import connected_components
from vitrine.llm.repeats import window_hashes
from vitrine.session import materialize

VALUES, BAND = 96, 4
STEP = 16
# Members of a bucket whose pairs are rows, and members and bytes of text in a block of a larger one.
SMALL = 9
BLOCK, BLOCK_BYTES = 500, 8_000_000
PAIRS = 50_000  # pairs whose values a task compares at a time


@lru_cache(1)
def multipliers() -> np.ndarray:
    return np.random.default_rng(0).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; a shorter text is one run, an empty one has none."""
    words = (text or b"").split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.unique(window_hashes(hashes, min(size, len(words)))) if words else hashes


def min_hashes(hashes: np.ndarray, block: int = 4096) -> bytes:
    """For each of the hash functions the least value over ``hashes``, as 32-bit numbers; empty for none."""
    if not len(hashes):
        return b""
    parts = [(multipliers()[:, None] * hashes[i:i + block]).min(1) for i in range(0, len(hashes), block)]
    return (np.min(parts, 0) >> np.uint64(32)).astype("<u4").tobytes()


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Matches among ``compared`` values from which a pair may still be similar enough.

    With every similarity equally likely beforehand, the posterior probability of at least ``threshold``
    after m matches is that of at most m successes in one trial more than were compared.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * threshold**m * (1 - threshold)**(compared + 1 - m)
        if below >= tolerance:
            return m
    return compared


def may_be_similar(a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Which rows of MinHash values survive the comparison, ``STEP`` values at a time."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for at in range(0, VALUES, STEP):
        matches[alive] += (a[alive, at:at + STEP] == b[alive, at:at + STEP]).sum(1)
        alive = alive[matches[alive] >= fewest_matches(at + STEP, threshold, tolerance)]
    return np.isin(np.arange(len(a)), alive)


def text_key(text: Column) -> Column:
    """Names a text by its content; null is like empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def first_common_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each two rows of MinHash values the first band in which they agree, or -1."""
    same = (a == b).reshape(len(a), VALUES // BAND, BAND).all(2)
    return np.where(same.any(1), same.argmax(1), -1)


def are_similar(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of ``sets``, at places ``a`` (in order) and ``b``, have a Jaccard similarity of ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    held, both = np.zeros(sizes.sum(), np.int32), np.zeros(len(a), np.int64)
    first = np.flatnonzero(np.diff(a, prepend=-1))
    for at, end in zip(first, [*first[1:], len(a)], strict=True):
        others = b[at:end]
        held[codes[a[at]]] = 1
        both[at:end] = np.add.reduceat(held[np.concatenate([codes[i] for i in others])],
                                       np.cumsum(sizes[others]) - sizes[others])
        held[codes[a[at]]] = 0
    return both / (sizes[a] + sizes[b] - both) >= threshold


def least_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest that links ``a`` to ``b`` connect it to."""
    least = np.arange(n)
    while True:
        low, after = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == least).all():
            return least
        least = after


def compare_blocks(rows: pd.DataFrame, threshold: float, tolerance: float) -> pd.DataFrame:
    """Texts of two blocks of a bucket, or of one, with the number of similar texts and a text they are connected to."""
    rows = rows.sort_values("own", kind="stable", ignore_index=True)
    band, one_block = rows["band"][0], rows["i"][0] == rows["j"][0]
    values = np.frombuffer(b"".join(rows["signature"]), "<u4").reshape(-1, VALUES)
    n = len(rows)
    middle = n if one_block else int((rows["own"] == rows["i"]).sum())
    pairs = []
    step = max(PAIRS // n, 1)
    for at in range(0, middle, step):
        a, b = (x.ravel() for x in np.meshgrid(np.arange(at, min(at + step, middle)),
                                               np.arange(at + 1 if one_block else middle, n), indexing="ij"))
        a, b = a[a < b], b[a < b]
        mine = first_common_band(values[a], values[b]) == band
        a, b = a[mine], b[mine]
        likely = may_be_similar(values[a], values[b], threshold, tolerance)
        pairs.append((a[likely], b[likely]))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else np.zeros((2, 0), int)
    if len(a):
        similar = are_similar([np.frombuffer(s, np.uint64) for s in rows["shingles"]], a, b, threshold)
        a, b = a[similar], b[similar]
    links = np.bincount(np.concatenate([a, b]), minlength=n)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"text_key": rows["text_key"][linked].array, "near": rows["text_key"][least_connected(n, a, b)[linked]].array,
                         "n": links[linked]})


def shared_buckets(signatures: DataFrame) -> DataFrame:
    """``text_key``, ``band`` and ``bucket`` of texts that are not alone there, with the bucket's ``size`` and ``bytes``."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(VALUES // BAND - 1)),
                        lambda i: F.xxhash64(i, F.substring("signature", i * (4 * BAND) + 1, F.lit(4 * BAND))))
    members = signatures.where(F.length("signature") > 0).select("text_key", "n_bytes", F.posexplode(bands).alias("band", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("n_bytes").alias("bytes")).where("size > 1")
    return materialize(members.drop("n_bytes").join(sizes, "bucket"), "buckets")


def pairs_of_blocks(buckets: DataFrame, block: int) -> DataFrame:
    """A row for each text and each pair ``(i, j)`` of blocks of its bucket that has the text's ``own`` block."""
    blocks = F.ceil(F.greatest(F.col("size") / block, F.col("bytes") / BLOCK_BYTES)).cast("int")
    dealt = buckets.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    each = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return each.select("text_key", "band", "bucket", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def similar_texts(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4,
                  size: int = 5, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Links ``(text_key, near, n)`` between different texts, and all texts ``(text_key, first_id)``.

    The sum of a text's ``n`` is the number of texts similar to it. Links to ``near`` connect them all.
    """
    @F.pandas_udf("binary")
    def signature(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: min_hashes(shingles(t, size)))

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, band: pd.Series) -> pd.Series:
        values = [np.frombuffer(b"".join(x), "<u4").reshape(-1, VALUES) for x in (a, b)]
        return pd.Series(may_be_similar(*values, threshold, tolerance) & (first_common_band(*values) == band.to_numpy()))

    @F.pandas_udf("binary")
    def shingle_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t, size).tobytes())

    @F.pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> float:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both / (len(x) + len(y) - both)
        return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)])

    texts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text"))
    signatures = materialize(texts.withColumn("signature", signature("text")).groupBy("text_key")
                             .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
                                  F.first(F.octet_length("text")).alias("n_bytes")), "signatures")

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            own = table.select(F.col("text_key").alias(f"{side}_key"), F.col(column).alias(f"{side}_{column}"))
            pairs = pairs.join(own, F.col(side) == F.col(f"{side}_key")).drop(f"{side}_key")
        return pairs

    buckets = shared_buckets(signatures)
    small, large = buckets.where(F.col("size") <= SMALL), buckets.where(F.col("size") > SMALL)
    pairs = (small.select("bucket", "band", F.col("text_key").alias("a"))
             .join(small.select("bucket", F.col("text_key").alias("b")), "bucket").where("a < b")
             .groupBy("a", "b").agg(F.min("band").alias("band")))
    pairs = with_both(pairs, signatures, "signature")
    pairs = materialize(pairs.where(likely("a_signature", "b_signature", "band")).select("a", "b"), "likely_pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).union(large.select("text_key")).distinct()
    sets = materialize(texts.join(involved, "text_key", "left_semi").dropDuplicates(["text_key"])
                       .select("text_key", shingle_set("text").alias("shingles")), "shingle_sets")
    single = with_both(pairs, sets, "shingles").where(jaccard("a_shingles", "b_shingles") >= threshold)
    ends = F.explode(F.array(F.struct(F.col("a").alias("text_key"), F.col("b").alias("near")),
                             F.struct(F.col("b").alias("text_key"), F.col("a").alias("near")))).alias("end")
    counted = (pairs_of_blocks(large, block).join(signatures.select("text_key", "signature"), "text_key").join(sets, "text_key")
               .groupBy("bucket", "i", "j").applyInPandas(lambda rows: compare_blocks(rows, threshold, tolerance),
                                                          "text_key binary, near binary, n long"))
    links = single.select(ends).select("end.*", F.lit(1).cast("long").alias("n")).unionByName(counted)
    return materialize(links, "similar_texts"), signatures.select("text_key", "first_id")


def near_copy_classes(documents: DataFrame, threshold: float = 0.8, block: int = BLOCK) -> DataFrame:
    """``text_key``, ``class_key`` and ``n_links`` for every different text of ``documents``.

    Texts connected by links of at least ``threshold`` share a ``class_key``. ``n_links`` counts the
    other texts that a text was found similar to. Large groups are compared in blocks of about ``block`` texts.
    """
    links, texts = similar_texts(documents, threshold, block=block)
    components = connected_components(links.select(F.col("text_key").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy(F.col("text_key").alias("node")).agg(F.sum("n").alias("n"))
    found = components.join(counts, "node")
    return (texts.join(found, F.col("text_key") == F.col("node"), "left")
            .select("text_key", "first_id", F.coalesce("component", "text_key").alias("class_key"),
                    F.coalesce("n", F.lit(0)).alias("n_links")))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document its class, named by the smallest id in it, and the links of its text."""
    docs = read(spark, root, "documents")
    texts = near_copy_classes(docs)
    names = texts.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    named = texts.join(names, "class_key").select("text_key", "class_id", "n_links")
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(named, "text_key")
            .select("doc_id", "class_id", "n_links"))


def drop_near_copies(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one row of each class of equal and similar texts, that with the smallest ``doc_id``.

    Rows without an id go first. Texts without a word are equal to each other.
    """
    last = F.lit(2**63 - 1)
    texts = near_copy_classes(documents, threshold).withColumn("_id", F.coalesce("first_id", last))
    kept = texts.groupBy("class_key").agg(F.min(F.struct("_id", "text_key")).alias("kept")) \
        .select("kept._id", F.col("kept.text_key").alias("_text"))
    keyed = documents.withColumns({"_id": F.coalesce("doc_id", last), "_text": text_key(F.col("text"))})
    return keyed.join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).drop("_id", "_text")
