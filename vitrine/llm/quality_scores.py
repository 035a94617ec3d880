"""Scores text quality by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are built from labelled texts. A text is compressed with both, in short
blocks so that the dictionaries matter to its end, and the difference of the sizes in proportion to
its length is turned into a probability by a logistic curve fitted to labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read

BLOCK = 512
DICTIONARY_BYTES = 32_768
DICTIONARY_BLOCKS = 8_000
# Short texts say little: each counts as this many bytes longer, with the difference usual in good text.
PRIOR_BYTES, PRIOR_SHARE = 64, 0.05


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def build_dictionary(texts: list[bytes]) -> bytes:
    parts = [b for t in texts for b in blocks(t)]
    np.random.default_rng(0).shuffle(parts)
    parts = parts[:DICTIONARY_BLOCKS]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too little text to train on; then the text itself serves
        return b"".join(parts)[:DICTIONARY_BYTES]


@lru_cache(4)
def compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, ...]:
    made = []
    for content in (good, bad):
        d = zstandard.ZstdCompressionDict(content or b" " * 8)
        d.precompute_compress(level=1)
        made.append(zstandard.ZstdCompressor(dict_data=d, write_checksum=False, write_content_size=False,
                                             write_dict_id=False))
    return tuple(made)


def size_difference(text: bytes | None, good: bytes, bad: bytes) -> float:
    """By how much of its length the good dictionary compresses ``text`` better than the bad one."""
    with_good, with_bad = compressors(good, bad)
    gain = sum(len(with_bad.compress(b)) - len(with_good.compress(b)) for b in blocks(text or b""))
    return (gain + PRIOR_BYTES * PRIOR_SHARE) / (len(text or b"") + PRIOR_BYTES)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve for ``y`` over ``x``, by Newton's method."""
    scale = x.std() or 1.0
    design, beta = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - penalty * beta
        beta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2), slope)
    return float(beta[0] / scale), float(beta[1])


def train(texts: list[bytes], labels: list[int]) -> QualityModel | None:
    """A model from labelled texts; None unless both labels occur at least twice."""
    by_label = {y: [t for t, label in zip(texts, labels, strict=True) if label == y] for y in (0, 1)}
    if min(map(len, by_label.values())) < 2:
        return None
    good, bad = (build_dictionary(by_label[y][::2]) for y in (1, 0))
    unseen = [(size_difference(t, good, bad), y) for y in (0, 1) for t in by_label[y][1::2]]
    return QualityModel(good, bad, *fit_logistic(*map(np.array, zip(*unseen, strict=True))))


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows_per_label: int = 3_000,
                      max_chars: int = 20_000) -> QualityModel | None:
    """Fits a model on a bounded sample: ``rows_per_label`` texts of each quality, chosen by hash.

    Texts over ``max_chars`` are left out of the sample. Of repeated labels the lower counts; null labels
    and labels without a document are ignored. Without labels of both kinds there is no model.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label) for y in (0, 1)]
    # At most twice rows_per_label pairs of numbers.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).withColumnRenamed("doc_id", "_labelled"))
    texts = (documents.where(F.length("text") <= max_chars).join(sample, F.col("doc_id") == F.col("_labelled"))
             .select("quality", F.col("text").cast("binary").alias("text"))
             .orderBy(F.xxhash64("text"), "quality").limit(2 * rows_per_label).collect())
    return train([bytes(r["text"]) for r in texts], [r["quality"] for r in texts])


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that ``text`` is good, from 0 to 1. Null counts as empty; without a model all get 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([size_difference(t, model.good, model.bad) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30))))

    return score(text.cast("binary"))


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept for measuring the model; never for documents without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document by a model that has not seen the held-out labels."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
