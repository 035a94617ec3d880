"""Turns a document table into packed training sequences, stage by stage.

Low-quality documents are dropped, one document of each group of near copies stays, passages that
repeat earlier text are cut, secrets are masked, and what is left is packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read, tokenizer_file
from vitrine.llm.near_copies import drop_near_copies
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality_scores import fit_quality_model, is_held_out, quality_score
from vitrine.llm.repeats import remove_repeats
from vitrine.llm.secret_scan import mask_secrets
from vitrine.session import materialize

LEAST_QUALITY = 0.3


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with a new text and, where there is one, its length."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least ``LEAST_QUALITY``."""
    labels = read(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return docs.where(quality_score(F.col("text"), fit_quality_model(docs, labels)) >= LEAST_QUALITY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; texts without such passages stay as they are."""
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("text"))
    return with_text(remove_repeats(docs), text, docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_text(mask_secrets(docs), F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("TOKENIZER_DIR", "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, writing each result to the shared work folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
