"""Encodes texts into the pieces of a byte-pair SentencePiece model, and decodes them.

No piece of such a model has a space after another character. Text between spaces is therefore
encoded by itself, once for each worker that meets it, and a long document is cut before a space
anywhere: its parts are encoded by many tasks and their pieces put together in order.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read, tokenizer_file
from vitrine.llm.words import WordMemo
from vitrine.session import materialize

SPACED = re.compile(r" *[^ ]+| +$")
SPACE = "▁".encode()
TEXTS = 256  # texts whose words are encoded together


class PieceCodec:
    """Encodes and decodes whole texts with one model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        alone = [self.library.piece_to_id("▁")]  # the space that ends a text
        self.by_word = WordMemo(lambda w: np.array(self.library.encode(w) if w else alone, "<i4").tobytes())
        ids = range(self.library.vocab_size())
        self.text = [bytes([int(self.library.id_to_piece(i)[1:-1], 16)]) if self.library.is_byte(i)
                     else b"" if self.library.is_control(i) else self.library.id_to_piece(i).encode() for i in ids]

    @staticmethod
    def words(text: str, begins: bool) -> list[str]:
        """``text`` cut at the spaces that begin its words; each word goes without that space."""
        if not text:
            return []
        words = text.split(" ")
        if "" in words[int(not begins):]:  # several spaces in a row belong to the word after them
            words = SPACED.findall(text)
            return [*words[:int(begins)], *(w[1:] for w in words[int(begins):])]
        return words if begins else words[1:]

    def encode(self, texts: Sequence[str], begins: Sequence[bool]) -> list[np.ndarray]:
        """Ids of each of ``texts``; one that doesn't begin its document must begin with a space."""
        out = []
        for at in range(0, len(texts), TEXTS):
            lists = [self.words(t, b) for t, b in zip(texts[at:at + TEXTS], begins[at:at + TEXTS], strict=True)]
            # The library puts a space before what it encodes, which is the one that was cut off. A call costs
            # as much as hundreds of words, so the new words of many texts are encoded together.
            new = [w for w in set().union(*lists) if w and w not in self.by_word]
            self.by_word.learn(new, [array("i", ids).tobytes() for ids in self.library.encode(new, num_threads=1)])
            out += [np.frombuffer(b"".join(map(self.by_word.__getitem__, words)), "<i4") for words in lists]
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist())).replace(SPACE, b" ").decode(errors="replace")[1:]


@lru_cache(1)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(documents: DataFrame, model: str, part_chars: int = 65_536) -> DataFrame:
    """``doc_id``, ``text`` and ``ids``, the pieces of the text, for every row of ``documents``.

    ``model`` is the path of a SentencePiece model. Ids are those of the library without begin and end
    marks. A null text counts as empty and has no pieces. Repeated rows are encoded each by itself; other
    columns are ignored.
    """
    content = Path(model).read_bytes()

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series, part: pd.Series) -> pd.Series:
        return pd.Series(codec(content).encode(texts.tolist(), (part == 0).tolist()))

    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = docs.where(F.length("text") <= part_chars).withColumn("ids", encode("text", F.lit(0)))
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{part_chars}}}[^ ]*"), F.lit(0))
    long = (docs.where(F.length("text") > part_chars).withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", F.posexplode(parts).alias("part", "text")).repartition("row", "part")
            .withColumn("ids", encode("text", "part")).groupBy("row", "doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("part", "text", "ids"))).alias("parts"))
            .select("doc_id", F.array_join("parts.text", "").alias("text"), F.flatten("parts.ids").alias("ids")))
    return short.unionByName(long)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text that the pieces ``ids`` stand for."""
    content = Path(model).read_bytes()

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(codec(content).decode)

    return decode(ids)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every document, and whether decoding them gives its text back."""
    model = tokenizer_file("TOKENIZER_DIR", "piece_bpe_32k.model")
    encoded = encode_texts(read(spark, root, "documents"), model).select("doc_id", "ids", F.sha2("text", 256).alias("text_hash"))
    # Encoding and decoding in one task would take two Python processes with a model each.
    return materialize(encoded, "pieces", batch_rows=4 * TEXTS).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
        (F.sha2(decode_pieces(F.col("ids"), model), 256) == F.col("text_hash")).alias("restored"))
