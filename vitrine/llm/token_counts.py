"""Token counts by a tokenizer compiled into a finite-state transducer.

Texts are cut into pieces anywhere. The transducer's run over a piece depends on the state in which
it is entered, but only up to the first white space, where every run is back in the first state. A
piece's state map is therefore its text before that point, the tokens after it, and the unfinished
word at its end. Such maps compose associatively, so the pieces of one long document are counted by
many tasks and their maps then combined in order.
"""

from __future__ import annotations

import json
from functools import lru_cache, reduce
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read, tokenizer_file
from vitrine.llm.transducer import WordTransducer
from vitrine.llm.words import WordMemo, WordSplitter

SPACES = b" \t\n\r\x0b\x0c"
MAP_TYPE = "head binary, tokens long, tail binary"


class StateMap(NamedTuple):
    """How a piece of text drives the transducer; ``tokens`` is None if the piece has no white space."""

    head: bytes
    tokens: int | None
    tail: bytes


class TokenCounter:
    """Counts tokens of whole texts, and makes and composes the state maps of pieces."""

    def __init__(self, definition: str):
        self.splitter = WordSplitter(definition)
        model = json.loads(definition)["model"]
        self.transducer = WordTransducer(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.by_word = WordMemo(self.transducer.count)
        self.by_text = WordMemo(self._between_spaces)

    def _between_spaces(self, text: bytes) -> int:
        if self.splitter.holds_special(text):
            return len(self.splitter.library.encode(text.decode(), add_special_tokens=False).ids)
        return sum(map(self.by_word.__getitem__, self.splitter.words(text)))

    def count(self, text: bytes) -> int:
        return sum(map(self.by_text.__getitem__, text.split()))

    def state_map(self, piece: bytes) -> StateMap:
        parts = piece.split(None, 1) if piece[:1] not in SPACES or not piece else [b"", piece]
        if len(parts) < 2 and (not piece or piece[-1:] not in SPACES):
            return StateMap(piece, None, b"")
        head, rest = parts[0], parts[1] if len(parts) > 1 else b""
        words = rest.split()
        tail = words.pop() if words and rest[-1:] not in SPACES else b""
        return StateMap(head, sum(map(self.by_text.__getitem__, words)), tail)

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.tokens is None:
            return StateMap(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return StateMap(a.head, a.tokens, a.tail + b.head)
        return StateMap(a.head, a.tokens + self.count(a.tail + b.head) + b.tokens, b.tail)

    def total(self, m: StateMap) -> int:
        return self.count(m.head) + (m.tokens or 0) + self.count(m.tail)


@lru_cache(1)
def counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, tokenizer: str, piece_chars: int = 65_536) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``documents``.

    ``tokenizer`` is the path of a byte-pair tokenizer's JSON file. Counts are those of the
    tokenizers library without added special tokens; a null text counts as empty. Repeated rows and
    null ids are counted row by row. Other columns are ignored.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(counter(definition).count)

    @F.pandas_udf(MAP_TYPE)
    def state_maps(pieces: pd.Series) -> pd.DataFrame:
        maps = pd.DataFrame(list(map(counter(definition).state_map, pieces)), columns=StateMap._fields)
        return maps.astype({"tokens": "Int64"})

    def compose(key: tuple, maps: pd.DataFrame) -> pd.DataFrame:
        c = counter(definition)
        ordered = [StateMap(h, None if pd.isna(n) else int(n), t)
                   for h, n, t in maps.sort_values("piece")[["head", "tokens", "tail"]].itertuples(index=False)]
        return pd.DataFrame({"doc_id": pd.Series([key[1]], dtype="Int64"), "n_bytes": [key[2]],
                             "n_tokens": [c.total(reduce(c.compose, ordered))]})

    size = F.length("text")
    short = docs.where(size <= piece_chars).select(
        "doc_id", "n_bytes", tokens(F.col("text").cast("binary")).alias("n_tokens"))
    pieces = (docs.where(size > piece_chars).withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", "n_bytes", F.posexplode(_cut("text", piece_chars)).alias("piece", "text"))
              .repartition("row", "piece"))
    long = (pieces.withColumn("map", state_maps(F.col("text").cast("binary")))
            .select("row", "doc_id", "n_bytes", "piece", "map.*")
            .groupBy("row", "doc_id", "n_bytes")
            .applyInPandas(compose, "doc_id long, n_bytes long, n_tokens long"))
    return short.unionByName(long)


def _cut(column: str, chars: int) -> Column:
    return F.regexp_extract_all(F.col(column), F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))


def document_token_counts(spark: SparkSession, root: str, token_limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they are more than a context of ``token_limit`` holds."""
    counts = count_tokens(read(spark, root, "documents"), tokenizer_file("TOKENIZER_DIR", "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)
