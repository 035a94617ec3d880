"""Quality rules whose verdict an isolation forest gives.

Rule statistics of ordinary documents lie close together. Random splits therefore separate unusual
documents after few steps, so that short paths through random trees mark them. How short is too
short is set on labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.session import materialize

SYMBOLS = b"#*$%&|<>"
RULE_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long"
STAT_NAMES = [c.split()[0] for c in RULE_STATS.split(", ")]
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first


def repeated_words(ids: np.ndarray, window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found twice or more. ``ids`` numbers equal words alike."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    runs, width = ids, 1
    while width < window:  # number equal runs alike, each time of more words
        step = min(width, window - width)
        m = len(ids) - width - step + 1
        runs = np.unique(runs[:m] * (int(runs.max()) + 1) + runs[step:step + m], return_inverse=True)[1]
        width += step
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[:n] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def rule_stats(text: bytes | None) -> tuple[int, ...]:
    """The numbers named in ``RULE_STATS``."""
    text = text or b""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]

    def held(characters: bytes) -> int:
        return len(joined) - len(joined.translate(None, characters))

    return (len(words), len(joined) - held(CONTINUED), held(SYMBOLS), len(lines) - len(set(lines)), repeated_words(ids),
            held(LETTERS))


def features(stats: pd.DataFrame, prior_chars: int = 200, prior_words: int = 40) -> np.ndarray:
    """Shares of symbols and capitals and the mean length of words.

    Every text counts as a little longer than it is, so that a few characters don't make a short one unusual.
    """
    chars, words = stats["word_chars"] + prior_chars, stats["n_words"] + prior_words
    return np.c_[stats["n_symbols"] / chars, stats["n_upper"] / chars, chars / words]


class Forest(NamedTuple):
    """Complete binary trees in arrays: node i splits into 2i + 1 and 2i + 2. ``limit`` is the least score kept."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    depth: int
    limit: float

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row; a path ends in a leaf, which adds what its rows would still take."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] >= split[at])
            total += length[at]
        return total / len(self.feature)


def usual_path(n: int) -> float:
    """Mean length of an unsuccessful search in a binary search tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_tree(x: np.ndarray, seed: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, splits and path lengths of a tree that separates the rows of ``x`` at random."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** (depth + 1) - 1
    feature, split, length = np.zeros(nodes, np.int64), np.full(nodes, -np.inf), np.zeros(nodes)
    held, ended = {0: x}, {}
    for node in range(nodes):
        here, level = held.pop(node), int(np.log2(node + 1))
        low, high = (here.min(0), here.max(0)) if len(here) else (np.zeros(x.shape[1]),) * 2
        wide = np.flatnonzero(high > low)
        if node not in ended and (level == depth or len(here) < 2 or not len(wide)):
            ended[node] = level + usual_path(len(here))
        if level == depth:
            length[node] = ended[node]
        elif node in ended:  # a path that has ended runs on to the lowest level unchanged
            held[2 * node + 1], held[2 * node + 2] = here[:0], here
            ended[2 * node + 1] = ended[2 * node + 2] = ended[node]
        else:
            feature[node] = f = rng.choice(wide)
            split[node] = s = rng.uniform(low[f], high[f])
            above = here[:, f] >= s
            held[2 * node + 1], held[2 * node + 2] = here[~above], here[above]
    return feature, split, length


def fit_forest(documents: DataFrame, labels: DataFrame, trees: int = 200, tree_rows: int = 64, depth: int = 6,
               good_lost: float = 0.005) -> Forest | None:
    """Fits the forest and its limit on all labelled documents.

    The documents are dealt to the trees by hash, each to as many that a tree gets about ``tree_rows`` of
    them or more. Of all good documents, ``good_lost`` have paths shorter than the limit. Of repeated labels
    the lower counts. Without at least 20 labelled documents, a good one among them, there is no forest.
    """
    known = (labels.where("quality in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("_labelled"))
             .agg(F.min("quality").alias("_quality")))
    found = materialize(measure_texts(documents).join(known, F.col("doc_id") == F.col("_labelled"))
                        .select("doc_id", "_quality", "stats.*").where("n_words >= 10"), "labelled_rules")
    good = found.where("_quality = 1")
    n, n_good = found.count(), good.count()
    if n < 20 or not n_good:
        return None

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        tree = int(rows["tree"].iloc[0])
        return pd.DataFrame({"tree": [tree], **{name: [part.tolist()] for name, part in zip(
            ("feature", "split", "length"), grow_tree(features(rows), tree, depth), strict=True)}})

    copies = F.explode(F.sequence(F.lit(1), F.lit(-(-trees * tree_rows // n))))
    dealt = found.withColumn("copy", copies).withColumn("tree", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(trees)))
    grown = (dealt.groupBy("tree").applyInPandas(grow, "tree long, feature array<long>, split array<double>, length array<double>")
             .toPandas().sort_values("tree"))
    forest = Forest(*(np.stack(grown[c]) for c in ("feature", "split", "length")), depth, -np.inf)
    shortest = good.select(path_length(forest, F.struct(*STAT_NAMES)).alias("path")).orderBy("path").limit(int(good_lost * n_good) + 1)
    return forest._replace(limit=shortest.agg(F.max("path")).first()[0])


def measure(text: Column) -> Column:
    """Rule statistics of a text column, as a struct."""
    @F.pandas_udf(RULE_STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rule_stats(t) for t in texts], columns=STAT_NAMES)

    return stats(text.cast("binary"))


def measure_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the rule statistics of the text. Documents that were measured stay as they are."""
    if "text" not in documents.columns:
        return documents.select("doc_id", "stats")
    return documents.select("doc_id", measure(F.col("text")).alias("stats"))


def path_length(forest: Forest, stats: Column) -> Column:
    """Mean length of the paths that rule statistics take through the forest."""
    @F.pandas_udf("double")
    def length(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.path_lengths(features(rows)))

    return length(stats)


def check_texts(documents: DataFrame, forest: Forest | None, least_words: int = 10,
                most_repeated: int = 20) -> DataFrame:
    """``doc_id``, the rule statistics, ``base_failed``, ``path_length`` and ``kept`` for every row.

    A text fails outright with fewer than ``least_words`` words or if more than ``most_repeated`` percent
    of them lie in repeated runs. Others are kept unless the forest isolates them in fewer steps than
    its limit. Null counts as empty. Other columns are ignored. The texts may have been measured before.
    """
    measured = measure_texts(documents)
    steps = F.lit(None).cast("double") if forest is None else path_length(forest, F.col("stats"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    unusual = F.lit(False) if forest is None else F.col("path_length") < forest.limit
    return (measured.withColumn("path_length", steps).select("doc_id", "stats.*", "path_length")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~unusual))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    docs = materialize(measure_texts(read(spark, root, "documents")), "rule_stats")
    checked = check_texts(docs, fit_forest(docs, read(spark, root, "labels")))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "path_length")
