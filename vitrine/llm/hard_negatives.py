"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Scores are exact inner products of integers, by the method of Four Russians. The candidates' integers
are cut into bit planes, and eight dimensions of a plane make a byte. For each group of eight
dimensions an anchor has a table with the sums of all 256 subsets of its own entries. A plane's share
of the score is then one look-up for each byte, and the planes are added with shifts.

Anchors and candidates meet in blocks: every task scores one group of anchors against one block of
candidates and returns only the best of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.vectors import matrix, on_grid
from vitrine.session import materialize

# Most candidates or anchors in a task, and how many of them are scored at a time.
BLOCK = 20_000
ANCHORS, CANDIDATES = 64, 1024

SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def bit_planes(values: np.ndarray, width: int) -> np.ndarray:
    """Bytes ``[row, plane, group of eight dimensions]`` of ``width``-bit integers, the sign's plane first."""
    planes = [np.packbits((values >> b & 1).astype(np.uint8), axis=1) for b in reversed(range(width))]
    return np.stack(planes, axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(planes, axis=2).astype(np.int64)
    out = -bits[:, 0]
    for b in range(1, bits.shape[1]):
        out = 2 * out + bits[:, b]
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, byte, anchor]``: sum of the anchor's entries that the bits of ``byte`` pick from a group."""
    groups = anchors.reshape(len(anchors), -1, 8)
    return np.stack([SUBSETS @ groups[:, g].T for g in range(groups.shape[1])])


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products ``[anchor, candidate]`` of integer ``anchors`` and candidates in bit planes."""
    tables = subset_sums(anchors)
    out = np.empty((len(anchors), len(planes)), np.int64)
    for at in range(0, len(planes), CANDIDATES):
        part = planes[at:at + CANDIDATES]
        sum_ = np.zeros((len(part), len(anchors)), np.int64)
        for b in range(part.shape[1]):
            plane = tables[0][part[:, b, 0]]
            for g in range(1, part.shape[2]):
                plane += tables[g][part[:, b, g]]
            sum_ = 2 * sum_ + (plane if b else -plane)
        out[:, at:at + CANDIDATES] = sum_.T
    return out


def best(scored: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(anchor, candidate)`` of the ``k`` highest allowed scores of each anchor, earlier candidates first."""
    if scored.shape[1] > k:
        held = np.where(allowed, scored, np.iinfo(np.int64).min)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    anchor, candidate = np.nonzero(allowed)
    order = np.lexsort((candidate, -scored[anchor, candidate], anchor))
    anchor, candidate = anchor[order], candidate[order]
    rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[rank < k], candidate[rank < k]


def planes_of(rows: pd.DataFrame, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows["planes"]), np.uint8).reshape(len(rows), width, -1)


def in_blocks(anchors: pd.DataFrame, candidates: pd.DataFrame, width: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """``anchors`` a few at a time, with their scores for all ``candidates``."""
    planes = planes_of(candidates, width)
    for at in range(0, len(anchors), ANCHORS):
        some = anchors.iloc[at:at + ANCHORS]
        yield some, scores(planes, from_planes(planes_of(some, width)))


def table_of(anchors: pd.DataFrame, candidates: pd.DataFrame, scored: np.ndarray, found: tuple, **more) -> pd.DataFrame:
    """The ``found`` places as rows."""
    a, c = found
    return pd.DataFrame({"anchor": anchors["row"].to_numpy()[a], "anchor_id": anchors["id"].to_numpy()[a],
                         "id": candidates["id"].to_numpy()[c], "score": scored[a, c]} | more)


def nearest_of_label(anchors: pd.DataFrame, candidates: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The ``k`` best other candidates with each anchor's label."""
    out = [pd.DataFrame({"anchor": [], "anchor_id": [], "id": [], "score": []}, dtype=np.int64)]
    candidates = candidates.sort_values(["id", "row"])
    by_label = dict(list(candidates.groupby("label")))
    for label, mine in anchors.groupby("label"):
        if label in by_label:
            others = by_label[label]
            for some, scored in in_blocks(mine, others, width):
                other = some["row"].to_numpy()[:, None] != others["row"].to_numpy()
                out.append(table_of(some, others, scored, best(scored, other, k)))
    return pd.concat(out, ignore_index=True)


def nearest_below(anchors: pd.DataFrame, candidates: pd.DataFrame, width: int, k: int, low: int, high: int) -> pd.DataFrame:
    """For each anchor and positive, the ``k`` best candidates of other labels within the limits."""
    out = [pd.DataFrame({"anchor": [], "anchor_id": [], "id": [], "score": [], "place": []}, dtype=np.int64)]
    candidates = candidates.sort_values(["id", "row"])
    for some, scored in in_blocks(anchors, candidates, width):
        other = some["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
        positives = [list(p) for p in some["positive_scores"]]
        for place in range(max(map(len, positives))):
            # Without a positive at this place the limits are 1 and 0, which no score meets.
            limits = np.array([(low * p[place], high * p[place]) if place < len(p) else (1, 0) for p in positives])
            fits = other & (100 * scored >= limits[:, :1]) & (100 * scored <= limits[:, 1:])
            out.append(table_of(some, candidates, scored, best(scored, fits, k), place=place))
    return pd.concat(out, ignore_index=True)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` of the same label, up to ``negatives`` rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors. Scores are
    inner products of ``floor(scale * c)``. A negative's score lies between ``low`` and ``high`` percent
    of the positive's. Higher scores come first, equal ones by ``vec_id``. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null label or id take no part, nor do those whose vector is null or has an entry that is null,
    not finite or at least 2**20. Shorter vectors are filled up with zeros. Repeated rows are rows of their
    own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    grid = on_grid(vectors.where("label is not null and vec_id is not null"), "embedding", scale)
    top = grid.agg(F.max(F.array_max(F.transform("grid", F.abs)))).first()[0] or 0
    width = int(top).bit_length() + 1

    @F.arrow_udf("binary")
    def packed(grids: pa.Array) -> pa.Array:
        return pa.array([p.tobytes() for p in bit_planes(matrix(grids), width)], pa.binary())

    rows = materialize(grid.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"),
                                   F.col("label").cast("long").alias("label"), packed("grid").alias("planes"),
                                   F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "bit_planes")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = max(-(-n // BLOCK), 1)
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(-(-n_anchors // BLOCK), -(-tasks // blocks))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Every row with its ``own`` block, once for each of the ``other`` side's."""
        columns = [F.col(c).alias(c) for c in table.columns]  # new columns, since both sides stem from ``rows``
        return table.select(*columns, F.pmod(F.xxhash64("row"), F.lit(n_own)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    def meet(anchors: DataFrame, function, schema: str) -> DataFrame:
        left = dealt(anchors, "group", groups, "block", blocks).groupBy("group", "block")
        right = dealt(rows.drop("is_anchor"), "block", blocks, "group", groups).groupBy("group", "block")
        return left.cogroup(right).applyInPandas(
            lambda a, c: function(a, c) if len(a) and len(c) else pd.DataFrame(columns=[f.split()[0] for f in schema.split(", ")]),
            schema)

    anchors = rows.where("is_anchor").drop("is_anchor")
    found = "anchor long, anchor_id long, id long, score long"
    order = [F.desc("score"), "id"]
    near = (meet(anchors, lambda a, c: nearest_of_label(a, c, width, positives), found)
            .withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(*order)) - 1)
            .where(F.col("place") < positives))
    near = materialize(near, "positives")
    known = near.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))),
                                                   lambda p: p["score"]).alias("positive_scores"))
    ranked = (meet(anchors.join(known, F.col("row") == F.col("anchor")).drop("anchor"),
                   lambda a, c: nearest_below(a, c, width, negatives, low, high), f"{found}, place long")
              .withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "place").orderBy(*order)))
              .where(F.col("rank") <= negatives))
    positive = near.select("anchor", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(positive, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
