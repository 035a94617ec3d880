"""Exact ranks, tiles and percentiles without sending a whole group to one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row to a single
partition, and a grouped window or ``percentile`` aggregate puts a hot group
(one zip holding a third of all points, say) into one task. Here the rows are
range-partitioned on ``(keys, order)`` so a hot group spreads over many
partitions; each partition numbers its own rows, and a small table of
per-partition counts (one row per partition and group) supplies the offsets
that turn local numbers into exact global ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def distributed_rank(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (),
                     weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add exact 0-based ranks within each ``keys`` group under ``order``.

    Adds ``_rank_lo`` and ``_rank_hi`` (first and last rank the row covers; they
    differ only when ``weight`` says the row stands for several equal rows) and
    ``_n`` (the group's total weight). ``order`` must be a total order when
    ranks of distinct rows must be distinct (end it with a unique column).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    spread = (df.withColumn("_w", w)
              .repartitionByRange(n_parts, *[F.col(k) for k in keys], *order)
              .withColumn("_pid", F.spark_partition_id()))
    # Both the per-partition counts and the local ranks must see the same range
    # bounds; storing the partitioned rows once guarantees it (a recomputed range
    # exchange would sample anew) and cuts the lineage.
    spread = materialize(spread, "ranked_spread")
    # One row per (partition, group): a hot group appears at most n_parts times.
    per_part = spread.groupBy("_pid", *keys).agg(F.sum("_w").alias("_pt"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    per_part = (per_part
                .withColumn("_off", F.coalesce(
                    F.sum("_pt").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0).cast("long")))
                .withColumn("_n", F.sum("_pt").over(by_group)))
    local = spread.withColumn("_cum", F.sum("_w").over(
        Window.partitionBy("_pid", *keys).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    p = per_part.select(*[F.col(c).alias(f"_k_{c}") for c in ["_pid", *keys]], "_off", "_n")
    cond = F.lit(True)
    for c in ["_pid", *keys]:
        cond = cond & local[c].eqNullSafe(p[f"_k_{c}"])
    out = local.join(p, cond, "inner")
    return (out.withColumn("_rank_lo", F.col("_off") + F.col("_cum") - F.col("_w"))
               .withColumn("_rank_hi", F.col("_off") + F.col("_cum") - 1)
               .drop("_pid", "_cum", "_off", "_w", *[f"_k_{c}" for c in ["_pid", *keys]]))


class _Range(NamedTuple):
    """The rows of one order from ``first`` to before ``end`` (None: no limit), and how many lie before and in it."""

    order: str
    first: tuple | None
    end: tuple | None
    before: int
    rows: int


SAMPLE = 10_000
SAMPLE_MARGIN = 250


def ntiles(df: DataFrame, orders: Mapping[str, Column], tiles: int, rows_at_once: int = 1_000_000) -> dict[str, Column]:
    """``ntile(tiles)`` over several orders of a whole table, as columns to add to ``df``.

    Each order is a struct of sort values that no two rows share; all have the same type. Only the rows that start a
    tile are looked for. A sample tells about where each lies; all rows before that range are counted, and the search goes on
    inside it until it has at most ``rows_at_once`` rows, which are then ranked. ``df`` should be stored, as it is read several times.
    """
    kind = df.select(next(iter(orders.values()))).schema[0].dataType
    n = df.count()
    starts = [i * (n // tiles) + min(i, n % tiles) for i in range(1, min(tiles, n))]
    places = {(name, rank): _Range(name, None, None, 0, n) for name in orders for rank in starts}

    def at(values: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, kind.fields)])

    def inside(r: _Range) -> Column:
        return (orders[r.order] >= at(r.first) if r.first else F.lit(True)) & (orders[r.order] < at(r.end) if r.end else F.lit(True))

    while wide := {k: r for k, r in places.items() if r.rows > rows_at_once}:
        picks, counts = [], []
        for (name, rank), r in wide.items():
            chance = F.pmod(F.xxhash64(orders[name], F.lit(r.rows)), F.lit(1 << 40)) < int(SAMPLE / r.rows * (1 << 40))
            sample = F.array_sort(F.collect_list(F.when(inside(r) & chance, orders[name])))
            near = F.floor(F.size(sample) * ((rank - r.before) / r.rows)).cast("int")
            picks.append(F.struct(*[F.when(i >= 0, F.get(sample, i)) for i in (near - SAMPLE_MARGIN, near + SAMPLE_MARGIN)]))
        bounds = [(lo and tuple(lo) or r.first, hi and tuple(hi) or r.end) for (lo, hi), r in zip(df.agg(*picks).first(), wide.values())]
        for r, (lo, hi) in zip(wide.values(), bounds):
            counts += [F.count_if(inside(r) & ~inside(r._replace(first=lo))), F.count_if(inside(r._replace(first=lo, end=hi)))]
        counts = iter(df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first())
        for (k, r), (lo, hi), below, within in zip(wide.items(), bounds, counts, counts):
            rank = k[1] - r.before
            places[k] = (r._replace(end=lo, rows=below) if rank < below
                         else r._replace(first=lo, end=hi, before=r.before + below, rows=within) if rank < below + within
                         else r._replace(first=hi, before=r.before + below + within, rows=r.rows - below - within))

    ranges = list(dict.fromkeys(places.values()))
    found: dict[str, list[tuple]] = {name: [] for name in orders}
    if ranges:
        rows = df.select(F.explode(F.array_compact(F.array(*[
            F.when(inside(r), F.struct(F.lit(i).alias("i"), orders[r.order].alias("at"))) for i, r in enumerate(ranges)]))).alias("r"))
        wanted = [(F.col("r.i") == i) & F.col("rank").isin([rank - r.before + 1 for (_, rank), x in places.items() if x == r])
                  for i, r in enumerate(ranges)]
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("r.i").orderBy("r.at"))).where(reduce(or_, wanted))
        for r in ranked.select("r.*").collect():
            found[ranges[r["i"]].order].append(tuple(r["at"]))
    return {name: reduce(add, [(orders[name] >= at(x)).cast("int") for x in found[name]], F.lit(1)).alias(name) for name in orders}


# Percentile sketches find the part of a group's values that holds a percentile. They may err by one in ACCURACY of a
# group's ranks; a margin of ten times that on either side is kept.
ACCURACY = 10_000
MARGIN = 10 / ACCURACY


def grouped_percentiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Exact linearly interpolated percentiles of one column per group.

    For group size ``n`` and quantile ``q`` the result interpolates between the
    values at 0-based ranks ``floor(q (n-1))`` and ``ceil(q (n-1))`` of the
    ascending non-null values (``q = 0.5`` is the median: the mean of the two
    middle values for even ``n``). Returns one row per group having a non-null
    value, with ``keys`` and one column per quantile name.
    """
    return grouped_stats(df.where(F.col(value).isNotNull()), keys, {name: (value, q) for name, q in quantiles.items()}, {})


def grouped_stats(df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, tuple[str, float]],
                  other: Mapping[str, Column]) -> DataFrame:
    """Per group: exact percentiles ``{name: (column, q)}`` plus ordinary aggregates ``{name: Column}``.

    Percentiles are found by narrowing. Sketches first bound the few values around each. Then all others are only
    counted, in the gaps between these bounds, and the few are ranked. Nearly all rows are added up before any
    shuffle, so a group that holds a third of them never lands in one task. ``df`` is read twice.
    """
    keys = list(keys)
    wanted: dict[str, list[float]] = {}
    for column, q in percentiles.values():
        wanted.setdefault(column, []).append(q)
    bounds = [F.percentile_approx(F.col(c).cast("double"), [b for q in qs for b in (max(q - MARGIN, 0.0), min(q + MARGIN, 1.0))],
                                  ACCURACY).alias(f"_b{i}") for i, (c, qs) in enumerate(wanted.items())]
    # Stored, because a sketch that is computed again after a loss may give other bounds.
    groups = materialize(df.groupBy(*keys).agg(*[c.alias(name) for name, c in other.items()], *bounds), "group_bounds")

    def same_group(left: DataFrame, right: DataFrame) -> Column:
        return reduce(and_, [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys], F.lit(True))

    limits = groups.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[f"_b{i}" for i in range(len(wanted))])
    values = df.join(limits, same_group(df, limits)).select(*[df[k] for k in keys], F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), df[c].cast("double").alias("v"), F.col(f"_b{i}").alias("b"))
        for i, c in enumerate(wanted)])).alias("_x")).where("_x.v is not null")
    ends = F.transform(F.sequence(F.lit(0), F.size("_x.b") - 1, F.lit(2)),
                       lambda i: F.struct(F.get("_x.b", i).alias("lo"), F.get("_x.b", i + 1).alias("hi")))
    v = F.col("_x.v")
    steps = (values.select(*keys, F.col("_x.column").alias("_column"), v.alias("_v"),
                           F.size(F.filter(ends, lambda e: e["hi"] < v)).alias("_gap"),
                           F.when(F.exists(ends, lambda e: v.between(e["lo"], e["hi"])), v).alias("_near"))
             .groupBy(*keys, "_column", "_gap", "_near")
             .agg(F.count("*").alias("_c"), F.min("_v").alias("_first"), F.max("_v").alias("_last")))
    group = Window.partitionBy(*keys, "_column")
    # Partitioned by the keys alone, so that ranking and the last aggregate share one shuffle.
    ranked = (steps.repartition(*keys) if keys else steps).withColumns({
        "_end": F.sum("_c").over(group.orderBy("_first").rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("_c").over(group)})

    def at(rank: Column) -> Column:
        # A gap next to the wanted values may hold the lower or upper one of the two, at its very end or start.
        start, last = F.col("_end") - F.col("_c"), F.col("_end") - 1
        value = (F.when(rank == start, F.col("_first")).when((rank == last) | (F.col("_first") == F.col("_last")), F.col("_last"))
                 .otherwise(F.raise_error(F.lit("a percentile lies outside its bounds")).cast("double")))
        return F.max(F.when((start <= rank) & (rank <= last), value))

    found = []
    for name, (column, q) in percentiles.items():
        place = F.lit(float(q)) * (F.col("_n") - 1)
        here = F.col("_column") == list(wanted).index(column)
        found += [F.max(F.when(here, place)).alias(f"{name}_at"), *[
            at(F.when(here, side(place))).alias(f"{name}_{side.__name__}") for side in (F.floor, F.ceil)]]
    found = ranked.groupBy(*[F.col(k).alias(f"_r_{k}") for k in keys]).agg(*found)

    def between(name: str) -> Column:
        # Same interpolation arithmetic as Spark's percentile aggregate.
        place, lo, hi = (F.col(f"{name}_{x}") for x in ("at", "floor", "ceil"))
        return F.when(F.floor(place) == F.ceil(place), lo).otherwise((F.ceil(place) - place) * lo + (place - F.floor(place)) * hi).alias(name)

    return groups.join(found, same_group(groups, found), "left").select(*keys, *[between(n) for n in percentiles], *other)
