"""Request-log analytics: latency summaries, breakpoints, scalability and before/after comparisons.

Input is a request log of any size with one row per request:
``engine``, ``concurrency``, ``latency_ms`` and ``ok`` (success flag), plus
optional grouping columns. Exact percentiles use the range-partitioned ranking
of :mod:`vitrine.functions.ranking`; the approximate variant uses mergeable
quantile sketches whose partial aggregates combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ranking import grouped_percentiles

PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}


def latency_summary(log: DataFrame, by: Sequence[str] = ("engine", "concurrency"), duration_s: float = 10.0,
                    approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per group: successes, errors, throughput (successes / duration) and the
    p50/p95/p99 latency of successes only (linear interpolation when exact;
    a sketch value within ``1/accuracy`` of the rank when approximate).
    A group without successes has throughput 0 and null percentiles."""
    by = list(by)
    counts = log.groupBy(*by).agg(F.count_if(F.col("ok")).alias("ok_ops"), F.count_if(~F.col("ok")).alias("errors"),
                                  F.count(F.lit(1)).alias("total_ops"))
    ok = log.where(F.col("ok"))
    if approximate:
        qs = ok.groupBy(*by).agg(F.percentile_approx("latency_ms", list(PERCENTILES.values()), accuracy).alias("_p"))
        qs = qs.select(*by, *[F.col("_p")[i].alias(n) for i, n in enumerate(PERCENTILES)])
    else:
        qs = grouped_percentiles(ok, by, "latency_ms", PERCENTILES)
    # Key columns are renamed on one side: both sides derive from ``log``, so their
    # key attributes would otherwise be the same and the join condition ambiguous.
    qs = qs.select(*[F.col(c).alias(f"_q_{c}") for c in by], *PERCENTILES)
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_q_{c}"))
    j = counts.join(qs, cond, "left")
    return j.select(*by, F.col("ok_ops").cast("bigint"), F.col("errors").cast("bigint"),
                    F.col("total_ops").cast("bigint"), (F.col("ok_ops") / F.lit(float(duration_s))).alias("throughput_ops_s"),
                    *[F.col(n).cast("double").alias(n) for n in PERCENTILES])


def find_breakpoints(summary: DataFrame, factor: float = 3.0, baseline_level: int = 1) -> DataFrame:
    """Per engine, the lowest concurrency with errors, or with p95 above
    ``factor`` times the p95 at ``baseline_level``; 'no degradation' when none.
    Engines without a (non-null) baseline give no row."""
    base = summary.groupBy("engine").agg(
        F.max(F.when(F.col("concurrency") == baseline_level, F.col("p95_ms"))).alias("baseline_p95_ms"))
    base = base.where(F.col("baseline_p95_ms").isNotNull()).withColumnRenamed("engine", "_b_engine")
    j = summary.join(base, F.col("engine").eqNullSafe(F.col("_b_engine"))).drop("_b_engine")
    reason = (F.when(F.col("errors") > 0, F.lit("errors"))
              .when(F.col("p95_ms") > F.lit(factor) * F.col("baseline_p95_ms"), F.lit("latency")))
    first = (j.withColumn("_r", reason)
             .groupBy("engine", "baseline_p95_ms")
             .agg(F.min(F.when(F.col("_r").isNotNull(), F.struct("concurrency", "_r"))).alias("_b")))
    return first.select("engine", F.col("_b.concurrency").cast("int").alias("breakpoint"),
                        F.coalesce(F.col("_b._r"), F.lit("no degradation")).alias("reason"), "baseline_p95_ms")


def scalability_factor(log: DataFrame, small: str = "small", large: str = "large") -> DataFrame:
    """Per engine: p95 of successful latencies on the ``large`` subset over the ``small`` one."""
    engines = log.select("engine").distinct()
    p95 = grouped_percentiles(log.where(F.col("ok") & F.col("subset").isin(small, large)),
                              ["engine", "subset"], "latency_ms", {"p95": 0.95})
    piv = p95.groupBy("engine").agg(F.max(F.when(F.col("subset") == small, F.col("p95"))).alias("p95_small"),
                                    F.max(F.when(F.col("subset") == large, F.col("p95"))).alias("p95_large"))
    piv = piv.withColumnRenamed("engine", "_p_engine")
    j = engines.join(piv, F.col("engine").eqNullSafe(F.col("_p_engine")), "left").drop("_p_engine")
    return j.select("engine", "p95_small", "p95_large",
                    (F.col("p95_large") / F.when(F.col("p95_small") != 0, F.col("p95_small"))).alias("factor"))


def parse_label(label) -> tuple:
    """(query, phase) from a measurement label 'query_phase' (phase after the last '_')."""
    return (F.regexp_replace(label, "_[^_]*$", ""), F.regexp_extract(label, "_([^_]*)$", 1))


def before_after_comparison(measurements: DataFrame) -> DataFrame:
    """Per query parsed from ``label``: before/after times, speed-up and percentage improvement."""
    q, ph = parse_label(F.col("label"))
    m = measurements.select(q.alias("query"), ph.alias("phase"), F.col("time_ms").cast("double").alias("t"))
    piv = m.groupBy("query").agg(F.max(F.when(F.col("phase") == "before", F.col("t"))).alias("before_ms"),
                                 F.max(F.when(F.col("phase") == "after", F.col("t"))).alias("after_ms"))
    b, a = F.col("before_ms"), F.col("after_ms")
    return piv.select("query", "before_ms", "after_ms", (b / F.when(a != 0, a)).alias("speedup"),
                      ((1 - a / F.when(b != 0, b)) * 100).alias("improvement_pct"))


def scan_efficiency(measurements: DataFrame) -> DataFrame:
    """Rows examined per row returned (returned floored at 1) per query and phase, and the before/after ratio."""
    q, ph = parse_label(F.col("label"))
    m = measurements.select(q.alias("query"), ph.alias("phase"),
                            (F.col("examined") / F.greatest(F.col("returned"), F.lit(1))).cast("double").alias("e"))
    piv = m.groupBy("query").agg(F.max(F.when(F.col("phase") == "before", F.col("e"))).alias("before_efficiency"),
                                 F.max(F.when(F.col("phase") == "after", F.col("e"))).alias("after_efficiency"))
    return piv.withColumn("ratio", F.col("before_efficiency") / F.col("after_efficiency"))
