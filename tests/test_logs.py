"""Request-log analytics against hand-worked cases and brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import logs as P

def test_breakpoints(spark):
    # Made-up runs: (engine, concurrency, p95 ms, errors).
    runs = [("slow", 1, 100.0, 0), ("slow", 4, 300.0, 0), ("slow", 8, 300.5, 0), ("slow", 16, 900.0, 7),
            ("failing", 1, 10.0, 0), ("failing", 4, 12.0, 1), ("failing", 8, 90.0, 0),
            ("steady", 1, 50.0, 0), ("steady", 64, 150.0, 0)]
    summary = spark.createDataFrame(runs, "engine string, concurrency int, p95_ms double, errors bigint")
    got = {r["engine"]: (r["breakpoint"], r["reason"]) for r in P.find_breakpoints(summary).collect()}
    assert got == {"slow": (8, "latency"), "failing": (4, "errors"), "steady": (None, "no degradation")}


def test_engine_without_baseline_gives_no_row(spark):
    summary = spark.createDataFrame([("x", 5, 10.0, 0), ("y", 1, None, 0), ("z", 1, 1.0, 0), ("z", 5, 1.0, 2)],
                                    "engine string, concurrency int, p95_ms double, errors bigint")
    got = {r["engine"]: (r["breakpoint"], r["reason"]) for r in P.find_breakpoints(summary).collect()}
    assert got == {"z": (5, "errors")}


def test_before_after_speedup(spark):
    m = spark.createDataFrame([("wide_join_before", 500.0), ("wide_join_after", 125.0),
                               ("only_before", 1.0), ("zero_after", 5.0), ("zero_before", 0.0)], "label string, time_ms double")
    got = {r["query"]: r for r in P.before_after_comparison(m).collect()}
    assert got["wide_join"]["speedup"] == 4.0
    assert got["wide_join"]["improvement_pct"] == 75.0
    assert got["only"]["after_ms"] is None and got["only"]["speedup"] is None
    assert got["zero"]["improvement_pct"] is None


def test_latency_summary_matches_numpy_and_approx_is_within_rank_tolerance(spark):
    rnd = random.Random(1)
    rows = [("pg", c, rnd.expovariate(1 / (50 * c)), rnd.random() > 0.01) for c in (1, 5) for _ in range(2000)]
    rows += [("mongo", 1, 5.0, False)]
    log = spark.createDataFrame(rows, "engine string, concurrency int, latency_ms double, ok boolean")
    exact = {(r["engine"], r["concurrency"]): r for r in P.latency_summary(log).collect()}
    approx = {(r["engine"], r["concurrency"]): r for r in P.latency_summary(log, approximate=True).collect()}
    for c in (1, 5):
        ok = sorted(x[2] for x in rows if x[0] == "pg" and x[1] == c and x[3])
        r = exact[("pg", c)]
        assert r["ok_ops"] == len(ok) and r["throughput_ops_s"] == len(ok) / 10
        for name, q in P.PERCENTILES.items():
            assert r[name] == pytest.approx(float(np.quantile(ok, q)))
            a = approx[("pg", c)][name]
            rank = ok.index(a)
            assert abs(rank - q * (len(ok) - 1)) <= 0.01 * len(ok)
    none = exact[("mongo", 1)]
    assert none["ok_ops"] == 0 and none["throughput_ops_s"] == 0 and none["p95_ms"] is None
    assert F is not None


def test_scan_efficiency(spark):
    m = spark.createDataFrame([("q_before", 100, 0), ("q_after", 10, 5)], "label string, examined long, returned long")
    r = P.scan_efficiency(m).first()
    assert (r["before_efficiency"], r["after_efficiency"], r["ratio"]) == (100.0, 2.0, 50.0)
