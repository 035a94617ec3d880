"""Physical plans: pruning and pushdown reach the scans, no Python UDFs, no single-task windows on large paths."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.functions.ranking import distributed_rank
from vitrine.plans import changes, documents, geo, ingest, marts, profile, quality, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table: str):
    return [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]


@pytest.fixture(autouse=True)
def long_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")


def test_reports_read_only_the_order_columns_they_use(spark, small):
    scans = _scan_lines(_plan(marts.payments_by_state(spark, small)), "order_headers")
    assert scans and all("order_approved_at" not in s and "order_delivered_carrier_date" not in s for s in scans)


def test_range_filter_reaches_the_scan(spark, small):
    scans = _scan_lines(_plan(marts.count_orders_in_ranges(spark, small)), "order_headers")
    assert any("PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThanOrEqual(order_purchase_timestamp" in s
               for s in scans)


def test_state_filter_reaches_the_customer_scan(spark, small):
    scans = _scan_lines(_plan(marts.state_dashboard(spark, small)), "customers")
    assert any("EqualTo(customer_state,SP)" in s for s in scans)


@pytest.mark.parametrize("job", [marts.sales_by_category_monthly, marts.customer_segments, documents.build_orders_summary,
                                 geo.nearest_warehouse, search.fuzzy_search, profile.describe_numeric,
                                 quality.find_promotion_overlaps, changes.audit_history, ingest.reject_waterfall])
def test_no_python_udfs(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_year_partitions_are_pruned(spark, small, workdir):
    target = os.path.join(workdir, "orders")
    rows = ingest.write_year_partitions(spark, small, target).collect()
    folders = {d for d in os.listdir(target) if d.startswith("purchase_year=")}
    names = {f"purchase_year={r['purchase_year'] if r['purchase_year'] is not None else '__HIVE_DEFAULT_PARTITION__'}"
             for r in rows}
    assert folders == names
    plan = _plan(spark.read.parquet(target).where(F.col("purchase_year") == 2018))
    assert "PartitionFilters: [isnotnull(purchase_year" in plan and "(purchase_year#" in plan


def test_distributed_rank_windows_only_within_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    ranked = distributed_rank(df, [F.col("v"), F.col("id")], [], None, 8)
    plan = _plan(ranked)
    # The only window over the data rows is partitioned by the range partition id.
    data_windows = [line for line in plan.split("\n") if "AS _cum" in line]
    assert data_windows and all("windowspecdefinition(_pid" in line for line in data_windows)
    # The rows were range-partitioned into several partitions (stored with their partition id).
    stored = [line for line in plan.split("\n") if "FileScan" in line and "ranked_spread" in line]
    assert stored
    assert sorted(r["_rank_lo"] for r in ranked.collect()) == list(range(5000))


def test_results_do_not_depend_on_the_callers_time_zone(spark, small):
    utc = sorted(map(tuple, profile.weekday_hour_matrix(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    again = sorted(map(tuple, profile.weekday_hour_matrix(spark, small).collect()))
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert again == utc
