"""Mart and report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import marts as M
from vitrine.operators import reports as R
from vitrine.operators import trade as T
from vitrine.operators.geo import zip_points
from vitrine.plans.common import AS_OF, bought_between, orders_one, tables
from vitrine.session import run_dir
from vitrine.sources.snapshots import read_snapshot, write_snapshot
from vitrine.sources.tables import RawTables


Y2017, Y2018, Y2019 = (dt.datetime(y, 1, 1) for y in (2017, 2018, 2019))


def sales_by_category_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _monthly_sales(tables(spark, root))


def _monthly_sales(t: RawTables) -> DataFrame:
    return M.sales_by_category_monthly(orders_one(t, "order_status", "order_purchase_timestamp"), t.items, t.products, t.categories)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return M.customer_segments(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"), t.payments, AS_OF)


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return M.seller_performance(t.sellers, t.items, orders_one(t, "order_status"), AS_OF)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.top_categories(_monthly_sales(bought_between(tables(spark, root), Y2018, Y2019)), 2018, 10)


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_sales_trend(sales_by_category_monthly(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.segment_summary(customer_segments(spark, root))


def seller_state_ranking(spark: SparkSession, root: str) -> DataFrame:
    return R.seller_state_ranking(seller_performance(spark, root))


def payment_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = bought_between(tables(spark, root), Y2017, Y2019)
    return R.payment_mix_by_state(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"), t.customers, t.payments, Y2017, Y2019)


def delivery_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return R.delivery_time_by_state(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"), t.customers)


def count_orders_in_ranges(spark: SparkSession, root: str) -> DataFrame:
    return R.count_orders_in_ranges(tables(spark, root).orders)


def orders_between(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_between(orders_one(bought_between(tables(spark, root), Y2018, Y2019), "order_status", "order_purchase_timestamp"), Y2018)


def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    since = dt.datetime(2018, 6, 1)
    t = bought_between(tables(spark, root), since)
    return R.order_payment_totals(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"), t.customers, t.payments, since)


def category_revenue_since(spark: SparkSession, root: str) -> DataFrame:
    return R.category_revenue_since(_monthly_sales(bought_between(tables(spark, root), Y2018)), Y2018.date())


def lookup_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of every order that received a one-star review."""
    t = tables(spark, root)
    ids = t.reviews.where(F.col("review_score") == 1).select("order_id")
    return R.lookup_orders(orders_one(t), ids)


def state_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = bought_between(tables(spark, root), Y2018)
    return R.state_dashboard(orders_one(t, "customer_id", "order_purchase_timestamp"), t.customers, t.payments, since=Y2018)


def payments_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = bought_between(tables(spark, root), Y2017, Y2018)
    return R.payments_by_state(orders_one(t, "customer_id", "order_purchase_timestamp"), t.customers, t.payments, Y2017, Y2018)


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.sample_rows(tables(spark, root).orders, "order_id", 500, 42)


def active_orders(spark: SparkSession, root: str) -> DataFrame:
    return R.active_orders(orders_one(tables(spark, root), "order_status", "order_purchase_timestamp"))


def export_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the seller performance report as headed CSV and JSON lines; return the CSV read back."""
    from vitrine.sources.export import read_csv, read_json, write_csv, write_json
    target = target or run_dir(spark, "seller_report")
    report = seller_performance(spark, root)
    write_csv(report, f"{target}/csv")
    write_json(report, f"{target}/json")
    read_json(spark, f"{target}/json", report.schema)
    return read_csv(spark, f"{target}/csv", report.schema)


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return R.order_status_funnel(orders_one(t, "order_purchase_timestamp", "order_approved_at",
                                            "order_delivered_carrier_date", "order_delivered_customer_date"))


def customer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return R.customer_repeat_rate(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"),
                                  t.customers)


def seller_delivery_sla(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return R.seller_delivery_sla(orders_one(t, "order_delivered_carrier_date"), t.items, t.reviews)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return T.reconcile_payments(orders_one(t, "order_status"), t.items, t.payments)


def build_customer_profiles(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One profile per person, written as a table."""
    t = tables(spark, root)
    target = target or run_dir(spark, "customer_profiles")
    orders = orders_one(t, "customer_id", "order_status", "order_purchase_timestamp")
    write_snapshot(T.customer_profiles(orders, t.customers, t.items, t.products, t.payments, t.reviews), target)
    return read_snapshot(spark, target)


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return T.shipping_lanes(t.orders, t.items, t.customers, t.sellers, zip_points(t.geo))


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return T.promotion_effect(t.promotions, orders_one(t, "order_status", "order_purchase_timestamp"), t.items)
