"""Reports and lookups over the marts and the one-row-per-order table."""

from __future__ import annotations

import datetime as dt


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.curation import unique_rows
from vitrine.operators.marts import MEAN, TOTAL, delivered, mean_money


def _ts(x) -> Column:
    return F.lit(x).cast("timestamp")


def mean_rounded(values: Column, scale: int, out_type: str) -> Column:
    """Mean rounded half up to ``scale`` decimals, in whole numbers.

    A decimal quotient is itself rounded, so the mean is taken as the count of ``10**-scale`` steps that fit
    into the total plus half a step, by remainders.
    """
    total = (F.sum(values.cast("decimal(28,6)")) * 1_000_000).cast("decimal(38,0)")
    step = (F.count(values) * 10 ** (6 - scale)).cast("decimal(28,0)")
    doubled = (2 * F.abs(total) + step).cast("decimal(38,0)")
    steps = ((doubled - doubled % (2 * step)) / (2 * step)).cast("decimal(28,0)")
    return F.when(F.count(values) > 0, F.signum(total).cast("int") * steps * F.lit(f"1e-{scale}").cast(f"decimal(10,{scale})")) \
        .cast(out_type)


def top_categories(m1: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """Top categories by revenue in one year, with summed orders and the plain mean of monthly mean prices."""
    rows = m1.where(F.year("year_month") == year)
    agg = rows.groupBy("category").agg(
        F.sum("gross_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("orders_count").cast("bigint").alias("total_orders"),
        mean_money(F.sum("avg_item_price"), F.count("avg_item_price")).alias("avg_price"))
    return agg.orderBy(F.desc("total_revenue"), F.asc("category")).limit(k)


def monthly_sales_trend(m1: DataFrame) -> DataFrame:
    return (m1.groupBy("year_month")
            .agg(F.sum("orders_count").cast("bigint").alias("orders"),
                 F.sum("gross_revenue").cast(TOTAL).alias("revenue"))
            .orderBy("year_month"))


def segment_summary(m2: DataFrame) -> DataFrame:
    return (m2.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 mean_rounded(F.col("monetary_value"), 2, TOTAL).alias("avg_monetary"),
                 mean_rounded(F.col("frequency"), 2, MEAN).alias("avg_frequency"),
                 mean_rounded(F.col("days_since_last"), 0, "int").alias("avg_days_since_last")))


def seller_state_ranking(m3: DataFrame) -> DataFrame:
    return (m3.groupBy("seller_state")
            .agg(F.count(F.lit(1)).alias("sellers"),
                 F.sum("gross_sales").cast(TOTAL).alias("gross_sales"),
                 mean_money(F.sum("avg_price"), F.count("avg_price")).alias("avg_price"))
            .orderBy(F.desc("gross_sales"), F.asc_nulls_last("seller_state")))


def _orders_with_state(orders_one: DataFrame, customers: DataFrame) -> DataFrame:
    c = customers.select("customer_id", "customer_state")
    return orders_one.join(c, "customer_id")


def payment_mix_by_state(orders_one: DataFrame, customers: DataFrame, payments: DataFrame,
                         start=dt.datetime(2017, 1, 1), end=dt.datetime(2019, 1, 1)) -> DataFrame:
    o = delivered(orders_one).where((F.col("order_purchase_timestamp") >= _ts(start)) &
                                    (F.col("order_purchase_timestamp") < _ts(end)))
    o = _orders_with_state(o.select("order_id", "customer_id"), customers)
    p = unique_rows(payments).select("order_id", "payment_type", "payment_value", "payment_installments")
    j = o.join(p, "order_id")
    return (j.groupBy("customer_state", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"),
                 mean_rounded(F.col("payment_value"), 2, MEAN).alias("avg_value"),
                 mean_rounded(F.col("payment_installments"), 2, MEAN).alias("avg_installments"))
            .orderBy("customer_state", F.desc("payments"), "payment_type"))


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days between two timestamps (exact to the microsecond)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000.0)


def delivery_time_by_state(orders_one: DataFrame, customers: DataFrame) -> DataFrame:
    o = delivered(orders_one).where(F.col("order_delivered_customer_date").isNotNull())
    j = _orders_with_state(o, customers)
    return j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")))
        .alias("avg_delivery_days"),
        F.avg(days_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")))
        .alias("avg_days_ahead"))


# Half-open purchase ranges counted by count_orders_in_ranges: name, start, end.
ORDER_RANGES = [
    ("june_2018", dt.datetime(2018, 6, 1), dt.datetime(2018, 7, 1)),
    ("upto_2016", dt.datetime(2016, 1, 1), dt.datetime(2017, 1, 1)),
    ("upto_2017", dt.datetime(2016, 1, 1), dt.datetime(2018, 1, 1)),
    ("upto_2018", dt.datetime(2016, 1, 1), dt.datetime(2019, 1, 1)),
]


def count_orders_in_ranges(orders: DataFrame, ranges=ORDER_RANGES) -> DataFrame:
    """Distinct order ids purchased in each half-open range (an id counts once per range)."""
    lo = min(r[1] for r in ranges)
    hi = max(r[2] for r in ranges)
    ts = F.col("order_purchase_timestamp")
    # The outer bounds push down to the Parquet scan.
    rows = orders.where((ts >= _ts(lo)) & (ts < _ts(hi)))
    flags = rows.groupBy("order_id").agg(
        *[F.max(((ts >= _ts(a)) & (ts < _ts(b))).cast("int")).alias(n) for n, a, b in ranges])
    totals = flags.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n, _, _ in ranges])
    stack = ", ".join(f"'{n}', `{n}`" for n, _, _ in ranges)
    return totals.selectExpr(f"stack({len(ranges)}, {stack}) as (range_name, orders)")


def orders_between(orders_one: DataFrame, lo=dt.datetime(2018, 1, 1), hi=dt.datetime(2018, 12, 31),
                   limit: int = 500) -> DataFrame:
    """Earliest orders purchased in an inclusive range (an upper date bound means its midnight)."""
    ts = F.col("order_purchase_timestamp")
    return (orders_one.where((ts >= _ts(lo)) & (ts <= _ts(hi)))
            .select("order_id", "order_status", "order_purchase_timestamp")
            .orderBy("order_purchase_timestamp", "order_id").limit(limit))


def order_payment_totals(orders_one: DataFrame, customers: DataFrame, payments: DataFrame,
                         since=dt.datetime(2018, 6, 1), limit: int = 100) -> DataFrame:
    o = delivered(orders_one).where(F.col("order_purchase_timestamp") >= _ts(since))
    o = _orders_with_state(o.select("order_id", "customer_id"), customers)
    p = unique_rows(payments).select("order_id", "payment_value")
    per_order = p.groupBy("order_id").agg(F.sum("payment_value").alias("total_paid"))
    return (o.join(per_order, "order_id")
            .select("order_id", "customer_state", F.col("total_paid").cast(TOTAL))
            .orderBy(F.desc("total_paid"), "order_id").limit(limit))


def category_revenue_since(m1: DataFrame, since=dt.date(2018, 1, 1), k: int = 10) -> DataFrame:
    return (m1.where(F.col("year_month") >= F.lit(since))
            .groupBy("category").agg(F.sum("gross_revenue").cast(TOTAL).alias("revenue"))
            .orderBy(F.desc("revenue"), "category").limit(k))


def lookup_orders(orders_one: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole order rows for a batch of ids (a one-column frame ``order_id``)."""
    batch = ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return orders_one.join(batch, "order_id", "left_semi")


def state_dashboard(orders_one: DataFrame, customers: DataFrame, payments: DataFrame,
                    state: str = "SP", since=dt.datetime(2018, 1, 1)) -> DataFrame:
    o = orders_one.where(F.col("order_purchase_timestamp") >= _ts(since)).select("order_id", "customer_id")
    c = customers.where(F.col("customer_state") == state).select("customer_id")
    p = unique_rows(payments).select("order_id", "payment_value")
    j = o.join(c, "customer_id").join(p, "order_id")
    per_order = j.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    return per_order.agg(F.lit(state).alias("customer_state"),
                         F.count(F.lit(1)).alias("paid_orders"),
                         F.sum("paid").cast(TOTAL).alias("total_paid"))


def payments_by_state(orders_one: DataFrame, customers: DataFrame, payments: DataFrame,
                      start=dt.datetime(2017, 1, 1), end=dt.datetime(2018, 1, 1)) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    o = orders_one.where((ts >= _ts(start)) & (ts < _ts(end))).select("order_id", "customer_id")
    o = _orders_with_state(o, customers)
    p = unique_rows(payments).select("order_id", "payment_value")
    per_order = p.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v"))
    return (o.join(per_order, "order_id").groupBy("customer_state")
            .agg(F.sum("n").cast("bigint").alias("payments"), F.sum("v").cast(TOTAL).alias("total_paid")))


def sample_rows(df: DataFrame, key: str = "order_id", n: int = 500, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of ``n`` distinct keys.

    Each distinct key gets a seeded hash of itself as its random draw, so the
    choice depends only on (seed, key): not on repeats, file order, partitioning
    or cluster size. The top-``n`` by draw is a partial top-k per partition.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    draw = F.xxhash64(F.lit(seed), F.col(key))
    return keys.orderBy(draw, F.col(key)).limit(n)


def active_orders(orders_one: DataFrame) -> DataFrame:
    """Orders whose status is neither exactly 'delivered' nor exactly 'canceled'."""
    return (orders_one.where(~F.col("order_status").isin("delivered", "canceled"))
            .select("order_id", "order_status", "order_purchase_timestamp"))




def order_status_funnel(orders_one: DataFrame) -> DataFrame:
    """Per purchase month: orders, and how many reached approval, carrier hand-off and
    customer delivery, with the median hours between consecutive steps (exact medians;
    a hot month is range-partitioned rather than sent to one task)."""
    from vitrine.functions.ranking import grouped_stats
    ts = F.col("order_purchase_timestamp")
    month = F.trunc(ts.cast("date"), "month").alias("month")

    def hours(later: str, earlier) -> Column:
        return (F.unix_micros(F.col(later)) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
    steps = orders_one.select(
        month, "order_id",
        F.col("order_approved_at").isNotNull().alias("approved"),
        F.col("order_delivered_carrier_date").isNotNull().alias("shipped"),
        F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
        hours("order_approved_at", ts).alias("h_approve"),
        hours("order_delivered_carrier_date", F.col("order_approved_at")).alias("h_ship"),
        hours("order_delivered_customer_date", F.col("order_delivered_carrier_date")).alias("h_deliver"))
    return grouped_stats(
        steps, ["month"],
        {"median_hours_to_approve": ("h_approve", 0.5), "median_hours_to_carrier": ("h_ship", 0.5),
         "median_hours_to_customer": ("h_deliver", 0.5)},
        {"orders": F.count(F.lit(1)), "approved": F.count_if("approved"), "shipped": F.count_if("shipped"),
         "delivered": F.count_if("delivered")}
    ).select("month", F.col("orders").cast("bigint"), F.col("approved").cast("bigint"),
             F.col("shipped").cast("bigint"), F.col("delivered").cast("bigint"),
             "median_hours_to_approve", "median_hours_to_carrier", "median_hours_to_customer")


def customer_repeat_rate(orders_one: DataFrame, customers: DataFrame,
                         windows_days: tuple[int, ...] = (90, 180, 365)) -> DataFrame:
    """Per cohort (month of a person's first delivered purchase): persons, and persons whose
    second delivered purchase came within each window of days after the first.

    Two aggregations per person (first purchase, then the earliest later one)
    instead of a window over each person's history.
    """
    people = customers.select("customer_id", "customer_unique_id")
    buys = (delivered(orders_one).join(people, "customer_id")
            .select("customer_unique_id", F.col("order_purchase_timestamp").alias("ts")))
    first = buys.groupBy("customer_unique_id").agg(F.min("ts").alias("first_ts"))
    second = (buys.join(first, "customer_unique_id").where(F.col("ts") > F.col("first_ts"))
              .groupBy("customer_unique_id").agg(F.min("ts").alias("second_ts")))
    p = first.join(second, "customer_unique_id", "left")
    gap = (F.unix_micros("second_ts") - F.unix_micros("first_ts")) / F.lit(86_400_000_000.0)
    return (p.groupBy(F.trunc(F.col("first_ts").cast("date"), "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("persons"),
                 *[F.count_if(gap <= d).alias(f"repeat_within_{d}d") for d in windows_days]))


def seller_delivery_sla(orders_one: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: item rows handed to the carrier, how many after their shipping limit, the late
    share, and the mean review score of the orders behind late and on-time items.

    Items are de-duplicated, matched to the order's carrier hand-off time, and
    each order's review score is the mean over its reviews (aggregated per
    order first, so reviews never multiply items).
    """
    it = unique_rows(items).select("order_id", "seller_id", "shipping_limit_date")
    o = orders_one.where(F.col("order_delivered_carrier_date").isNotNull()) \
        .select("order_id", "order_delivered_carrier_date")
    scores = reviews.groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("score"))
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    j = it.join(o, "order_id").join(scores, "order_id", "left").withColumn("late", late)
    return (j.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("shipped_items"), F.count_if("late").alias("late_items"),
                 F.avg(F.when(F.col("late"), F.col("score"))).alias("late_review_score"),
                 F.avg(F.when(~F.col("late"), F.col("score"))).alias("on_time_review_score"))
            .withColumn("late_share", F.col("late_items") / F.col("shipped_items"))
            .select("seller_id", F.col("shipped_items").cast("bigint"), F.col("late_items").cast("bigint"),
                    "late_share", "late_review_score", "on_time_review_score"))
