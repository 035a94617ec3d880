"""Profiling and exploratory analytics over the raw exports.

Each function returns the table behind a chart. Multi-table profiles compute
one aggregate per table (a single pass over it) and union the small results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.ranking import grouped_percentiles


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, null cells, null percentage and fully repeated rows per table."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in cols), F.lit(0).cast("long"))
        # Distinct full rows: a hash aggregate on all columns (null equals null).
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        stats = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"))
        n_rows = stats.select("rows").scalar()
        n_null = F.coalesce(stats.select("null_cells").scalar(), F.lit(0))
        row = df.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), n_rows.cast("bigint").alias("rows"), F.lit(len(cols)).alias("columns"),
            n_null.cast("bigint").alias("null_cells"),
            F.when(n_rows > 0, n_null * 100.0 / (n_rows * len(cols))).alias("null_pct"),
            (n_rows - distinct_rows).cast("bigint").alias("duplicate_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and percentage of every column that has nulls, worst first."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = agg.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, null_count)")
        part = long.where(F.col("null_count") > 0).select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"),
            (F.col("null_count") * 100.0 / F.col("_rows")).alias("null_pct"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy(F.desc("null_pct"), "table_name", "column_name")


def describe_numeric(columns: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per (table, column).

    ``columns`` maps (table_name, column_name) to a one-column frame of its values.
    All series go into one long frame so quartiles are computed in one pass.
    """
    long = None
    for (tname, cname), df in columns.items():
        part = df.select(F.lit(tname).alias("table_name"), F.lit(cname).alias("column_name"),
                         F.col(df.columns[0]).cast("double").alias("v"))
        long = part if long is None else long.unionByName(part)
    keys = ["table_name", "column_name"]
    basic = long.groupBy(*keys).agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = grouped_percentiles(long, keys, "v", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return basic.join(qs, keys, "left").select(*keys, F.col("count").cast("bigint"), "mean", "std", "min",
                                               "p25", "median", "p75", "max")


def entity_cardinalities(items: DataFrame, payments: DataFrame, reviews: DataFrame, customers: DataFrame,
                         sellers: DataFrame, products: DataFrame, approximate: bool = False,
                         rsd: float = 0.005) -> DataFrame:
    """Distinct orders with items, payments or reviews; distinct customers, persons, sellers, products.

    Exact counts shuffle each id column once; ``approximate=True`` uses
    HyperLogLog++ sketches (relative standard deviation ``rsd``) that merge
    map-side, for very large inputs.
    """
    ids = [("orders_with_items", items, "order_id"), ("orders_with_payments", payments, "order_id"),
           ("orders_with_reviews", reviews, "order_id"), ("customers", customers, "customer_id"),
           ("persons", customers, "customer_unique_id"), ("sellers", sellers, "seller_id"),
           ("products", products, "product_id")]
    tagged = None
    for name, df, c in ids:
        part = df.select(F.lit(name).alias("measure"), F.col(c).alias("x"))
        tagged = part if tagged is None else tagged.unionByName(part)
    # One shuffle for all seven measures: distinct (measure, id) pairs, then one count per measure.
    agg = F.approx_count_distinct("x", rsd) if approximate else F.countDistinct("x")
    per = tagged.groupBy("measure").agg(agg.alias("n"))
    return per.agg(*[F.coalesce(F.max(F.when(F.col("measure") == name, F.col("n"))), F.lit(0)).cast("bigint")
                     .alias(name) for name, _, _ in ids])


def children_per_order(children: Mapping[str, DataFrame]) -> DataFrame:
    """How many orders have exactly 1, 2, ... child rows, per child table."""
    out = None
    for name, df in children.items():
        per = df.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows_per_order"))
        part = per.groupBy("rows_per_order").agg(F.count(F.lit(1)).alias("orders")).select(
            F.lit(name).alias("child"), F.col("rows_per_order").cast("bigint"), F.col("orders").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def order_calendar(orders: DataFrame) -> DataFrame:
    """Calendar attributes of every raw order row (Monday = 0)."""
    ts = F.col("order_purchase_timestamp")
    return orders.select("order_id", F.date_format(ts, "yyyy-MM").alias("year_month"), F.year(ts).alias("year"),
                         F.month(ts).alias("month"), F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour"))


def calendar_span(orders: DataFrame) -> DataFrame:
    """First and last purchase date and the row total."""
    ts = F.col("order_purchase_timestamp")
    return orders.agg(F.min(ts).alias("first_purchase"), F.max(ts).alias("last_purchase"),
                      F.count(F.lit(1)).alias("rows"))


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    return orders.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("orders")).orderBy("month")


def _zero_filled(counts: DataFrame, key: str, domain: Sequence[int]) -> DataFrame:
    spark = counts.sparkSession
    dom = spark.range(min(domain), max(domain) + 1).select(F.col("id").cast("int").alias(key))
    return dom.join(F.broadcast(counts), key, "left").fillna(0, ["orders"])


def orders_by_weekday_and_hour(orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    both = orders.select(F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour")) \
                 .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n"))
    wd = _zero_filled(both.groupBy("weekday").agg(F.sum("n").alias("orders")), "weekday", range(7))
    hr = _zero_filled(both.groupBy("hour").agg(F.sum("n").alias("orders")), "hour", range(24))
    return (wd.select(F.lit("weekday").alias("dimension"), F.col("weekday").alias("value"),
                      F.col("orders").cast("bigint"))
            .unionByName(hr.select(F.lit("hour").alias("dimension"), F.col("hour").alias("value"),
                                   F.col("orders").cast("bigint"))))


def weekday_hour_matrix(orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    counts = orders.groupBy(F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))
    grid = orders.sparkSession.range(0, 7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                                       (F.col("id") % 24).cast("int").alias("hour"))
    return grid.join(F.broadcast(counts), ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def share_of_rows(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Count and percentage share of rows per value of ``key`` (nulls their own group)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share_pct", F.col(count_name) * 100.0 / total)


def status_distribution(orders: DataFrame) -> DataFrame:
    return share_of_rows(orders.select("order_status"), "order_status", "orders")


def state_distribution(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    c = customers.groupBy(F.col("customer_state").alias("state")).agg(F.count(F.lit(1)).alias("count"))
    s = sellers.groupBy(F.col("seller_state").alias("state")).agg(F.count(F.lit(1)).alias("count"))
    return (c.select(F.lit("customers").alias("entity"), "state", "count")
            .unionByName(s.select(F.lit("sellers").alias("entity"), "state", "count")))


def translated_items(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item rows with the English name of their product's category (exact, no backfill);
    unknown products and null or untranslated categories drop out."""
    tr = translation.select("product_category_name", F.col("product_category_name_english").alias("category"))
    prod = products.select("product_id", "product_category_name").where(F.col("product_category_name").isNotNull())
    prod = prod.join(tr, "product_category_name")
    return items.join(prod.select("product_id", "category"), "product_id")


def top_categories_by_items(items: DataFrame, products: DataFrame, translation: DataFrame, k: int = 20) -> DataFrame:
    return (translated_items(items, products, translation).groupBy("category")
            .agg(F.count(F.lit(1)).alias("items")).orderBy(F.desc("items"), "category").limit(k))


def clipped_histogram(values: DataFrame, series: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width histogram of a clipped series over the observed clipped range.

    Values are clipped to [lo, hi]; the bins split [min, max] of the clipped
    values (a zero-width range becomes [v - 0.5, v + 0.5]); the last bin also
    holds the maximum. All ``bins`` rows are returned, zero counts included.
    """
    v = values.select(F.col(values.columns[0]).cast("double").alias("v")).where(F.col("v").isNotNull())
    clipped = v.select(F.least(F.greatest(F.col("v"), F.lit(float(lo))), F.lit(float(hi))).alias("v"))
    rng = clipped.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    mn, mx = rng.select("mn").scalar(), rng.select("mx").scalar()
    lo_ = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi_ = F.when(mn == mx, mx + 0.5).otherwise(mx)
    width = (hi_ - lo_) / bins
    b = F.least(F.floor((F.col("v") - lo_) / width), F.lit(bins - 1)).cast("int")
    counts = clipped.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = values.sparkSession.range(0, bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.lit(series).alias("series"), "bin", (lo_ + F.col("bin") * width).alias("bin_start"),
        (lo_ + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def median_price_top_categories(items: DataFrame, products: DataFrame, translation: DataFrame,
                                k: int = 10) -> DataFrame:
    lines = translated_items(items, products, translation)
    top = (lines.groupBy("category").agg(F.count(F.lit(1)).alias("items"))
           .orderBy(F.desc("items"), "category").limit(k))
    chosen = lines.join(F.broadcast(top.select("category")), "category", "left_semi")
    med = grouped_percentiles(chosen, ["category"], "price", {"median_price": 0.5})
    return top.join(med, "category", "left").select("category", F.col("items").cast("bigint"), "median_price")


def payment_distributions(payments: DataFrame, lowest_installments: int = 15) -> DataFrame:
    by_type = payments.groupBy(F.col("payment_type").alias("value")).agg(F.count(F.lit(1)).alias("payments"))
    by_inst = (payments.where(F.col("payment_installments").isNotNull())
               .groupBy("payment_installments").agg(F.count(F.lit(1)).alias("payments"))
               .orderBy("payment_installments").limit(lowest_installments))
    return (by_type.select(F.lit("payment_type").alias("kind"), "value", F.col("payments").cast("bigint"))
            .unionByName(by_inst.select(F.lit("installments").alias("kind"),
                                        F.col("payment_installments").cast("string").alias("value"),
                                        F.col("payments").cast("bigint"))))


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    counts = share_of_rows(reviews.select("review_score"), "review_score", "reviews")
    med = grouped_percentiles(reviews.select(F.lit(1).alias("_g"), "review_score"), ["_g"], "review_score",
                              {"median_score": 0.5})
    mean = reviews.agg(F.avg(F.col("review_score").cast("double")))
    return counts.select("review_score", F.col("reviews").cast("bigint"), "share_pct",
                         mean.scalar().alias("mean_score"), med.select("median_score").scalar().alias("median_score"))


def category_satisfaction(items: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame,
                          min_count: int = 100) -> DataFrame:
    """Mean score per category over item x review pairs of the same order (>= min_count pairs).

    The pairs are never materialised: per (order, category) the item count and
    per order the review count and score sum are aggregated first, and each
    order contributes ``items x reviews`` pairs and ``items x score_sum``.
    """
    lines = translated_items(items, products, translation)
    per_order_cat = lines.groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("ni"))
    per_order_rev = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("nr"),
                                                     F.sum("review_score").alias("sr"))
    j = per_order_cat.join(per_order_rev, "order_id")
    agg = j.groupBy("category").agg(F.sum(F.col("ni") * F.col("nr")).alias("pairs"),
                                    F.sum(F.col("ni") * F.col("sr")).alias("score_sum"))
    return (agg.where(F.col("pairs") >= min_count)
            .select("category", F.col("pairs").cast("bigint"), (F.col("score_sum") / F.col("pairs")).alias("avg_score"))
            .orderBy("avg_score", "category"))


def delivery_days(orders: DataFrame) -> DataFrame:
    """Delivered order rows with floored delivery and estimated days, delay and on-time flag."""
    d = orders.where(F.col("order_status") == "delivered")
    secs = F.lit(86_400_000_000)
    dd = F.floor((F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_purchase_timestamp")) / secs)
    ed = F.floor((F.unix_micros("order_estimated_delivery_date") - F.unix_micros("order_purchase_timestamp")) / secs)
    return d.select(dd.alias("delivery_days"), ed.alias("estimated_days")) \
            .withColumn("delay", F.col("delivery_days") - F.col("estimated_days")) \
            .withColumn("on_time", F.coalesce(F.col("delay") <= 0, F.lit(False)))


def delivery_performance(orders: DataFrame) -> DataFrame:
    d = delivery_days(orders)
    return d.agg(F.count(F.lit(1)).alias("orders"), F.avg("delivery_days").alias("avg_delivery_days"),
                 F.avg("estimated_days").alias("avg_estimated_days"), F.avg("delay").alias("avg_delay"),
                 (F.count_if("on_time") / F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1)))).alias("on_time_rate"))


def kpi_summary(payments: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One-row business summary over the raw tables."""
    pay = payments.agg(F.sum("payment_value").cast("decimal(18,2)").alias("revenue"),
                       F.countDistinct("order_id").alias("paid_orders"))
    revenue = pay.select("revenue").scalar()
    paid_orders = pay.select("paid_orders").scalar()
    return payments.sparkSession.range(1).select(
        revenue.alias("revenue"),
        orders.agg(F.countDistinct("order_id")).scalar().cast("bigint").alias("orders"),
        customers.agg(F.countDistinct("customer_unique_id")).scalar().cast("bigint").alias("customers"),
        sellers.agg(F.countDistinct("seller_id")).scalar().cast("bigint").alias("sellers"),
        products.agg(F.countDistinct("product_id")).scalar().cast("bigint").alias("products"),
        reviews.agg(F.avg(F.col("review_score").cast("double"))).scalar().alias("avg_review"),
        (revenue.cast("double") / F.when(paid_orders > 0, paid_orders)).alias("avg_order_value"),
        delivery_performance(orders).select("on_time_rate").scalar().alias("on_time_rate"))


def whole_number_histogram(values: DataFrame, series: str, lo: int, hi: int, bins: int) -> DataFrame:
    """Equal-width histogram of whole numbers clipped to [lo, hi], over the range that they then fill.

    Bins are found by whole-number division, so a value on an edge is always in the upper bin. A single
    distinct value fills the middle of a range of width one. No values give no rows.
    """
    clipped = values.dropna().select(F.least(F.greatest(values.columns[0], F.lit(lo)), F.lit(hi)).cast("bigint").alias("v"))
    counts = clipped.groupBy("v").agg(F.count("*").alias("n"))
    ends = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where("lo IS NOT NULL")
    place = F.when(F.col("hi") == F.col("lo"), F.lit(bins // 2)).otherwise(
        F.least(F.expr(f"(v - lo) * {bins} DIV (hi - lo)"), F.lit(bins - 1))).cast("int")
    filled = counts.crossJoin(ends).groupBy(place.alias("bin")).agg(F.sum("n").alias("n"))
    half = F.when(F.col("hi") == F.col("lo"), F.lit(0.5)).otherwise(F.lit(0.0))
    grid = ends.select((F.col("lo") - half).alias("lo"), (F.col("hi") + half).alias("hi"),
                       F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))

    def edge(i: Column) -> Column:
        return F.col("lo") + i * (F.col("hi") - F.col("lo")) / bins

    return grid.join(filled, "bin", "left").select(
        F.lit(series).alias("series"), "bin", edge(F.col("bin")).alias("bin_start"), edge(F.col("bin") + 1).alias("bin_end"),
        F.coalesce("n", F.lit(0)).alias("count"))


def delivery_histograms(orders: DataFrame) -> DataFrame:
    """Histograms of whole delivery days and of the delay against the estimate, of delivered order rows."""
    d = delivery_days(orders)
    return whole_number_histogram(d.select("delivery_days"), "delivery_days", 0, 80, 50).unionByName(
        whole_number_histogram(d.select("delay"), "delay", -30, 30, 50))
