"""The three marts: monthly category sales, RFM customer segments, seller performance.

All three consider only orders whose (one-row-per-order) status is exactly
``delivered``. Children are aggregated per order before the wide aggregate so
the map-side partial aggregation does most of the work, even for a seller or
category that holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ranking import ntiles
from vitrine.session import materialize
from vitrine.operators.curation import unique_rows

TOTAL = "decimal(18,2)"
MEAN = "decimal(10,2)"
UNCATEGORISED = "sin_categoria"


def mean_money(total: Column, count: Column) -> Column:
    """Mean of a money column rounded half up to cents (sum / count, then round)."""
    return F.round(total / F.when(count > 0, count), 2).cast(MEAN)


def delivered(orders_one: DataFrame) -> DataFrame:
    return orders_one.where(F.col("order_status") == "delivered")


def backfill_categories(translation: DataFrame, products: DataFrame) -> DataFrame:
    """Translations plus every untranslated product category mapped to itself (exact match)."""
    base = translation.select("product_category_name", "product_category_name_english")
    used = (products.select("product_category_name").where(F.col("product_category_name").isNotNull())
            .distinct())
    missing = used.join(base.select("product_category_name"), "product_category_name", "left_anti")
    return base.unionByName(missing.select("product_category_name",
                                           F.col("product_category_name").alias("product_category_name_english")))


def sales_by_category_monthly(orders_one: DataFrame, items: DataFrame, products: DataFrame,
                              translation: DataFrame) -> DataFrame:
    """Per (purchase month, English category): distinct orders, item rows, sales,
    freight, revenue (price + freight; a null freight adds nothing) and the mean
    price and freight rounded half up to cents. Null categories are ``sin_categoria``."""
    o = delivered(orders_one).select("order_id", F.trunc(F.col("order_purchase_timestamp").cast("date"),
                                                          "month").alias("year_month"))
    it = unique_rows(items).select("order_id", "product_id", "price", "freight_value")
    cats = backfill_categories(translation, products)
    prod = products.select("product_id", "product_category_name")
    # After the backfill every non-null category has an English name; null ones get the fallback.
    prod_cat = (prod.join(cats, "product_category_name", "left")
                .select("product_id", F.when(F.col("product_category_name").isNull(), F.lit(UNCATEGORISED))
                        .otherwise(F.col("product_category_name_english")).alias("category")))
    lines = it.join(o, "order_id").join(prod_cat, "product_id")
    per_order = (lines.groupBy("year_month", "category", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"),
                      F.sum("freight_value").alias("fr"), F.count("freight_value").alias("nf"),
                      F.sum(F.col("price") + F.col("freight_value")).alias("rev")))
    agg = (per_order.groupBy("year_month", "category")
           .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("n").alias("items_count"),
                F.sum("p").alias("gross_sales"), F.sum("fr").alias("total_freight"),
                F.sum("rev").alias("gross_revenue"), F.sum("nf").alias("nf")))
    return agg.select(
        "year_month", "category", F.col("orders_count").cast("bigint"), F.col("items_count").cast("bigint"),
        F.col("gross_sales").cast(TOTAL), F.col("total_freight").cast(TOTAL),
        F.col("gross_revenue").cast(TOTAL),
        mean_money(F.col("gross_sales"), F.col("items_count")).alias("avg_item_price"),
        mean_money(F.col("total_freight"), F.col("nf")).alias("avg_freight"))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching rule wins. Score 1 is best (measures ranked descending)."""
    return (F.when((r == 1) & (f <= 2) & (m <= 2), "champion")
            .when((r <= 2) & (f <= 2), "loyal")
            .when(r >= 4, "at_risk")
            .when((r >= 3) & (m >= 4), "big_spender")
            .otherwise("regular"))


def customer_segments(orders_one: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary quintiles (NTILE(5), tile 1 best) per customer
    with delivered, paid orders; the quintiles are exact, but only
    the few rows at their limits are ranked."""
    o = delivered(orders_one).select("order_id", "customer_id", "order_purchase_timestamp")
    pay = unique_rows(payments).select("order_id", "payment_value")
    per_order = pay.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    joined = o.join(per_order, "order_id")
    asof = F.lit(as_of).cast("timestamp")
    cust = (joined.groupBy("customer_id")
            .agg(F.max("order_purchase_timestamp").alias("last_order_date"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("paid").cast(TOTAL).alias("monetary_value")))
    cust = cust.withColumn("days_since_last", F.floor(
        (F.unix_micros(asof) - F.unix_micros(F.col("last_order_date"))) / F.lit(86_400_000_000)).cast("int"))
    cust = materialize(cust, "rfm_base")

    def best_first(measure: Column) -> Column:
        return F.struct(F.coalesce(-measure.cast("long"), F.lit(2**63 - 1)).alias("measure"), F.col("customer_id"))
    scored = cust.withColumns(ntiles(cust, {
        "r_score": best_first(F.unix_micros("last_order_date")), "f_score": best_first(F.col("frequency")),
        "m_score": best_first(F.col("monetary_value") * 100)}, 5))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id", "last_order_date", "days_since_last", F.col("frequency").cast("bigint"),
        "monetary_value", r, f, m, (r * 100 + f * 10 + m).cast("int").alias("rfm_score"),
        rfm_segment(r, f, m).alias("segment"), asof.alias("computed_at"))


def seller_performance(sellers: DataFrame, items: DataFrame, orders_one: DataFrame,
                       as_of: dt.datetime) -> DataFrame:
    """Every seller with distinct delivered orders, item rows, sales and mean
    price (zeros when it sold nothing)."""
    o = delivered(orders_one).select("order_id")
    it = unique_rows(items).select("order_id", "seller_id", "price")
    per_order = (it.join(o, "order_id").groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("p")))
    per_seller = (per_order.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("n").alias("total_items"),
                       F.sum("p").alias("gross_sales")))
    s = sellers.select("seller_id", "seller_state", "seller_city")
    j = s.join(per_seller, "seller_id", "left")
    return j.select(
        "seller_id", "seller_state", "seller_city",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce(F.col("gross_sales").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("gross_sales"),
        F.coalesce(mean_money(F.col("gross_sales"), F.col("total_items")), F.lit(0).cast(MEAN))
        .alias("avg_price"),
        F.lit(as_of).cast("timestamp").alias("computed_at"))
