"""Reports that follow an order to its items, payments, people and places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.geo import ellipsoid_distance_m
from vitrine.operators.curation import unique_rows
from vitrine.operators.marts import TOTAL, delivered

DAY = 86_400_000_000  # microseconds


def reconcile_payments(orders_one: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the prices and freight of their items, be it by a cent."""
    value = F.col("price") + F.coalesce("freight_value", F.lit(0))
    i = unique_rows(items).groupBy("order_id").agg(F.count("*").alias("item_rows"), F.sum(value).alias("item_total"))
    p = unique_rows(payments).groupBy("order_id").agg(F.count("*").alias("payment_rows"), F.sum("payment_value").alias("paid_total"))
    both = orders_one.join(i, "order_id", "left").join(p, "order_id", "left").select(
        "order_id", "order_status", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("item_rows", "payment_rows")],
        *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("item_total", "paid_total")])
    return both.withColumn("difference", (F.col("paid_total") - F.col("item_total")).cast(TOTAL)).where("difference != 0")


def customer_profiles(orders_one: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame,
                      payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per person over all of their customer ids.

    Items, payments and reviews are summed per order before they meet the person, so none multiplies another.
    The address is that of the latest order. The main category has the most items, ties the smaller name.
    """
    people = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state").distinct()
    paid = unique_rows(payments).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    # Comments can be very long; their hashes tell repeated rows apart from others.
    short = [F.xxhash64(c).alias(c) if c.startswith("review_comment") else F.col(c) for c in reviews.columns]
    scores = reviews.select(*short).distinct().groupBy("order_id").agg(
        F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
    owned = orders_one.join(people, "customer_id")
    latest = F.max(F.struct("order_purchase_timestamp", "order_id", "customer_city", "customer_state"))
    facts = owned.join(paid, "order_id", "left").join(scores, "order_id", "left").groupBy("customer_unique_id").agg(
        F.countDistinct("customer_id").alias("customer_ids"), F.count("*").alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"), F.max("order_purchase_timestamp").alias("last_purchase"),
        latest.alias("latest"), F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL).alias("total_paid"),
        (F.sum("score") / F.sum("scores")).alias("avg_review_score"))
    named = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name").distinct()
    per_order = unique_rows(items).join(named, "product_id").groupBy("order_id", "product_category_name").agg(F.count("*").alias("n"))
    main = (owned.select("order_id", "customer_unique_id").join(per_order, "order_id")
            .groupBy("customer_unique_id", "product_category_name").agg(F.sum("n").alias("n"))
            .groupBy("customer_unique_id").agg(F.min(F.struct(-F.col("n"), "product_category_name"))["product_category_name"]
                                               .alias("main_category")))
    return facts.join(main, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_ids", "orders", "delivered_orders", "first_purchase", "last_purchase",
        "latest.customer_city", "latest.customer_state", "total_paid", "avg_review_score", "main_category")


def shipping_lanes(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, zips: DataFrame) -> DataFrame:
    """Items, freight, distance and delivery time per route from a seller state to a customer state.

    Items are first summed per pair of zips, so each distance is computed once for all items that travel it.
    """
    arrival = F.col("order_delivered_customer_date")
    version = F.min(F.struct("updated_at", "order_status", "customer_id", arrival.isNull(), arrival, "order_purchase_timestamp"))
    o = delivered(orders.groupBy("order_id").agg(version.alias("v")).select("order_id", "v.*"))
    days = (F.unix_micros(arrival) - F.unix_micros("order_purchase_timestamp")) / DAY
    lines = (unique_rows(items, ["order_id", "seller_id", "freight_value"])
             .join(o.select("order_id", "customer_id", days.alias("days")), "order_id")
             .join(customers.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("to")), "customer_id")
             .join(sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("from")), "seller_id"))
    lane = ["seller_state", "customer_state"]
    trips = lines.groupBy(*lane, "from", "to").agg(
        F.count("*").alias("items"), F.sum("freight_value").alias("freight"), F.count("freight_value").alias("freights"),
        F.sum("days").alias("days"), F.count("days").alias("arrivals"))
    for end in ("from", "to"):
        point = zips.select(F.col("zip_code_prefix").alias(end), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))
        trips = trips.join(point, end, "left")
    km = F.when(F.col("from_lat").isNotNull() & F.col("to_lat").isNotNull(), ellipsoid_distance_m(
        F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng")) / 1000)
    return trips.withColumn("km", km).groupBy(*lane).agg(
        F.sum("items").alias("items"), (F.sum("freight").cast("double") / F.sum("freights")).alias("avg_freight"),
        (F.sum(F.col("km") * F.col("items")) / F.sum(F.when(F.col("km").isNotNull(), F.col("items")))).alias("avg_distance_km"),
        (F.sum("days") / F.when(F.sum("arrivals") > 0, F.sum("arrivals"))).alias("avg_delivery_days"))


def covered_periods(promotions: DataFrame) -> DataFrame:
    """Disjoint periods ``[start, end)`` in microseconds that a product's promotions cover; unbounded ends are extremes."""
    p = promotions.select("product_id", F.coalesce(F.unix_micros("period.start"), F.lit(-2**62)).alias("start"),
                          F.coalesce(F.unix_micros("period.end"), F.lit(2**62)).alias("end")).where("end > start")
    order = Window.partitionBy("product_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")
    return (p.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("product_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def promotion_effect(promotions: DataFrame, orders_one: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered items, prices and items a day of each promoted product, inside and outside its promotions.

    A sale is inside if any promotion covers its time. Days are counted from the first to the last sale of any product.
    """
    products, periods = promotions.select("product_id").distinct(), covered_periods(promotions)
    sales = (unique_rows(items, ["order_id", "product_id", "price"])
             .join(delivered(orders_one).select("order_id", F.unix_micros("order_purchase_timestamp").alias("at")), "order_id"))
    span = sales.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    first, last = (F.coalesce(span.select(c).scalar(), F.lit(0)) for c in ("first", "last"))
    during = (F.col("s.product_id") == F.col("p.product_id")) & (F.col("at") >= F.col("start")) & (F.col("at") < F.col("end"))
    inside = F.col("start").isNotNull()

    def mean_price(here: Column) -> Column:
        # The mean of decimals would be cut to a few places.
        price = F.when(here, F.col("price"))
        return F.sum(price).cast("double") / F.count(price)

    sold = (sales.join(products, "product_id", "left_semi").alias("s").join(periods.alias("p"), during, "left")
            .groupBy("s.product_id").agg(*[x for side, here in (("inside", inside), ("outside", ~inside)) for x in (
                F.count_if(here).alias(f"items_{side}"), mean_price(here).alias(f"avg_price_{side}"))]))
    covered = periods.groupBy("product_id").agg(F.sum(F.greatest(
        F.least("end", last) - F.greatest("start", first), F.lit(0))).alias("covered"))

    def rate(side: str) -> Column:
        return (F.col(f"items_{side}") / F.when(F.col(f"days_{side}") > 0, F.col(f"days_{side}"))).alias(f"items_per_day_{side}")

    known = products.join(sold, "product_id", "left").join(covered, "product_id", "left").withColumns({
        "items_inside": F.coalesce("items_inside", F.lit(0)), "items_outside": F.coalesce("items_outside", F.lit(0)),
        "days_inside": F.coalesce("covered", F.lit(0)) / DAY, "days_outside": (last - first - F.coalesce("covered", F.lit(0))) / DAY})
    return known.select("product_id", "items_inside", "items_outside", "avg_price_inside", "avg_price_outside",
                        "days_inside", "days_outside", rate("inside"), rate("outside"))
