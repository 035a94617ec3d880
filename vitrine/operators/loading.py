"""Validated loading of the raw exports into curated tables.

Every loader is a plain DataFrame function; the id dictionaries of a row-by-row
loader become joins, so no rows reach the driver. Parents are loaded before
children and children are checked against the *loaded* parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.ids import normalize_hex_id, surrogate_uuid
from vitrine.operators.curation import ORDER_STATUSES, PAYMENT_TYPES, one_row_per_order

# Purchase years with their own partition; every other year goes to the default partition.
PARTITION_YEARS = [2016, 2017, 2018, 2019, 2020]
CITY_WIDTH = 60
STATE_WIDTH = 2


def _first_row_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per key, all columns from the same row: the smallest row in
    column order (a hash aggregate, deterministic for any input order)."""
    rest = [c for c in columns if c not in key]
    picked = df.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_r"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c in columns])


def assign_surrogate_keys(entities: dict[str, Column | DataFrame]) -> DataFrame:
    """One row per (entity, normalised natural id) with a stable UUID.

    ``entities`` maps an entity name to a one-column frame of its natural ids.
    """
    out = None
    for name, df in entities.items():
        ids = (df.select(normalize_hex_id(F.col(df.columns[0])).alias("natural_id"))
               .where(F.col("natural_id").isNotNull()).distinct())
        part = ids.select(F.lit(name).alias("entity"), "natural_id", surrogate_uuid(name, F.col("natural_id")).alias("uuid"))
        out = part if out is None else out.unionByName(part)
    return out


def load_customers(raw: DataFrame, zips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers with a known zip, text cut to width, one row per person.

    Returns (customers, mapping) where mapping sends every qualifying
    ``customer_id`` to the kept ``customer_id`` of the same person.
    """
    known = zips.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"))
    q = raw.join(known, "customer_zip_code_prefix", "left_semi").select(
        "customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.substring("customer_city", 1, CITY_WIDTH).alias("customer_city"),
        F.substring("customer_state", 1, STATE_WIDTH).alias("customer_state"))
    cols = ["customer_id", "customer_unique_id", "zip_code_prefix", "customer_city", "customer_state"]
    kept = _first_row_per_key(q, ["customer_unique_id"], ["customer_unique_id", "customer_id", "zip_code_prefix",
                                                           "customer_city", "customer_state"]).select(*cols)
    mapping = q.select("customer_id", "customer_unique_id").distinct().join(
        kept.select("customer_unique_id", F.col("customer_id").alias("kept_customer_id")), "customer_unique_id") \
        .select("customer_id", "kept_customer_id")
    return kept, mapping


def load_sellers(raw: DataFrame) -> DataFrame:
    return raw.select("seller_id", "seller_zip_code_prefix",
                      F.substring("seller_city", 1, CITY_WIDTH).alias("seller_city"),
                      F.substring("seller_state", 1, STATE_WIDTH).alias("seller_state"))


DIMS = T.StructType([T.StructField("length_cm", T.DecimalType(6, 2)), T.StructField("height_cm", T.DecimalType(6, 2)),
                     T.StructField("width_cm", T.DecimalType(6, 2)), T.StructField("weight_g", T.IntegerType())])


def load_products(raw: DataFrame) -> DataFrame:
    """Products with the misspelt length columns renamed and dimensions packed (null when length is null)."""
    dims = F.struct(F.col("product_length_cm").try_cast("decimal(6,2)").alias("length_cm"),
                    F.col("product_height_cm").try_cast("decimal(6,2)").alias("height_cm"),
                    F.col("product_width_cm").try_cast("decimal(6,2)").alias("width_cm"),
                    F.col("product_weight_g").alias("weight_g"))
    return raw.select("product_id", "product_category_name",
                      F.col("product_name_lenght").alias("product_name_length"),
                      F.col("product_description_lenght").alias("product_description_length"),
                      "product_photos_qty",
                      F.when(F.col("product_length_cm").isNotNull(), dims).alias("dims"))


def purchase_year(ts: Column, years=PARTITION_YEARS) -> Column:
    """Purchase year when it has its own partition, else null (the default partition)."""
    y = F.year(ts)
    return F.when(y.isin(*years), y).cast("int")


def order_rules(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw orders tagged with the first failing rule (null when valid) and the mapped customer."""
    m = mapping.withColumnRenamed("customer_id", "_cid")
    j = raw.join(m, raw["customer_id"] == m["_cid"], "left").drop("_cid")
    reason = (F.when(F.col("kept_customer_id").isNull(), F.lit("unknown_customer"))
              .when(~F.col("order_status").isin(*ORDER_STATUSES), F.lit("invalid_status")))
    return j.withColumn("reject_reason", reason)


ORDER_OUTPUT_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                        "order_delivered_carrier_date", "order_delivered_customer_date",
                        "order_estimated_delivery_date", "updated_at", "purchase_year"]


def load_orders(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Orders with a known customer and a valid status, re-pointed to the kept
    customer of the person, one row per order id, with the partition year."""
    ok = order_rules(raw, mapping).where(F.col("reject_reason").isNull()) \
        .withColumn("customer_id", F.col("kept_customer_id"))
    one = one_row_per_order(ok)
    return one.withColumn("purchase_year", purchase_year(F.col("order_purchase_timestamp")))


def item_rules(raw: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Raw items tagged with the first failing rule and the loaded order's purchase time."""
    o = orders.select(F.col("order_id").alias("_oid"), F.col("order_purchase_timestamp").alias("_opt"))
    p = products.select(F.col("product_id").alias("_pid")).distinct()
    s = sellers.select(F.col("seller_id").alias("_sid")).distinct()
    j = (raw.join(o, raw["order_id"] == o["_oid"], "left")
            .join(p, F.col("product_id") == F.col("_pid"), "left")
            .join(s, F.col("seller_id") == F.col("_sid"), "left"))
    bad_values = ((F.col("order_item_id") <= 0) | (F.col("price") < 0) | F.col("freight_value").isNull()
                  | (F.col("freight_value") < 0))
    reason = (F.when(F.col("_oid").isNull(), F.lit("unknown_order"))
              .when(F.col("_pid").isNull(), F.lit("unknown_product"))
              .when(F.col("_sid").isNull(), F.lit("unknown_seller"))
              .when(F.coalesce(bad_values, F.lit(True)), F.lit("invalid_values")))
    return j.withColumn("reject_reason", reason).withColumnRenamed("_opt", "order_purchase_timestamp") \
            .drop("_oid", "_pid", "_sid")


ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value", "order_purchase_timestamp"]


def load_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    ok = item_rules(raw, orders, products, sellers).where(F.col("reject_reason").isNull())
    return _first_row_per_key(ok.select(*ITEM_COLUMNS), ["order_id", "order_item_id"], ITEM_COLUMNS)


def payment_rules(raw: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select(F.col("order_id").alias("_oid"), F.col("order_purchase_timestamp").alias("_opt"))
    j = raw.join(o, raw["order_id"] == o["_oid"], "left")
    bad_values = ((F.col("payment_sequential") < 1) | ~F.col("payment_type").isin(*PAYMENT_TYPES)
                  | (F.col("payment_installments") < 1) | (F.col("payment_value") <= 0))
    reason = (F.when(F.col("_oid").isNull(), F.lit("unknown_order"))
              .when(F.coalesce(bad_values, F.lit(True)), F.lit("invalid_values")))
    return j.withColumn("reject_reason", reason).withColumnRenamed("_opt", "order_purchase_timestamp").drop("_oid")


PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
                   "order_purchase_timestamp"]


def load_order_payments(raw: DataFrame, orders: DataFrame) -> DataFrame:
    ok = payment_rules(raw, orders).where(F.col("reject_reason").isNull())
    return _first_row_per_key(ok.select(*PAYMENT_COLUMNS), ["order_id", "payment_sequential"], PAYMENT_COLUMNS)


REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp"]


def load_reviews(raw: DataFrame) -> DataFrame:
    """One review per review id, text kept exactly (nulls included)."""
    return _first_row_per_key(raw.select(*REVIEW_COLUMNS), ["review_id"], REVIEW_COLUMNS)


def missing_message_share(reviews: DataFrame) -> DataFrame:
    return reviews.agg((F.count_if(F.col("review_comment_message").isNull()) * 100.0
                        / F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1)))).alias("missing_message_pct"))


# Reasons of the reject waterfall, per table, in the order they are tried.
REJECT_REASONS = {
    "orders": ["unknown_customer", "invalid_status"],
    "order_items": ["unknown_order", "unknown_product", "unknown_seller", "invalid_values"],
    "order_payments": ["unknown_order", "invalid_values"],
}


def reject_waterfall(tagged: dict[str, DataFrame]) -> DataFrame:
    """Rows charged to their first failing rule, per (table, reason), zero counts included.

    ``tagged`` maps a table name to its raw rows with a ``reject_reason`` column.
    """
    spark = next(iter(tagged.values())).sparkSession
    out = None
    for table, df in tagged.items():
        counts = df.where(F.col("reject_reason").isNotNull()).groupBy("reject_reason").agg(
            F.count(F.lit(1)).alias("rows"))
        grid = spark.createDataFrame([(table, r) for r in REJECT_REASONS[table]], "table_name string, reason string")
        part = grid.join(F.broadcast(counts), grid["reason"] == counts["reject_reason"], "left").select(
            "table_name", "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def staging_violation_counts(items: DataFrame, orders: DataFrame, products: DataFrame,
                             sellers: DataFrame) -> DataFrame:
    """Each FK and CHECK failure of raw item rows counted independently (a null check passes)."""
    o = orders.select(F.col("order_id").alias("_oid")).distinct()
    p = products.select(F.col("product_id").alias("_pid")).distinct()
    s = sellers.select(F.col("seller_id").alias("_sid")).distinct()
    j = (items.join(o, items["order_id"] == o["_oid"], "left")
              .join(p, F.col("product_id") == F.col("_pid"), "left")
              .join(s, F.col("seller_id") == F.col("_sid"), "left"))
    agg = j.agg(F.count_if(F.col("_oid").isNull()).alias("missing_order"),
                F.count_if(F.col("_pid").isNull()).alias("missing_product"),
                F.count_if(F.col("_sid").isNull()).alias("missing_seller"),
                F.count_if(F.col("order_item_id") <= 0).alias("bad_item_id"),
                F.count_if(F.col("price") < 0).alias("negative_price"),
                F.count_if(F.col("freight_value") < 0).alias("bad_freight"))
    rules = ["missing_order", "missing_product", "missing_seller", "bad_item_id", "negative_price", "bad_freight"]
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, rows)").select(
        "rule", F.col("rows").cast("bigint"))
