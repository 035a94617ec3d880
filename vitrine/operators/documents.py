"""Nested documents: order summaries, product catalogue, seller points, and queries on them.

Children are aggregated per order *before* they meet the order, so items never
multiply payments nor payments items, and every aggregate is keyed on
``order_id`` -- the same key as the joins that follow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.curation import unique_rows

ITEM = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("seller_id", T.StringType()),
                     T.StructField("price", T.DoubleType()), T.StructField("freight_value", T.DoubleType())])
CUSTOMER = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("state", T.StringType()),
                         T.StructField("city", T.StringType())])
ORDER_SUMMARY = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("purchase_date", T.TimestampType()), T.StructField("customer", CUSTOMER),
    T.StructField("items", T.ArrayType(ITEM)), T.StructField("payment_total", T.DoubleType()),
    T.StructField("payment_type_main", T.StringType()), T.StructField("review_score", T.IntegerType()),
    T.StructField("etl_updated_at", T.TimestampType())])
GEO_POINT = T.StructType([T.StructField("type", T.StringType()),
                          T.StructField("coordinates", T.ArrayType(T.DoubleType()))])


def geojson_point(lng: Column, lat: Column) -> Column:
    """GeoJSON point, longitude first."""
    return F.struct(F.lit("Point").alias("type"), F.array(lng.cast("double"), lat.cast("double")).alias("coordinates"))


def order_items_arrays(items: DataFrame) -> DataFrame:
    """Per order: its distinct item rows as an array ordered by item id, product, seller, price."""
    it = unique_rows(items)
    packed = it.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(
        "order_item_id", "product_id", "seller_id", F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value")))).alias("_items"))
    return packed.select("order_id", F.transform("_items", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["seller_id"].alias("seller_id"),
        x["price"].alias("price"), x["freight_value"].alias("freight_value"))).alias("items"))


def order_payment_facts(payments: DataFrame) -> DataFrame:
    """Per order: total paid and the type of the largest single payment (lowest sequence on ties)."""
    p = unique_rows(payments)
    return p.groupBy("order_id").agg(
        F.sum("payment_value").cast("double").alias("payment_total"),
        F.min(F.struct(-F.col("payment_value"), F.col("payment_sequential"), F.col("payment_type")))
        ["payment_type"].alias("payment_type_main"))


def build_orders_summary(orders_one: DataFrame, customers: DataFrame, items: DataFrame,
                         payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One document per order with a known customer: embedded customer, ordered
    items (``[]`` when none), payment total (0.0 when none) and main payment type."""
    c = customers.select("customer_id", F.struct(
        F.col("customer_id"), F.col("customer_state").alias("state"),
        F.col("customer_city").alias("city")).alias("customer"))
    o = orders_one.select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(c, "customer_id")
    docs = (o.join(order_items_arrays(items), "order_id", "left")
             .join(order_payment_facts(payments), "order_id", "left"))
    return docs.select(
        F.col("order_id").alias("_id"), F.col("order_status").alias("status"),
        F.col("order_purchase_timestamp").alias("purchase_date"), "customer",
        F.coalesce("items", F.array().cast(T.ArrayType(ITEM))).alias("items"),
        F.coalesce("payment_total", F.lit(0.0)).alias("payment_total"), "payment_type_main",
        F.lit(None).cast("int").alias("review_score"),
        F.lit(as_of).cast("timestamp").alias("etl_updated_at"))


def build_products_catalog(products: DataFrame, translation: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One catalogue document per product with flattened dimensions and a
    Portuguese/English category (English falls back to Portuguese)."""
    tr = translation.select("product_category_name", "product_category_name_english")
    p = products.join(tr, "product_category_name", "left")
    pc = F.col("product_category_name")
    category = F.when(pc.isNull() | (pc == ""), F.lit(None)).otherwise(F.struct(
        pc.alias("name_pt"), F.coalesce(F.col("product_category_name_english"), pc).alias("name_en")))
    return p.select(
        F.col("product_id").alias("_id"), category.alias("category"),
        F.col("product_weight_g").alias("weight_g"), F.col("product_length_cm").cast("double").alias("length_cm"),
        F.col("product_height_cm").cast("double").alias("height_cm"),
        F.col("product_width_cm").cast("double").alias("width_cm"),
        F.col("product_photos_qty").alias("photos_qty"), F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.lit(as_of).cast("timestamp").alias("etl_updated_at"))


def build_sellers_geo(sellers: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Seller documents with the GeoJSON point of their zip, null when the zip has none."""
    z = zip_points.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), "lat", "lng")
    j = sellers.join(z, "seller_zip_code_prefix", "left")
    return j.select(F.col("seller_id").alias("_id"), F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                    F.col("seller_city").alias("city"), F.col("seller_state").alias("state"),
                    F.when(F.col("lat").isNotNull(), geojson_point(F.col("lng"), F.col("lat")))
                    .alias("location"))


def latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: score of its latest review (latest creation date, then greatest review id)."""
    return reviews.groupBy("order_id").agg(
        F.max(F.struct("review_creation_date", "review_id", "review_score"))["review_score"].alias("review_score"))


def attach_review_scores(summary: DataFrame, reviews: DataFrame) -> DataFrame:
    """Documents with ``review_score`` filled from the order's latest review."""
    s = latest_review_scores(reviews).withColumnRenamed("order_id", "_id")
    return summary.drop("review_score").join(s, "_id", "left").select(*ORDER_SUMMARY.fieldNames())


def find_documents(docs: DataFrame, equals: Mapping[str, object], columns: Sequence[str]) -> DataFrame:
    """Equality search on top-level or dotted nested fields."""
    cond = F.lit(True)
    for path, value in equals.items():
        cond = cond & (F.col(path) == F.lit(value))
    return docs.where(cond).select(*columns)


def document_state_dashboard(docs: DataFrame, state: str, since: dt.datetime) -> DataFrame:
    d = docs.where((F.col("customer.state") == state) & (F.col("purchase_date") >= F.lit(since).cast("timestamp")))
    return d.agg(F.lit(state).alias("state"), F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("payment_total"), F.lit(0.0)).alias("total_paid"))


def document_sales_by_state(docs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    ts = F.col("purchase_date")
    d = docs.where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))
    return d.groupBy(F.col("customer.state").alias("state")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("payment_total").alias("total_paid"))


# Placeholder photo names attached to products with more than one photo.
PLACEHOLDER_PHOTOS = ["photo_1.jpg", "photo_2.jpg"]


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the category's specification JSON, ``tags = [category]`` and placeholder photos."""
    specs = categories.select("product_category_name", "specifications")
    p = products.join(specs, "product_category_name", "left")
    pc = F.col("product_category_name")
    empty = F.array().cast("array<string>")
    return p.select(
        "product_id", pc, "specifications",
        F.when(pc.isNotNull(), F.array(pc)).otherwise(empty).alias("tags"),
        F.when(F.col("product_photos_qty") > 1, F.array(*[F.lit(x) for x in PLACEHOLDER_PHOTOS]))
        .otherwise(empty).alias("photos"))


def _variant_type(v: Column) -> Column:
    return F.upper(F.schema_of_variant(v))


def json_contains(doc: Column, fragment) -> Column:
    """Whether a variant document contains a JSON fragment.

    Objects contain an object fragment when every fragment key exists and its
    value contains the fragment's value; arrays contain an array fragment when
    every fragment element is contained by some element; scalars must match in
    type and value (the number 12 does not match the string "12"). The fragment
    is a small literal, so the test unrolls into one column expression.
    """
    t = _variant_type(doc)
    if isinstance(fragment, dict):
        cond = t.startswith("OBJECT")
        for k, sub in fragment.items():
            child = F.try_variant_get(doc, f"$['{k}']", "variant")
            cond = cond & child.isNotNull() & json_contains(child, sub)
        return F.coalesce(cond, F.lit(False))
    if isinstance(fragment, list):
        elems = F.try_variant_get(doc, "$", "array<variant>")
        cond = t.startswith("ARRAY")
        for sub in fragment:
            cond = cond & F.exists(elems, _contains_fn(sub))
        return F.coalesce(cond, F.lit(False))
    if isinstance(fragment, bool):
        return F.coalesce((t == "BOOLEAN") & (F.try_variant_get(doc, "$", "boolean") == F.lit(fragment)), F.lit(False))
    if isinstance(fragment, (int, float)):
        numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.coalesce(numeric & (F.try_variant_get(doc, "$", "double") == F.lit(float(fragment))), F.lit(False))
    if isinstance(fragment, str):
        return F.coalesce((t == "STRING") & (F.try_variant_get(doc, "$", "string") == F.lit(fragment)), F.lit(False))
    if fragment is None:
        return F.coalesce(F.is_variant_null(doc), F.lit(False))
    raise TypeError(f"unsupported fragment value {fragment!r}")


def _contains_fn(fragment):
    def test(x: Column) -> Column:
        return json_contains(x, fragment)
    return test


def filter_by_specification(products: DataFrame, fragments: Mapping[str, object]) -> DataFrame:
    """(fragment name, product_id) for every product whose specification contains the fragment."""
    doc = F.try_parse_json(F.col("specifications"))
    parsed = products.where(F.col("specifications").isNotNull()).select("product_id", doc.alias("_doc"))
    hits = [F.when(json_contains(F.col("_doc"), frag), F.lit(name)) for name, frag in fragments.items()]
    return (parsed.select("product_id", F.explode(F.array_compact(F.array(*hits))).alias("fragment"))
            .select("fragment", "product_id"))


def filter_by_tags(products: DataFrame, queries: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """(query name, product_id) for products having all (mode 'all') or any (mode 'any') of the tags."""
    hits = []
    for name, (mode, tags) in queries.items():
        wanted = F.array(*[F.lit(t) for t in tags])
        if mode == "all":
            ok = F.size(F.array_except(wanted, F.col("tags"))) == 0
        elif mode == "any":
            ok = F.coalesce(F.arrays_overlap(F.col("tags"), wanted), F.lit(False))
        else:
            raise ValueError(mode)
        hits.append(F.when(ok, F.lit(name)))
    return (products.select("product_id", F.explode(F.array_compact(F.array(*hits))).alias("query"))
            .select("query", "product_id"))
