"""Declared schemas of the raw marketplace exports and a lazy table loader.

Every raw table is read with its declared schema, so only the columns a plan
uses reach the scan (column pruning) and filters push down to Parquet.
Timestamps in the exports carry no zone; they are read as session-zone (UTC)
timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())
MONEY = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = _schema(("street", S), ("city", S), ("state", S), ("zip_code", I), ("country", S))
POINT = _schema(("lng", D), ("lat", D))
PERIOD = _schema(("start", TS), ("end", TS))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "geo_points": _schema(("geolocation_zip_code_prefix", I), ("geolocation_lat", D),
                          ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
    "category_names": _schema(("product_category_name", S), ("product_category_name_english", S),
                              ("specifications", S)),
    "customers": _schema(("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
                         ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
                       ("seller_state", S)),
    "products": _schema(("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
                        ("product_description_lenght", I), ("product_photos_qty", I),
                        ("product_weight_g", I), ("product_length_cm", D), ("product_height_cm", D),
                        ("product_width_cm", D)),
    "order_headers": _schema(("order_id", S), ("customer_id", S), ("order_status", S),
                             ("order_purchase_timestamp", TS), ("order_approved_at", TS),
                             ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
                             ("order_estimated_delivery_date", TS), ("updated_at", TS)),
    "order_items": _schema(("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
                           ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(("order_id", S), ("payment_sequential", I), ("payment_type", S),
                              ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(("review_id", S), ("order_id", S), ("review_score", I),
                             ("review_comment_title", S), ("review_comment_message", S),
                             ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "warehouses": _schema(("warehouse_id", S), ("name", S), ("location", POINT), ("address", ADDRESS),
                          ("active", B), ("created_at", TS)),
    "promotions": _schema(("promotion_id", S), ("product_id", S), ("discount_pct", T.DecimalType(5, 2)),
                          ("period", PERIOD), ("created_at", TS)),
    "order_changes": _schema(("change_id", L), ("order_id", S), ("operation", S), ("order_status", S),
                             ("updated_at", TS), ("received_at", TS)),
    "events": _schema(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D),
                      ("props", S)),
}

# The nine raw exports the ingestion job loads, parents before children.
LOAD_ORDER = ["geo_points", "category_names", "customers", "sellers", "products",
              "order_headers", "order_items", "order_payments", "order_reviews"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw export from ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy accessor for the raw exports under one folder: ``RawTables(spark, root).orders``."""

    ALIASES = {"orders": "order_headers", "items": "order_items", "payments": "order_payments",
               "reviews": "order_reviews", "geo": "geo_points", "categories": "category_names",
               "changes": "order_changes"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        name = self.ALIASES.get(name, name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def replace(self, **tables: DataFrame) -> RawTables:
        """The same tables with some of them exchanged."""
        out = RawTables(self.spark, self.root)
        out._cache = self._cache | {self.ALIASES.get(n, n): df for n, df in tables.items()}
        return out
