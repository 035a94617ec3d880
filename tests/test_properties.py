"""Properties: results do not depend on partitioning; document totals equal payment totals."""

from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.plans import documents, marts
from vitrine.sources.tables import read_table


def test_results_do_not_depend_on_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(str, job(spark, small).collect()))
                            for job in (marts.sales_by_category_monthly, marts.customer_segments,
                                        marts.seller_performance)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_document_totals_equal_payment_totals(spark, small):
    docs = documents.build_orders_summary(spark, small)
    total = docs.agg(F.sum("payment_total")).first()[0]
    pays = read_table(spark, small, "order_payments").distinct().join(
        docs.select(F.col("_id").alias("order_id")), "order_id", "left_semi")
    expected = pays.agg(F.sum("payment_value")).first()[0] or Decimal(0)
    assert round(total, 2) == float(expected)
