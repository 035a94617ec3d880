"""The library's scalar logic as SQL functions, for users who work in ``spark.sql``.

They are SQL-bodied temporary functions: Spark inlines their expressions into
the query plan, so they run JVM-side with whole-stage codegen like the column
expressions in this package, with no Python per row.

    register_sql_functions(spark)
    spark.sql("SELECT shipping_fee(geodesic_km(-23.5505, -46.6333, -22.9035, -43.2096))")
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitrine.functions.geo import MEAN_EARTH_RADIUS_M, geodesic_sql


def _geodesic_body() -> str:
    metres = geodesic_sql("lat1", "lng1", "lat2", "lng2",
                          lambda name, value, body: f"transform(array(CAST({value} AS DOUBLE)), {name} -> {body})[0]",
                          lambda name, first, following: f"aggregate(sequence(1, 10), {first}, ({name}, i) -> {following})")
    return f"{metres} / 1000"


TRIGRAMS_BODY = (
    "array_distinct(flatten(transform(filter(split(lower(t), '[^\\\\p{L}\\\\p{N}]+'), w -> length(w) > 0), "
    "w -> transform(sequence(1, length(concat('  ', w, ' ')) - 2), i -> substring(concat('  ', w, ' '), i, 3)))))")

FUNCTIONS = {
    "geodesic_km": ("lat1 DOUBLE, lng1 DOUBLE, lat2 DOUBLE, lng2 DOUBLE", "DOUBLE", _geodesic_body()),
    "sphere_km": ("lat1 DOUBLE, lng1 DOUBLE, lat2 DOUBLE, lng2 DOUBLE, radius_m DOUBLE", "DOUBLE",
                  "radius_m * 2 * asin(sqrt(least(1.0D, pow(sin((radians(lat2) - radians(lat1)) / 2), 2) + "
                  "cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lng2) - radians(lng1)) / 2), 2)))) / 1000"),
    "shipping_fee": ("km DOUBLE", "DOUBLE", "round(5.0D + 0.5D * km, 2)"),
    "trigrams": ("t STRING", "ARRAY<STRING>", TRIGRAMS_BODY),
    "trigram_similarity": ("a STRING, b STRING", "DOUBLE",
                           "CASE WHEN size(array_union(trigrams(a), trigrams(b))) = 0 THEN 0.0D ELSE "
                           "size(array_intersect(trigrams(a), trigrams(b))) / size(array_union(trigrams(a), trigrams(b))) END"),
}


def register_sql_functions(spark: SparkSession, products_view: str | None = None) -> list[str]:
    """Register the SQL functions in the session; returns their names.

    With ``products_view`` (the name of a view over the products export) the
    table function ``category_suggestions(query, max_rows, min_similarity)``
    is registered too: distinct categories with similarity and product count,
    best score then most products first.
    """
    names = []
    for name, (args, ret, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {ret} RETURN {body}")
        names.append(name)
    if products_view:
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION category_suggestions(query STRING, max_rows INT, min_similarity DOUBLE)
            RETURNS TABLE (category STRING, similarity_score DOUBLE, products_count BIGINT)
            RETURN SELECT category, similarity_score, products_count FROM (
                SELECT *, row_number() OVER (ORDER BY similarity_score DESC, products_count DESC, category) AS rn
                FROM (SELECT product_category_name AS category,
                             trigram_similarity(product_category_name, query) AS similarity_score,
                             count(*) AS products_count
                      FROM {products_view} WHERE product_category_name IS NOT NULL GROUP BY product_category_name)
                WHERE similarity_score >= min_similarity)
            WHERE rn <= max_rows ORDER BY rn""")
        names.append("category_suggestions")
    return names


__all__ = ["register_sql_functions", "FUNCTIONS", "MEAN_EARTH_RADIUS_M"]
