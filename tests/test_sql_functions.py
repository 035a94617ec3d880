"""SQL functions agree with the column expressions and jobs they mirror."""

import pytest

from vitrine.functions.sql import register_sql_functions
from vitrine.operators.search import autocomplete_categories
from vitrine.sources.tables import read_table


def test_sql_functions(spark, small):
    read_table(spark, small, "products").createOrReplaceTempView("products_export")
    register_sql_functions(spark, "products_export")
    r = spark.sql("SELECT geodesic_km(-23.5505, -46.6333, -22.9035, -43.2096) AS g, "
                  "sphere_km(-23.5505, -46.6333, -22.9035, -43.2096, 6371008.8D) AS s, "
                  "shipping_fee(geodesic_km(-23.5505, -46.6333, -22.9035, -43.2096)) AS fee, "
                  "geodesic_km(1.0D, 2.0D, 1.0D, 2.0D) AS zero, "
                  "trigram_similarity('telefonia', 'telefono') AS sim").first()
    assert r["g"] == pytest.approx(357.657, abs=0.002) and r["s"] == pytest.approx(357.153, abs=0.002)
    assert r["fee"] == 183.83 and r["zero"] == 0.0 and r["sim"] == pytest.approx(7 / 12)
    got = [tuple(x) for x in spark.sql("SELECT * FROM category_suggestions('livro', 10, 0.2D)").collect()]
    expected = [tuple(x) for x in autocomplete_categories(read_table(spark, small, "products"), "livro", 10, 0.2).collect()]
    assert got == expected
