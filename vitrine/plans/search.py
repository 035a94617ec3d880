"""Search jobs over product categories and review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import search as T
from vitrine.plans.common import tables


def fuzzy_search(spark: SparkSession, root: str) -> DataFrame:
    return T.fuzzy_search(tables(spark, root).products, "brinquedo educativo", 0.3, 5)


def fuzzy_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return T.fuzzy_distinct_values(tables(spark, root).products, "cama lencol", 0.2, 10)


def nearest_strings(spark: SparkSession, root: str) -> DataFrame:
    return T.nearest_strings(tables(spark, root).products, "relogio", 10)


def fuzzy_search_filtered(spark: SparkSession, root: str) -> DataFrame:
    return T.fuzzy_search_filtered(tables(spark, root).products, "iluminacao", 5, 0.3, 20)


def autocomplete_categories(spark: SparkSession, root: str) -> DataFrame:
    return T.autocomplete_categories(tables(spark, root).products, "livro", 10, 0.2)


def search_reviews(spark: SparkSession, root: str) -> DataFrame:
    return T.search_reviews(tables(spark, root).reviews, ["entrega", "atrasou"], 20)
