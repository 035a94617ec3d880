"""Typo-tolerant category search (trigram similarity) and weighted review term search.

Categories repeat across many products, so the similarity is computed once per
*distinct* value and joined back. Matching a whole table of terms against a
dictionary explodes trigrams and equi-joins on them, so only pairs that share
at least one trigram are ever formed (a pair sharing none has similarity 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import similarity, trigram_similarity, trigrams, words


def scored_categories(products: DataFrame, query: str) -> DataFrame:
    """Distinct non-null categories with their product count and similarity to ``query``.

    The similarity is computed once per distinct value. It is tied to the
    aggregate's count so that a filter on it stays above the aggregation
    instead of being pushed down to every product row.
    """
    counts = (products.where(F.col("product_category_name").isNotNull())
              .groupBy(F.col("product_category_name").alias("category"))
              .agg(F.count(F.lit(1)).alias("products_count")))
    return counts.withColumn("similarity", F.when(F.col("products_count") > 0,
                                                  similarity(F.col("category"), query)))


def fuzzy_search(products: DataFrame, query: str, threshold: float = 0.3, k: int = 5,
                 extra_columns: Sequence[str] = ()) -> DataFrame:
    """Product rows whose category resembles ``query`` (similarity >= threshold), best first."""
    hits = scored_categories(products, query).where(F.col("similarity") >= threshold)
    hits = hits.select(F.col("category").alias("product_category_name"), "similarity")
    return (products.select("product_id", "product_category_name", *extra_columns)
            .join(hits, "product_category_name")
            .select("product_id", "product_category_name", *extra_columns, "similarity")
            .orderBy(F.desc("similarity"), "product_id").limit(k))


def fuzzy_distinct_values(products: DataFrame, query: str, threshold: float = 0.2, k: int = 10) -> DataFrame:
    """Distinct categories above the threshold with the score rounded to 3 decimals."""
    return (scored_categories(products, query).where(F.col("similarity") >= threshold)
            .orderBy(F.desc("similarity"), "category").limit(k)
            .select("category", F.round("similarity", 3).alias("score")))


def nearest_strings(products: DataFrame, query: str, k: int = 10) -> DataFrame:
    """Distinct categories by ascending trigram distance (1 - similarity), no threshold."""
    return (scored_categories(products, query).select("category", (1 - F.col("similarity")).alias("distance"))
            .orderBy("distance", "category").limit(k))


def fuzzy_search_filtered(products: DataFrame, query: str, min_photos: int = 5, threshold: float = 0.3,
                          k: int = 20) -> DataFrame:
    """Fuzzy search restricted to products with more than ``min_photos`` photos."""
    return fuzzy_search(products.where(F.col("product_photos_qty") > min_photos), query, threshold, k,
                        ["product_photos_qty"])


def autocomplete_categories(products: DataFrame, query: str, limit: int = 10,
                            min_similarity: float = 0.2) -> DataFrame:
    """Category suggestions with similarity and product count, best score then most products."""
    return (scored_categories(products, query).withColumnRenamed("similarity", "similarity_score")
            .where(F.col("similarity_score") >= min_similarity)
            .orderBy(F.desc("similarity_score"), F.desc("products_count"), "category").limit(limit)
            .select("category", "similarity_score", "products_count"))


def _with_prefix(sets: DataFrame, key: str, grams: str, freq: DataFrame, threshold: float) -> DataFrame:
    """The rarest ``n - ceil(t n) + 1`` trigrams of each set (ties by the trigram itself).

    Under one global order (rarest first), two sets whose Jaccard similarity is
    at least ``t`` always share a trigram within these prefixes, so joining
    prefixes finds every qualifying pair while common trigrams -- which would
    pair almost everything -- rarely take part.
    """
    exploded = sets.select(key, F.explode(grams).alias("g")).join(freq, "g")
    ordered = exploded.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("f", "g"))).alias("_o"))
    n = F.size("_o")
    keep = n - F.ceil(n * F.lit(threshold) - F.lit(1e-9)) + 1
    return ordered.select(key, F.explode(F.slice("_o", 1, keep)).alias("_p")).select(key, F.col("_p.g").alias("g"))


def fuzzy_join(terms: DataFrame, values: DataFrame, threshold: float = 0.3, k: int = 3) -> DataFrame:
    """Best ``k`` dictionary values per search term by trigram similarity (>= threshold).

    Exact prefix-filtered set-similarity join: both sides become distinct
    strings with their trigram sets; each set indexes only its rarest
    trigrams (see :func:`_with_prefix`), candidate pairs come from an
    equi-join on those, and every candidate is verified with the exact
    similarity. Pairs that cannot reach the threshold are never formed.
    """
    if threshold <= 0:
        raise ValueError("fuzzy_join needs a positive threshold")
    t = (terms.select("term").where(F.col("term").isNotNull()).distinct()
         .withColumn("_ta", trigrams(F.col("term"))))
    v = (values.select("value").where(F.col("value").isNotNull()).distinct()
         .withColumn("_tb", trigrams(F.col("value"))))
    freq = (t.select(F.explode("_ta").alias("g")).unionByName(v.select(F.explode("_tb").alias("g")))
            .groupBy("g").agg(F.count(F.lit(1)).alias("f")))
    tp = _with_prefix(t, "term", "_ta", freq, threshold)
    vp = _with_prefix(v, "value", "_tb", freq, threshold)
    candidates = tp.join(vp, "g").select("term", "value").distinct()
    scored = (candidates.join(t, "term").join(v, "value")
              .select("term", "value", trigram_similarity(F.col("_ta"), F.col("_tb")).alias("similarity")))
    w = Window.partitionBy("term").orderBy(F.desc("similarity"), F.asc("value"))
    return (scored.where(F.col("similarity") >= threshold)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("term", "value", "similarity", F.col("rank").cast("int")))


def search_reviews(reviews: DataFrame, terms: Sequence[str], k: int = 20, title_weight: int = 3,
                   message_weight: int = 1) -> DataFrame:
    """Rank reviews by weighted counts of the terms among title and message words
    (lower-cased, accents folded, split on non-alphanumerics)."""
    folded = [t.lower() for t in terms]
    wanted = F.array(*[F.lit(t) for t in folded])

    def hits(c):
        return F.coalesce(F.size(F.filter(words(c, fold_accents=True), lambda w: F.array_contains(wanted, w))),
                          F.lit(0))
    score = (F.lit(title_weight) * hits(F.col("review_comment_title"))
             + F.lit(message_weight) * hits(F.col("review_comment_message"))).cast("bigint")
    return (reviews.select("review_id", "order_id", score.alias("score")).where(F.col("score") > 0)
            .orderBy(F.desc("score"), "review_id", "order_id").limit(k))


__all__ = ["fuzzy_search", "fuzzy_distinct_values", "nearest_strings", "fuzzy_search_filtered",
           "autocomplete_categories", "fuzzy_join", "search_reviews", "trigram_similarity"]
