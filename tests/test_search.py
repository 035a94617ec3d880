"""Search: table-against-table fuzzy join and weighted term search against brute force."""

from pyspark.sql import functions as F

from vitrine.operators import search as T
from vitrine.functions.text import similarity


def _trigrams(text):
    import re
    words = [w for w in re.split(r"[^\w]|_", text.lower()) if w]
    grams = set()
    for w in words:
        p = "  " + w + " "
        grams |= {p[i:i + 3] for i in range(len(p) - 2)}
    return grams


def _sim(a, b):
    ta, tb = _trigrams(a), _trigrams(b)
    return len(ta & tb) / len(ta | tb) if ta | tb else 0.0


def test_fuzzy_join_matches_brute_force(spark):
    values = ["cama_mesa_banho", "beleza_saude", "esporte_lazer", "moveis_decoracao", "relogios_presentes",
              "telefonia", "telefonia_fixa", "utilidades_domesticas", "informatica_acessorios", "brinquedos"]
    terms = ["cama mesa banh", "telefoni", "esporte lazr", "xyz", "informatica", "relogio", None]
    got = sorted(map(tuple, T.fuzzy_join(spark.createDataFrame([(t,) for t in terms], "term string"),
                                          spark.createDataFrame([(v,) for v in values], "value string"), 0.3, 3)
                     .select("term", "value", F.round("similarity", 9), "rank").collect()))
    expected = []
    for t in terms:
        if t is None:
            continue
        scored = sorted(((-_sim(t, v), v) for v in values if _sim(t, v) >= 0.3))[:3]
        expected += [(t, v, round(-s, 9), i + 1) for i, (s, v) in enumerate(scored)]
    assert got == sorted(expected)


def test_similarity_matches_python(spark):
    pairs = [("brinquedos_educativos", "brinquedo educativo"), ("cama_lencois", "cama lencol"), ("a", "b")]
    for a, b in pairs:
        assert spark.range(1).select(similarity(F.lit(a), b)).first()[0] == _sim(a, b)


def test_search_reviews_weights_and_accents(spark):
    # Made-up review texts.
    rows = [("r1", "o1", "Entrega atrasou", "a ENTREGA atrasou e a entrega"), ("r2", "o2", None, "entregá"),
            ("r3", "o3", "ótimo", None), ("r4", "o4", None, None), ("r0", "o9", None, "Atrasou!")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_comment_title string, "
                                     "review_comment_message string")
    got = [tuple(r) for r in T.search_reviews(df, ["entrega", "atrasou"], 20).collect()]
    assert got == [("r1", "o1", 9), ("r0", "o9", 1), ("r2", "o2", 1)]


def test_category_searches_rank_filter_and_cut(spark):
    names = ["livros", "livros", "livros tecnicos", "livraria", "moveis", None]
    products = spark.createDataFrame([(f"p{i}", n, i + 3) for i, n in enumerate(names)],
                                     "product_id string, product_category_name string, product_photos_qty int")
    score = {n: _sim(n, "livros") for n in names if n}
    assert 0.3 < score["livraria"] < score["livros tecnicos"] < 1 and score["moveis"] < 0.2
    ranked = ["livros", "livros tecnicos", "livraria"]
    assert [tuple(r) for r in T.fuzzy_distinct_values(products, "livros").collect()] == [(n, round(score[n], 3)) for n in ranked]
    assert [r["category"] for r in T.fuzzy_distinct_values(products, "livros", k=2).collect()] == ranked[:2]
    found = T.autocomplete_categories(products, "livros").collect()
    assert [(r["category"], r["products_count"]) for r in found] == [("livros", 2), ("livros tecnicos", 1), ("livraria", 1)]
    # More than four photos: p1 has exactly four.
    many = T.fuzzy_search_filtered(products, "livros", 4).collect()
    assert [(r["product_id"], r["product_photos_qty"]) for r in many] == [("p2", 5), ("p3", 6)]
