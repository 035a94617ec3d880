"""Constraint checks: promotion overlaps, null-safe keys, delete policy, reconciliation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.operators import quality as C

from tests._frames import frame

D = dt.datetime


def _promo(pid, product, start, end):
    return {"promotion_id": pid, "product_id": product, "discount_pct": Decimal("10.00"),
            "period": (start, end), "created_at": D(2018, 1, 1)}


def _pairs(spark, promos, block=10_000):
    return sorted((r["promotion_id_a"], r["promotion_id_b"], r["overlap_start"], r["overlap_end"])
                  for r in C.find_promotion_overlaps(frame(spark, "promotions", promos), block).collect())


def test_touching_periods_do_not_overlap(spark):
    promos = [_promo("a", "p", D(2018, 1, 1), D(2018, 1, 10)), _promo("b", "p", D(2018, 1, 10), D(2018, 1, 20)),
              _promo("c", "p", D(2018, 1, 9), D(2018, 1, 12))]
    assert _pairs(spark, promos) == [("a", "c", D(2018, 1, 9), D(2018, 1, 10)),
                                     ("b", "c", D(2018, 1, 10), D(2018, 1, 12))]


def test_unbounded_empty_and_inverted_periods(spark):
    promos = [_promo("a", "p", None, D(2018, 5, 1)), _promo("b", "p", D(2017, 1, 1), None),
              _promo("c", "p", D(2018, 2, 1), D(2018, 2, 1)), _promo("d", "p", D(2018, 3, 1), D(2018, 2, 1)),
              _promo("e", "q", None, None), _promo("f", "q", None, None), _promo("g", "r", D(2018, 1, 1), D(2018, 2, 1))]
    assert _pairs(spark, promos) == [("a", "b", D(2017, 1, 1), D(2018, 5, 1)), ("e", "f", None, None)]


def test_overlap_pairs_match_brute_force_for_any_block(spark):
    import random
    rnd = random.Random(5)
    promos = []
    for i in range(60):
        s = D(2018, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        e = s + dt.timedelta(days=rnd.randint(-2, 40))
        promos.append(_promo(f"x{i:02d}", f"p{i % 4}", None if rnd.random() < 0.05 else s,
                             None if rnd.random() < 0.05 else e))
    expected = []
    for a in promos:
        for b in promos:
            if a["product_id"] != b["product_id"] or not a["promotion_id"] < b["promotion_id"]:
                continue
            (sa, ea), (sb, eb) = a["period"], b["period"]
            if (sa and ea and ea <= sa) or (sb and eb and eb <= sb):
                continue
            lo = sb if sa is None else sa if sb is None else max(sa, sb)
            hi = eb if ea is None else ea if eb is None else min(ea, eb)
            if lo is None or hi is None or lo < hi:
                expected.append((a["promotion_id"], b["promotion_id"], lo, hi))
    assert _pairs(spark, promos) == sorted(expected)
    assert _pairs(spark, promos, 1) == sorted(expected)
    assert _pairs(spark, promos, 7) == sorted(expected)


def test_many_short_promotions_on_one_product_form_few_candidates(spark):
    # One product with 400 back-to-back one-hour promotions and one overlapping pair.
    start = D(2018, 1, 1)
    promos = [_promo(f"h{i:03d}", "hot", start + dt.timedelta(hours=i), start + dt.timedelta(hours=i + 1))
              for i in range(400)]
    promos.append(_promo("zz", "hot", start + dt.timedelta(hours=5, minutes=30), start + dt.timedelta(hours=6)))
    assert _pairs(spark, promos) == [("h005", "zz", start + dt.timedelta(hours=5, minutes=30),
                                      start + dt.timedelta(hours=6))]


def test_far_dates_and_repeated_promotions(spark):
    old, new = _promo("old", "p", D(1, 1, 1), D(1, 1, 2)), _promo("new", "p", D(2018, 1, 1), D(2018, 1, 2))
    far = _promo("far", "p", D(2018, 1, 1, 12), D(9999, 12, 31))
    assert _pairs(spark, [old, new, new, far, {**far, "product_id": None}]) == [("far", "new", D(2018, 1, 1, 12), D(2018, 1, 2))] * 2


def test_keys_with_a_null_part_never_collide(spark):
    df = spark.createDataFrame([("o1", 1), ("o1", 1), ("o1", None), ("o1", None), (None, 2), (None, 2)],
                               "order_id string, order_item_id int")
    got = C.check_unique([("order_items", df, ["order_id", "order_item_id"])]).collect()
    assert [(r["key_value"], r["occurrences"]) for r in got] == [("o1|1", 2)]


def test_timestamp_key_text(spark):
    df = spark.createDataFrame([(D(2018, 1, 2, 3, 4, 5),), (D(2018, 1, 2, 3, 4, 5, 120),)], "t timestamp")
    got = [r[0] for r in df.select(C.key_text(F.col("t"), True)).collect()]
    assert got == ["2018-01-02 03:04:05", "2018-01-02 03:04:05.000120"]


def test_delete_policy_restricts_and_cascades(spark):
    products = spark.createDataFrame([("p1", None), ("p2", None), ("p3", "x")], "product_id string, product_category_name string")
    items = spark.createDataFrame([("p1",), ("p1",), ("p3",)], "product_id string")
    promos = spark.createDataFrame([("a", "p1"), ("b", "p2"), ("c", "p2"), ("d", "p3")], "promotion_id string, product_id string")
    outcome, kept_products, kept_promos = C.apply_delete_policy(products, items, promos,
                                                                F.col("product_category_name").isNull())
    assert sorted(map(tuple, outcome.collect())) == [("p1", "blocked", 2, 0), ("p2", "deleted", 0, 2)]
    assert sorted(r[0] for r in kept_products.collect()) == ["p1", "p3"]
    assert sorted(r["promotion_id"] for r in kept_promos.collect()) == ["a", "d"]


def test_reconcile_counts_with_missing_sides(spark):
    s = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "status string")
    t = spark.createDataFrame([("a",), ("c",), (None,)], "status string")
    got = {r["status"]: tuple(r)[1:] for r in C.reconcile_counts(s, t).collect()}
    assert got == {"a": (2, 1, 1, False), "b": (1, 0, 1, False), "c": (0, 1, 1, False), None: (1, 1, 0, True)}
