"""Column expressions and ranking helpers against hand-worked values and brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.functions.geo import ellipsoid_distance_m, plain_decimal_text, point_in_polygon, sphere_distance_m
from vitrine.functions.ranking import distributed_rank, grouped_percentiles, grouped_stats, ntiles
from vitrine.functions.text import similarity, trigram_similarity, trigrams, words

SP = (-23.5505, -46.6333)
RJ = (-22.9035, -43.2096)
BH = (-19.9167, -43.9352)


def _one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_known_distances(spark):
    e = _one(spark, ellipsoid_distance_m(SP[0], SP[1], RJ[0], RJ[1])) / 1000
    s = _one(spark, sphere_distance_m(SP[0], SP[1], RJ[0], RJ[1])) / 1000
    assert e == pytest.approx(357.657, abs=0.002)
    assert s == pytest.approx(357.153, abs=0.002)
    assert round(5.0 + 0.5 * e, 2) == 183.83
    e_bh = _one(spark, ellipsoid_distance_m(SP[0], SP[1], BH[0], BH[1])) / 1000
    s_bh = _one(spark, sphere_distance_m(SP[0], SP[1], BH[0], BH[1])) / 1000
    assert e_bh == pytest.approx(489.66, abs=0.01)
    assert s_bh == pytest.approx(490.81, abs=0.01)


def test_identical_points_have_zero_distance(spark):
    assert _one(spark, ellipsoid_distance_m(SP[0], SP[1], SP[0], SP[1])) == 0.0


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(-46.6333,), (5.0,), (0.0001,), (-43.2096,)], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()]
    assert got == ["-46.6333", "5", "0.0001", "-43.2096"]


@pytest.mark.parametrize("a,b,expected", [
    ("telefonia", "telefono", 7 / 12),
    ("casa_decoracao", "casa_decoracon", 12 / 18),
    ("eletronicos", "eletronik", 8 / 14),
    ("esporte_lazer", "esporte", 8 / 14),
    ("", "", 0.0),
])
def test_trigram_similarity(spark, a, b, expected):
    assert _one(spark, similarity(F.lit(a), b)) == pytest.approx(expected)


def test_trigram_similarity_is_symmetric_and_null_safe(spark):
    df = spark.createDataFrame([("cama_mesa", "mesa cama"), ("relogios", "relógio"), (None, "x")], "a string, b string")
    rows = df.select(trigram_similarity(trigrams("a"), trigrams("b")).alias("ab"),
                     trigram_similarity(trigrams("b"), trigrams("a")).alias("ba")).collect()
    assert rows[0]["ab"] == rows[0]["ba"] == 1.0
    assert rows[1]["ab"] == rows[1]["ba"]
    assert rows[2]["ab"] is None


def test_geodesics_on_the_ellipsoid_to_the_millimetre(spark):
    for points, metres in (((-23.5505, -46.6333, -3.1190, -60.0217), 2_680_986.268),
                           ((-30.0346, -51.2177, -8.0476, -34.8770), 2_971_817.373)):
        assert _one(spark, ellipsoid_distance_m(*points)) == pytest.approx(metres, abs=1e-3)


def test_words_fold_accents(spark):
    got = _one(spark, words(F.lit("Entrega ATRASOU, não_chegou!"), fold_accents=True))
    assert got == ["entrega", "atrasou", "nao", "chegou"]


def test_point_in_polygon(spark):
    square = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    df = spark.createDataFrame([(5.0, 5.0), (11.0, 5.0), (-1.0, -1.0), (9.9, 0.1)], "x double, y double")
    got = [r[0] for r in df.select(point_in_polygon(F.col("x"), F.col("y"), square)).collect()]
    assert got == [True, False, False, True]


def test_ntile_tile_sizes_for_seven_rows(spark):
    df = spark.createDataFrame([(f"c{i}", float(i)) for i in range(7)], "id string, v double")
    tiles = df.withColumns(ntiles(df, {"t": F.struct((-F.col("v")).alias("v"), "id")}, 5))
    sizes = sorted(tiles.groupBy("t").count().collect())
    assert [r["count"] for r in sizes] == [2, 2, 1, 1, 1]
    assert tiles.where(F.col("id") == "c6").first()["t"] == 1


def test_distributed_rank_matches_window_on_skewed_groups(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, many small ones, repeated values and a null key.
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i % 40}", float(rnd.randint(0, 9))) for i in range(400)] + [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "k string, v double").withColumn("id", F.monotonically_increasing_id())
    ranked = distributed_rank(df, [F.col("v"), F.col("id")], ["k"], None, 8)
    got = {(r["id"]): r["_rank_lo"] for r in ranked.collect()}
    expected = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")) - 1)
    assert got == {r["id"]: r["r"] for r in expected.collect()}


def test_grouped_percentiles_match_numpy(spark):
    rnd = random.Random(3)
    data = {"a": [rnd.gauss(0, 1) for _ in range(101)], "b": [1.0, 2.0], "c": [4.0], "d": [3.0, 3.0, 3.0, 9.0]}
    rows = [(k, v) for k, vs in data.items() for v in vs] + [("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = {"p25": 0.25, "median": 0.5, "p95": 0.95}
    got = {r["k"]: r for r in grouped_percentiles(df, ["k"], "v", qs).collect()}
    for k, vs in data.items():
        for name, q in qs.items():
            assert got[k][name] == pytest.approx(float(np.quantile(vs, q)), rel=1e-12, abs=1e-12)


def test_percentiles_of_a_large_group_with_outliers_and_ties(spark):
    i = F.col("id")
    value = F.when(i % 1000 == 0, F.pow(F.lit(-10.0), i % 7)).when(i % 3 == 0, 5.0).otherwise(F.hash(i) % 100_000 / 1000)
    df = spark.range(0, 300_000, 1, 8).select(F.when(i % 10 == 9, i % 50).alias("k"), value.cast("double").alias("v"))
    qs = {"low": 0.0, "a": 0.01, "b": 0.25, "c": 0.5, "d": 0.501, "e": 0.99, "top": 1.0}
    want = df.groupBy("k").agg(F.percentile("v", list(qs.values())).alias("p"))
    got = grouped_percentiles(df, ["k"], "v", qs)
    assert sorted((repr(r[0]), *r[1:]) for r in got.collect()) == sorted((repr(r["k"]), *r["p"]) for r in want.collect())


def test_grouped_stats_equal_one_aggregate(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 5), rnd.random(), rnd.random(), f"city{rnd.randint(0, 3)}") for _ in range(600)]
    df = spark.createDataFrame(rows, "z int, lat double, lng double, city string")
    spec = {"lat": ("lat", 0.5), "lng": ("lng", 0.5)}
    other = {"city": F.min("city")}
    fast = sorted(map(tuple, df.groupBy("z").agg(F.percentile("lat", 0.5), F.percentile("lng", 0.5), F.min("city")).collect()))
    hot = sorted(map(tuple, grouped_stats(df, ["z"], spec, other).collect()))
    assert fast == hot
    assert not math.isnan(fast[0][1])


def test_tiles_equal_the_window_function_however_few_rows_are_ranked(spark, workdir):
    value = F.when(F.col("id") % 3 > 0, 1).otherwise(F.hash("id") % 1000)
    spark.range(0, 60_000).select("id", value.cast("long").alias("v"), (F.col("id") * 7919 % 60_013).alias("w")).write.parquet(f"{workdir}/t")
    df = spark.read.parquet(f"{workdir}/t")
    orders = {name: F.struct(F.col(name).alias("by"), "id") for name in ("v", "w")}
    expected = df.select("id", *[F.ntile(7).over(Window.orderBy(name, "id")).alias(name) for name in orders])
    for rows_at_once in (1_000_000, 900):
        got = df.select("id", *ntiles(df, orders, 7, rows_at_once).values())
        assert got.exceptAll(expected).isEmpty() and got.count() == 60_000
    for n in (0, 1, 3):
        few = df.where(F.col("id") < n)
        assert sorted(r[0] for r in few.select(ntiles(few, orders, 5)["v"]).collect()) == list(range(1, n + 1))

