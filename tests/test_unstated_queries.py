"""Queries whose result is partly left open, checked by properties, brute force or round trips."""

import datetime as dt
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.functions.ids import normalize_hex_id
from vitrine.operators import documents as D
from vitrine.operators import geo as G
from vitrine.operators import logs as P
from vitrine.operators import loading as L
from vitrine.plans import changes, geo, ingest, profile
from vitrine.sources.tables import read_table

from tests._frames import frame

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_surrogate_keys_are_stable_across_runs_and_slices(spark, small):
    keys = {(r["entity"], r["natural_id"]): r["uuid"] for r in ingest.assign_surrogate_keys(spark, small).collect()}
    assert all(UUID.match(u) for u in keys.values())
    assert len(set(keys.values())) == len(keys)
    ids = spark.createDataFrame([("ab-cd",), ("abcd",), (None,), ("x" * 40,)], "id string")
    sliced = {(r["entity"], r["natural_id"]): r["uuid"]
              for r in L.assign_surrogate_keys({"customer": ids}).collect()}
    assert set(k[1] for k in sliced) == {"abcd" + "0" * 28, "x" * 32}
    some = next(k for k in keys if k[0] == "customer")
    again = L.assign_surrogate_keys({"customer": spark.createDataFrame([(some[1],)], "id string")}).first()
    assert again["uuid"] == keys[some]
    assert spark.range(1).select(normalize_hex_id(F.lit("a-b"))).first()[0] == "ab" + "0" * 30


def test_enrich_products_tags_and_photos(spark):
    products = frame(spark, "products", [
        {"product_id": "p1", "product_category_name": "livros", "product_photos_qty": 2},
        {"product_id": "p2", "product_category_name": "livros ", "product_photos_qty": 1},
        {"product_id": "p3", "product_photos_qty": None}])
    cats = frame(spark, "category_names", [{"product_category_name": "livros", "product_category_name_english": "books",
                                            "specifications": '{"a": 1}'}])
    got = {r["product_id"]: r for r in D.enrich_products(products, cats).collect()}
    assert got["p1"]["specifications"] == '{"a": 1}' and got["p1"]["tags"] == ["livros"]
    assert len(got["p1"]["photos"]) == 2 and all(got["p1"]["photos"])
    assert got["p2"]["specifications"] is None and got["p2"]["photos"] == []
    assert got["p3"]["tags"] == [] and got["p3"]["photos"] == []


def test_geo_documents_take_one_in_box_row(spark):
    rows = [{"geolocation_zip_code_prefix": 1, "geolocation_lat": -23.0, "geolocation_lng": -46.0,
             "geolocation_city": "a", "geolocation_state": "SP"},
            {"geolocation_zip_code_prefix": 1, "geolocation_lat": 50.0, "geolocation_lng": -46.0,
             "geolocation_city": "z", "geolocation_state": "XX"},
            {"geolocation_zip_code_prefix": 2, "geolocation_lat": 0.0, "geolocation_lng": 0.0}]
    docs = {r["zip_code_prefix"]: r for r in G.build_geo_documents(frame(spark, "geo_points", rows)).collect()}
    assert set(docs) == {1}
    assert (docs[1]["city"], docs[1]["state"], docs[1]["location"]["coordinates"]) == ("a", "SP", [-46.0, -23.0])


def test_approximate_cardinalities_are_within_three_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = profile.entity_cardinalities(spark, root).first().asDict()
    approx = profile.approx_entity_cardinalities(spark, root).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.03 * v


def test_scalability_factor_matches_numpy(spark):
    rows = []
    rng = np.random.default_rng(2)
    for engine, scale in (("a", 1.0), ("b", 3.0)):
        for subset in ("small", "medium", "large"):
            for x in rng.exponential(scale * (2 if subset == "large" else 1), 300):
                rows.append((engine, subset, float(x), True))
    rows += [("c", "small", 1.0, False), ("d", "small", 0.0, True), ("d", "large", 5.0, True)]
    log = spark.createDataFrame(rows, "engine string, subset string, latency_ms double, ok boolean")
    got = {r["engine"]: r for r in P.scalability_factor(log).collect()}
    for e in ("a", "b"):
        s = np.quantile([r[2] for r in rows if r[0] == e and r[1] == "small"], 0.95)
        lg = np.quantile([r[2] for r in rows if r[0] == e and r[1] == "large"], 0.95)
        assert got[e]["factor"] == pytest.approx(lg / s)
    assert got["c"]["p95_small"] is None and got["c"]["factor"] is None
    assert got["d"]["p95_small"] == 0.0 and got["d"]["factor"] is None


def test_points_within_matches_ray_casting(spark, small):
    zips = [(r["zip_code_prefix"], r["lat"], r["lng"]) for r in G.zip_points(read_table(spark, small, "geo_points")).collect()]
    poly = geo.REGION

    def inside(x, y):
        c = False
        for (x1, y1), (x2, y2) in zip(poly, poly[1:] + poly[:1]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                c = not c
        return c
    expected = sorted(z for z, lat, lng in zips if inside(lng, lat))
    assert sorted(r[0] for r in geo.points_within(spark, small).collect()) == expected
