"""Order documents: children aggregated before joining, empty orders, main payment, validation."""

import datetime as dt

from vitrine.operators.documents import build_orders_summary, filter_by_specification, filter_by_tags, json_contains
from vitrine.operators.curation import one_row_per_order
from vitrine.operators.quality import validate_documents

from tests._frames import customer, frame, item, order, payment

AS_OF = dt.datetime(2021, 6, 30)


def _docs(spark, orders, items, payments):
    return {r["_id"]: r for r in build_orders_summary(
        one_row_per_order(frame(spark, "order_headers", orders)), frame(spark, "customers", [customer("c1")]),
        frame(spark, "order_items", items), frame(spark, "order_payments", payments), AS_OF).collect()}


def test_example_order_totals(spark):
    docs = _docs(spark, [order("o1")], [item("o1", 2, "31.00", "0.00", "p2"), item("o1", 1, "70.25", "8.75")],
                 [payment("o1", 1, "credit_card", "110.00")])
    d = docs["o1"]
    assert [(i["product_id"], i["price"]) for i in d["items"]] == [("p1", 70.25), ("p2", 31.0)]
    assert d["payment_total"] == 110.00 and d["payment_type_main"] == "credit_card"
    assert d["customer"]["state"] == "SP" and d["review_score"] is None


def test_fan_out_does_not_multiply(spark):
    items = [item("o1", 1, "70.25", "8.75"), item("o1", 2, "31.00", "0.00", "p2")]
    pays = [payment("o1", 1, "credit_card", "60.00"), payment("o1", 2, "voucher", "50.00")]
    d = _docs(spark, [order("o1")], items + items[:1], pays + pays[:1])["o1"]
    assert len(d["items"]) == 2
    assert round(d["payment_total"], 2) == 110.00


def test_main_payment_is_largest_single_payment(spark):
    pays = [payment("o1", 1, "voucher", "30.00"), payment("o1", 2, "credit_card", "50.00"),
            payment("o1", 3, "voucher", "30.00")]
    assert _docs(spark, [order("o1")], [], pays)["o1"]["payment_type_main"] == "credit_card"
    tie = [payment("o2", 2, "voucher", "30.00"), payment("o2", 1, "boleto", "30.00")]
    assert _docs(spark, [order("o2")], [], tie)["o2"]["payment_type_main"] == "boleto"


def test_bare_order_and_its_validation(spark):
    d = _docs(spark, [order("o1")], [], [])["o1"]
    assert d["items"] == [] and d["payment_total"] == 0.0 and d["payment_type_main"] is None
    docs = build_orders_summary(one_row_per_order(frame(spark, "order_headers", [order("o1"), order("o2", status="lost")])),
                                frame(spark, "customers", [customer("c1", state="sp")]),
                                frame(spark, "order_items", [item("o2", 1, "-1.00", "2.00")]),
                                frame(spark, "order_payments", []), AS_OF)
    good, bad = validate_documents(docs)
    rules = {r["_id"]: r["failed_rules"] for r in bad.collect()}
    assert rules["o1"] == ["items_min_one", "state_pattern"]
    assert rules["o2"] == ["item_values", "state_pattern", "status_enum"]
    assert good.count() == 0


def test_unknown_customer_gives_no_document(spark):
    docs = build_orders_summary(one_row_per_order(frame(spark, "order_headers", [order("o1", cid="nobody")])),
                                frame(spark, "customers", [customer("c1")]), frame(spark, "order_items", []),
                                frame(spark, "order_payments", []), AS_OF)
    assert docs.count() == 0


def test_json_containment_checks_types(spark):
    specs = [("a", '{"voltagem": ["110V", "220V"], "garantia_meses": 12}'),
             ("b", '{"voltagem": "220V", "garantia_meses": "12"}'),
             ("c", '{"bateria": {"removivel": true, "mah": 3000}}'),
             ("d", '{"bateria": {"removivel": "true"}}'), ("e", None), ("f", "not json")]
    df = spark.createDataFrame(specs, "product_id string, specifications string")
    frags = {"voltage_220": {"voltagem": ["220V"]}, "warranty_12": {"garantia_meses": 12},
             "removable_battery": {"bateria": {"removivel": True}}}
    got = sorted(map(tuple, filter_by_specification(df, frags).collect()))
    assert got == [("removable_battery", "c"), ("voltage_220", "a"), ("warranty_12", "a")]
    assert json_contains is not None


def test_tags_all_or_any(spark):
    products = spark.createDataFrame([("a", ["x", "y", "z"]), ("b", ["y"]), ("c", []), ("d", None)], "product_id string, tags array<string>")
    found = filter_by_tags(products, {"both": ("all", ["x", "y"]), "either": ("any", ["x", "y"]), "none": ("any", ["q"])})
    assert sorted(map(tuple, found.collect())) == [("both", "a"), ("either", "a"), ("either", "b")]
