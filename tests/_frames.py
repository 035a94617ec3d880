"""Small hand-built tables in the raw export schemas (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from vitrine.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2018, 3, 1, 10, 0, 0)


def frame(spark, table, rows):
    """Rows as dicts; missing columns are null."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def order(oid, cid="c1", status="delivered", ts=T0, updated=None, **kw):
    r = {"order_id": oid, "customer_id": cid, "order_status": status, "order_purchase_timestamp": ts,
         "updated_at": updated or ts + dt.timedelta(days=1)}
    r.update(kw)
    return r


def item(oid, n, price, freight, product="p1", seller="s1"):
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": T0, "price": Decimal(price), "freight_value": None if freight is None else Decimal(freight)}


def payment(oid, seq, kind, value, inst=1):
    return {"order_id": oid, "payment_sequential": seq, "payment_type": kind, "payment_installments": inst,
            "payment_value": Decimal(value)}


def customer(cid, state="SP", zip_code=1000, unique=None, city="sao paulo"):
    return {"customer_id": cid, "customer_unique_id": unique or f"u-{cid}", "customer_zip_code_prefix": zip_code,
            "customer_city": city, "customer_state": state}
