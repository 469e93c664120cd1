"""File-arrival jobs on small CSV folders written by the test.

All ids, names and amounts below are made up for the tests."""

import datetime as dt
import os

import pytest

from martforge.streaming import refresh

from fixture_feeds import CUSTOMERS_1, CUSTOMERS_2, INVENTORY, ORDERS, PAYMENTS

PRODUCTS_WITH_BRAND = """product_id,product_name,category,brand,price
P1,Kettle,Home,Acme,20.00
P2,Lamp,Home,,12.50
P3,Pen,Office,Acme,0
"""


def _with_gender(text):
    lines = text.strip().splitlines()
    return "\n".join([lines[0] + ",gender"] + [ln + ",F" for ln in lines[1:]]) + "\n"


def _put(root, rel, text, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    ns = int(when.timestamp() * 1e9)
    os.utime(path, ns=(ns, ns))


T1 = dt.datetime(2026, 5, 1, 6, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 6, 1, 6, tzinfo=dt.timezone.utc)


def _first_wave(raw):
    _put(raw, "customers/customers_1.csv", _with_gender(CUSTOMERS_1), T1)
    _put(raw, "products/products_1.csv", PRODUCTS_WITH_BRAND, T1)
    _put(raw, "orders/orders_1.csv", ORDERS, T1)
    _put(raw, "payments/payments_1.csv", PAYMENTS, T1)
    _put(raw, "inventory/inventory_1.csv", INVENTORY, T1)


def test_refresh_publishes_once_per_arrival(spark, tmp_root):
    raw, root = os.path.join(tmp_root, "raw"), os.path.join(tmp_root, "wh")
    _first_wave(raw)
    first = refresh.refresh_on_arrival(spark, raw, root)
    assert first is not None
    assert refresh.refresh_on_arrival(spark, raw, root) is None
    _put(raw, "customers/customers_2.csv", _with_gender(CUSTOMERS_2), T2)
    second = {r.entity_name: r for r in refresh.refresh_on_arrival(spark, raw, root).collect()}
    assert second["customers"].target_count == 6
    assert second["customers"].reconciliation_timestamp == dt.datetime(2026, 6, 1, 6, 0)
    dim = spark.read.parquet(os.path.join(root, "curated", "dim_customer_scd2"))
    assert dim.where("current_flag = 'Y'").count() == 5
    assert spark.read.json(os.path.join(root, "curated", "audit")).count() == 8


ORDERS_2 = """order_id,customer_id,product_id,quantity,order_date
O1,C1,P1,5,2026-05-03
O2,C2,P2,x,2026-06-10
O9,C1,P2,1,2026-06-20
"""

PAYMENTS_2 = """payment_id,order_id,payment_status,payment_mode
Y1,O2,PAID,CARD
Y3,O2,,CARD
"""

INVENTORY_2 = """inventory_id,product_id,warehouse_id,stock_quantity,reorder_level,last_updated
I1,P1,W1,4,10,2026-05-20
I2,P1,W1,9,10,2026-05-20
I5,P2,W2,2,3,2026-05-20
"""


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
