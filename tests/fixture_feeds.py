"""A small hand-checked warehouse: two customer exports a month apart and
one delivery of every other feed.  All names, ids and amounts are made up
for the tests."""

import csv
import datetime as dt
import io

from martforge.sources.feeds import FEEDS

RUN1 = dt.datetime(2026, 5, 1, 6, 0)
RUN2 = dt.datetime(2026, 6, 1, 6, 0)

CUSTOMERS_1 = """customer_id,customer_name,email,city,state
C1,Ann,ann@example.com,Austin,TX
C2,Bo,bo@example.com,Boston,MA
C3,Cy,,Chicago,IL
C4,Di,di@example.com,,NY
C5,Ed,ed@example.com,Reno,NV
C5,Ed,ed@example.com,Reno,NV
"""

CUSTOMERS_2 = """customer_id,customer_name,email,city,state
C1,Ann,ann@example.com,Dallas,TX
C2,Bo,bo@example.com,Boston,MA
C3,Cy,,Chicago,IL
C4,Di,di@example.com,NY,
C6,Flo,flo@example.com,Miami,FL
"""

PRODUCTS = """product_id,product_name,category,price
P1,Kettle,Home,20.00
P2,Lamp,Home,12.50
P3,Pen,Office,0
P4,Desk,Office,n/a
P5,Mug,,5.00
"""

ORDERS = """order_id,customer_id,product_id,quantity,order_date
O1,C1,P1,2,2026-05-03
O2,C2,P2,4,2026-06-10
O3,C9,P2,1,2026-06-11
O4,C2,P3,3,2026-06-12
O5,C1,P1,1,
O6,C1,P1,0,2026-06-13
O7,,P1,1,2026-06-14
O8,C6,P2,2.5,2026-06-15
"""

PAYMENTS = """payment_id,order_id,payment_status,payment_mode
Y1,O1,FAILED,CARD
Y2,O1,PAID,WALLET
Y3,O2,PAID,CARD
Y4,O4,,CARD
Y5,O99,PAID,CASH
"""

INVENTORY = """inventory_id,product_id,warehouse_id,stock_quantity,reorder_level,last_updated
I1,P1,W1,5,10,2026-05-01
I2,P1,W1,10,10,2026-05-02
I3,P9,W2,0,1,2026-05-02
I4,P2,W1,-1,5,2026-05-03
I5,P2,W2,7,3,
I6,P2,,7,3,2026-05-04
"""


def _rows(text, feed, source_file, file_time):
    spec = FEEDS[feed]
    out = []
    for rec in csv.DictReader(io.StringIO(text)):
        out.append(tuple((rec.get(c) or None) for c in spec.columns) + (source_file, file_time))
    return out


def raw_feeds(spark):
    """Landed raw tables as the landing step would produce them."""
    def df(feed, parts):
        rows = []
        for text, name, t in parts:
            rows += _rows(text, feed, name, t)
        return spark.createDataFrame(rows, FEEDS[feed].landed_schema())
    return {
        "customers": df("customers", [(CUSTOMERS_1, "customers/c1.csv", RUN1),
                                      (CUSTOMERS_2, "customers/c2.csv", RUN2)]),
        "products": df("products", [(PRODUCTS, "products/p.csv", RUN1)]),
        "orders": df("orders", [(ORDERS, "orders/o.csv", RUN1)]),
        "payments": df("payments", [(PAYMENTS, "payments/y.csv", RUN1)]),
        "inventory": df("inventory", [(INVENTORY, "inventory/i.csv", RUN1)]),
    }
