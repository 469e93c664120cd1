"""Product dimension (Type 1) and the two fact tables.

Joins are plain equi-joins with no broadcast hints: Spark broadcasts the
product dimension only while its measured size stays under the broadcast
threshold (statically or, under AQE, at runtime from shuffle statistics) and
falls back to a shuffle join beyond it.  A hot customer key on the order
side is split by AQE's skew-join handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "customer_name", "email", "city", "state",
    "product_id", "product_name", "category", "price", "quantity", "total_amount",
    "payment_id", "payment_status", "payment_mode", "order_date", "year", "month",
    "processed_timestamp"]

FACT_INVENTORY_COLUMNS = [
    "inventory_id", "product_id", "product_name", "category", "price", "warehouse_id",
    "stock_quantity", "reorder_level", "last_updated", "processed_timestamp"]

PRODUCT_DIMENSION_COLUMNS = ["product_id", "product_name", "category", "brand", "price",
                             "processed_timestamp"]


def fact_orders_schema() -> str:
    """DDL schema of the order fact, for reading it back."""
    return ("order_id string, customer_id string, customer_name string, email string, "
            "city string, state string, product_id string, product_name string, "
            "category string, price double, quantity int, total_amount double, "
            "payment_id string, payment_status string, payment_mode string, "
            "order_date date, year int, month int, processed_timestamp timestamp")


def _stamp(run_ts: dt.datetime | Column) -> Column:
    return run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")


def product_dimension(clean_products: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Type 1: the clean products as they are now, stamped; no history."""
    return clean_products.select("product_id", "product_name", "category", "brand",
                                 "price", _stamp(run_ts).alias("processed_timestamp"))


def fact_orders(orders: DataFrame, customers: DataFrame | None, products: DataFrame | None,
                payments: DataFrame, run_ts: dt.datetime | Column,
                one_payment_per_order: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (order, payment of that order); unpaid orders keep one row
    with null payment columns, and unmatched customers or products give nulls.

    ``one_payment_per_order`` keeps only each order's newest payment, so a
    retried payment no longer doubles the order's amount.

    Without ``customers`` or ``products`` the columns that come from them are
    left out, and so is the join.  ``carry`` names further product columns to
    keep at the end.

    Payments join first: the deduplicated orders are already hash-partitioned
    by order_id, so that join shuffles only the payments.  Products, the smallest
    table, join last, so that their texts are not shuffled with every order.
    """
    o = orders.select("order_id", "customer_id", "product_id", "quantity", "order_date")
    if one_payment_per_order:
        from martforge.operators.quality import dedupe_newest
        payments = dedupe_newest(payments, "order_id",
                                 ["payment_id", "payment_status", "payment_mode"])
    y = payments.select("order_id", "payment_id", "payment_status", "payment_mode")
    joined = o.join(y, "order_id", "left")
    if customers is not None:
        c = customers.select("customer_id", "customer_name", "email", "city", "state")
        joined = joined.join(c, "customer_id", "left")
    if products is not None:
        p = products.select("product_id", "product_name", "category", "price", *carry)
        amount = F.col("quantity").cast("double") * F.col("price")
        joined = joined.join(p, "product_id", "left").withColumn("total_amount", amount)
    full = joined.select("*", F.year("order_date").alias("year"),
                         F.month("order_date").alias("month"),
                         _stamp(run_ts).alias("processed_timestamp"))
    return full.select(*[c for c in FACT_ORDER_COLUMNS if c in full.columns], *carry)


def fact_inventory(inventory: DataFrame, products: DataFrame,
                   run_ts: dt.datetime | Column) -> DataFrame:
    """Clean stock rows with product name, category and price (null when the
    product is unknown; the row stays)."""
    p = products.select("product_id", "product_name", "category", "price")
    return (inventory.join(p, "product_id", "left")
            .select("inventory_id", "product_id", "product_name", "category", "price",
                    "warehouse_id", "stock_quantity", "reorder_level", "last_updated",
                    _stamp(run_ts).alias("processed_timestamp")))
