"""Quarantine, deduplication and typing of the raw feeds.

Order of work per feed: deduplicate (keep the newest row per key), require
the key fields, convert text to types, range-check.  Quarantine runs on the
raw rows *before* deduplication and is not the complement of the clean rows:
duplicates and unreadable numbers vanish unlogged, and a row with a null
date is both quarantined and loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.ordering import first_rows
from martforge.functions.parsing import date_text, int_text, number_text
from martforge.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS, Feed


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def reject_rows(raw: DataFrame, feed: Feed, run_ts: dt.datetime | Column) -> DataFrame:
    """Raw rows missing any required field, with reason and quarantine time.

    Every raw row is tested, repeats included; nothing is deduplicated.
    Empty-looking text such as ' ', 'NULL' or 'n/a' is a value, not null.
    """
    stamp = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return (raw.where(_any_null(feed.reject_columns))
            .withColumn("reject_reason", F.lit(feed.reject_reason))
            .withColumn("rejected_timestamp", stamp))


def dedupe_newest(df: DataFrame, key: str | Sequence[str], tiebreak: Sequence[str],
                  time_col: str = "file_time", file_col: str = "source_file") -> DataFrame:
    """One row per key: latest ``time_col``, then greatest ``file_col``, then
    smallest ``tiebreak`` columns (code-point order, nulls last).

    A null key is one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return first_rows(df, keys, [F.desc_nulls_first(time_col), F.desc_nulls_first(file_col),
                                 *map(F.asc_nulls_last, tiebreak)])


def _require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Newest row per customer_id; kept only with id, name and email present."""
    kept = dedupe_newest(raw, CUSTOMERS.key, CUSTOMERS.tiebreak)
    return _require(kept, ["customer_id", "customer_name", "email"]).select(
        *CUSTOMERS.columns, "source_file", "file_time")


def typed_products(df: DataFrame) -> DataFrame:
    """Product text to types; id, name and category present and a price that
    reads as a number above 0 (NaN ranks above every number, so stays)."""
    typed = df.withColumn("price", number_text("price"))
    return (_require(typed, ["product_id", "product_name", "category", "price"])
            .where(F.isnan("price") | (F.col("price") > 0)))


def clean_products(raw: DataFrame) -> DataFrame:
    """Newest row per product_id that :func:`typed_products` keeps."""
    kept = dedupe_newest(raw, PRODUCTS.key, PRODUCTS.tiebreak)
    return typed_products(kept).select(*PRODUCTS.columns, "source_file", "file_time")


def typed_orders(df: DataFrame) -> DataFrame:
    """Order text to types; ids present and quantity above 0.  An unreadable
    order_date is null and the order stays."""
    typed = df.withColumns({"quantity": int_text("quantity"), "order_date": date_text("order_date")})
    return (_require(typed, ["order_id", "customer_id", "product_id", "quantity"])
            .where(F.col("quantity") > 0))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Newest row per order_id (a resent order takes its newest version) that
    :func:`typed_orders` keeps."""
    kept = dedupe_newest(raw, ORDERS.key, ORDERS.tiebreak)
    return typed_orders(kept).select(*ORDERS.columns, "source_file", "file_time")


def typed_payments(df: DataFrame) -> DataFrame:
    """Payments with all four fields present."""
    return _require(df, PAYMENTS.columns)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Newest row per payment_id with all four fields present; status and
    mode text is neither checked nor normalised."""
    kept = dedupe_newest(raw, PAYMENTS.key, PAYMENTS.tiebreak)
    return typed_payments(kept).select(*PAYMENTS.columns, "source_file", "file_time")


def type_inventory(df: DataFrame) -> DataFrame:
    """Inventory text to types, dropping incomplete or negative rows."""
    typed = df.withColumns({"stock_quantity": int_text("stock_quantity"),
                            "reorder_level": int_text("reorder_level"),
                            "last_updated": date_text("last_updated")})
    return (_require(typed, ["inventory_id", "product_id", "warehouse_id",
                             "stock_quantity", "reorder_level"])
            .where((F.col("stock_quantity") >= 0) & (F.col("reorder_level") >= 0)))


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Newest row per inventory_id, typed; ids present, stock and reorder
    level readable and not negative.  An unreadable last_updated is null."""
    kept = dedupe_newest(raw, INVENTORY.key, INVENTORY.tiebreak)
    return type_inventory(kept).select(*INVENTORY.columns, "source_file", "file_time")


def clean_products_per_file(raw: DataFrame) -> DataFrame:
    """The product cleaning rules applied to each export file on its own."""
    return typed_products(dedupe_newest(raw, [PRODUCTS.key, "source_file"], PRODUCTS.tiebreak))


def clean_inventory_per_file(raw: DataFrame) -> DataFrame:
    """The inventory cleaning rules applied to each snapshot file on its own."""
    kept = dedupe_newest(raw, [INVENTORY.key, "source_file"], INVENTORY.tiebreak)
    return type_inventory(kept)


CLEANERS = {"customers": clean_customers, "products": clean_products,
            "orders": clean_orders, "payments": clean_payments,
            "inventory": clean_inventory}
