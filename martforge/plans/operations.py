"""Operational reports: payments follow-up, referential integrity, stock
positions and movements, price history, feed profiling and freshness, and
customer identity checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martforge.functions.money import rev
from martforge.functions.parsing import date_text, int_text, number_text, stripped, utc_date
from martforge.operators.components import connected_components
from martforge.sources.feeds import FEEDS


def _norm(c: str) -> Column:
    """Status or mode compared without surrounding white space or case."""
    return F.upper(stripped(c))


# -- payments -------------------------------------------------------------------

def payment_success_rate_by_mode(payments: DataFrame) -> DataFrame:
    """Attempts, paid and failed payments and success rate per normalised mode."""
    y = payments.select(_norm("payment_mode").alias("payment_mode"),
                        _norm("payment_status").alias("_st"))
    g = (y.groupBy("payment_mode")
         .agg(F.count(F.lit(1)).alias("attempts"),
              F.count(F.when(F.col("_st") == "PAID", 1)).alias("paid"),
              F.count(F.when(F.col("_st") == "FAILED", 1)).alias("failed")))
    rate = F.round(F.col("paid").cast(DecimalType(20, 0)) / F.col("attempts"), 4).cast("double")
    return g.withColumn("success_rate", rate).orderBy(F.asc_nulls_last("payment_mode"))


def _payments_per_order(payments: DataFrame) -> DataFrame:
    """Per order: payment count, paid/failed counts and the latest status
    (latest file_time, then greatest payment_id).  Pre-aggregated before any
    join, so an order's payments combine map-side."""
    st = _norm("payment_status")
    return (payments.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.count(F.when(st == "PAID", 1)).alias("paid_count"),
                 F.count(F.when(st == "FAILED", 1)).alias("failed_count"),
                 F.max_by(st, F.struct("file_time", "payment_id")).alias("last_status")))


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Clean orders without a PAID payment, with payment count and latest status."""
    per = _payments_per_order(payments)
    j = orders.select("order_id", "customer_id", "order_date").join(per, "order_id", "left")
    return (j.where(F.coalesce(F.col("paid_count"), F.lit(0)) == 0)
            .select("order_id", "customer_id", "order_date",
                    F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint")
                    .alias("payment_count"), "last_status"))


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean payments whose order id matches no clean order."""
    return (payments.join(orders.select("order_id"), "order_id", "left_anti")
            .select("payment_id", "order_id", "payment_status", "payment_mode"))


def multi_payment_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Clean orders with two or more clean payments."""
    per = _payments_per_order(payments).where(F.col("payment_count") >= 2)
    return (per.join(orders.select("order_id"), "order_id", "left_semi")
            .select("order_id", "payment_count", "paid_count", "failed_count"))


def _orphans(relation: str, child: DataFrame, ref: str, parent: DataFrame,
             key: str) -> DataFrame:
    keys = parent.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    j = child.select(F.col(ref).alias("_r")).join(keys, F.col("_r") == F.col("_k"), "left")
    orphan = F.col("_hit").isNull()
    return j.agg(F.lit(relation).alias("relation"),
                 F.count(F.lit(1)).alias("child_rows"),
                 F.count(F.when(orphan, 1)).alias("orphan_rows"),
                 F.count_distinct(F.when(orphan, F.col("_r"))).alias("orphan_keys"))


def referential_integrity(orders: DataFrame, payments: DataFrame, inventory: DataFrame,
                          customers: DataFrame, products: DataFrame) -> DataFrame:
    """Child rows, orphan rows and orphan keys for each reference between feeds."""
    parts = [
        _orphans("orders.customer_id", orders, "customer_id", customers, "customer_id"),
        _orphans("orders.product_id", orders, "product_id", products, "product_id"),
        _orphans("payments.order_id", payments, "order_id", orders, "order_id"),
        _orphans("inventory.product_id", inventory, "product_id", products, "product_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- stock ----------------------------------------------------------------------

def stock_by_warehouse(fi: DataFrame) -> DataFrame:
    """Items, units, low and at-level items per warehouse."""
    return (fi.groupBy("warehouse_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("stock_quantity").cast("bigint").alias("total_stock"),
                 F.count(F.when(F.col("stock_quantity") < F.col("reorder_level"), 1))
                 .alias("low_items"),
                 F.count(F.when(F.col("stock_quantity") == F.col("reorder_level"), 1))
                 .alias("at_level_items"))
            .orderBy(F.asc_nulls_last("warehouse_id")))


def stock_value_by_category(fi: DataFrame) -> DataFrame:
    """Units on hand and their value at current price per category."""
    value = F.col("stock_quantity").cast("double") * F.col("price")
    return (fi.groupBy("category")
            .agg(F.sum("stock_quantity").cast("bigint").alias("units"),
                 rev(value).alias("stock_value"))
            .orderBy(F.asc_nulls_last("category")))


def days_of_cover(inventory: DataFrame, orders: DataFrame,
                  as_of: dt.date = dt.date(2026, 6, 30), window: int = 28) -> DataFrame:
    """Days the stock on hand lasts at the sales rate of the last ``window``
    days up to ``as_of``."""
    d = F.lit(as_of).cast("date")
    on_hand = inventory.groupBy("product_id").agg(
        F.sum("stock_quantity").cast("bigint").alias("on_hand"))
    sold = (orders.where((F.col("order_date") >= F.date_sub(d, window - 1))
                         & (F.col("order_date") <= d))
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("_u")))
    j = on_hand.join(sold, "product_id", "left").withColumn(
        "units_sold", F.coalesce(F.col("_u"), F.lit(0)).cast("bigint"))
    cover = F.try_divide((F.col("on_hand") * window).cast(DecimalType(30, 0)),
                         F.col("units_sold").cast(DecimalType(30, 0)))
    return (j.select("product_id", "on_hand", "units_sold",
                     F.when(F.col("units_sold") != 0, F.round(cover, 1)).cast("double")
                     .alias("days_of_cover"))
            .orderBy("product_id"))


def low_stock_by_product(fi: DataFrame) -> DataFrame:
    """Products below their level in a warehouse, with totals across warehouses."""
    low = F.col("stock_quantity") < F.col("reorder_level")
    return (fi.groupBy("product_id")
            .agg(F.max("product_name").alias("product_name"),
                 F.count_distinct("warehouse_id").alias("warehouses"),
                 F.count_distinct(F.when(low, F.col("warehouse_id"))).alias("low_warehouses"),
                 F.sum("stock_quantity").cast("bigint").alias("total_stock"),
                 F.sum("reorder_level").cast("bigint").alias("total_reorder_level"),
                 F.count(F.when(low, 1)).alias("_low"))
            .where(F.col("_low") > 0).drop("_low")
            .orderBy(F.asc_nulls_last("product_id")))


def _file_order(key: str) -> Window:
    return Window.partitionBy(key).orderBy("file_time", "source_file")


def stock_movements(per_file_inventory: DataFrame) -> DataFrame:
    """Stock per inventory id per snapshot, with the change since the id's
    previous surviving snapshot."""
    w = _file_order("inventory_id")
    prev = F.lag("stock_quantity").over(w)
    return (per_file_inventory
            .select("inventory_id", utc_date("file_time").alias("snapshot_date"),
                    "stock_quantity", prev.alias("previous_stock"))
            .withColumn("stock_change", (F.col("stock_quantity") - F.col("previous_stock"))
                        .cast("int")))


def product_price_history(per_file_products: DataFrame) -> DataFrame:
    """Price per product per export with the change since its previous export."""
    w = _file_order("product_id")
    return (per_file_products
            .select("product_id", utc_date("file_time").alias("export_date"), "price",
                    F.lag("price").over(w).alias("previous_price"))
            .withColumn("price_change", F.col("price") - F.col("previous_price")))


def stock_transfer_plan(inventory: DataFrame) -> DataFrame:
    """Units to move between warehouses so that each product's surplus covers as
    much of its shortage as it can.

    Surpluses and shortages are laid end to end along the same line of units,
    each in the order of the warehouses.  Between two neighbouring ends, one
    warehouse gives and one takes: that is one transfer.  Beyond the shorter of
    the two rows one of them is missing, and nothing moves.  Only sorted rows of
    one product's warehouses are needed, no pairs.
    """
    level = F.col("stock_quantity").cast("long") - F.col("reorder_level")
    balance = (inventory.groupBy("product_id", "warehouse_id").agg(F.sum(level).alias("balance"))
               .where("balance != 0"))
    gives = F.col("balance") > 0
    along = Window.partitionBy("product_id").orderBy("warehouse_id")
    surplus, shortage = (F.sum(F.greatest(x, F.lit(0))).over(along) for x in (F.col("balance"), -F.col("balance")))
    ends = balance.select("product_id", "warehouse_id", gives.alias("gives"),
                          F.when(gives, surplus).otherwise(shortage).alias("end"))
    back = Window.partitionBy("product_id").orderBy(F.desc("end"), "gives")
    held = back.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(
        "product_id",
        F.last(F.when(F.col("gives"), F.col("warehouse_id")), ignorenulls=True).over(held).alias("from_warehouse"),
        F.last(F.when(~F.col("gives"), F.col("warehouse_id")), ignorenulls=True).over(held).alias("to_warehouse"),
        (F.col("end") - F.lead("end", 1, 0).over(back)).alias("units"),
    ).where("units > 0 AND from_warehouse IS NOT NULL AND to_warehouse IS NOT NULL")


# -- feeds ------------------------------------------------------------------------

# Columns with a reading rule, and the rule that reads them.
READING_RULES = {
    ("products", "price"): number_text,
    ("orders", "quantity"): int_text,
    ("orders", "order_date"): date_text,
    ("inventory", "stock_quantity"): int_text,
    ("inventory", "reorder_level"): int_text,
    ("inventory", "last_updated"): date_text,
}


def feed_profile(raw: DataFrame, feed: str) -> DataFrame:
    """Nulls, distinct values and unreadable values of every business column
    of one feed, from a single aggregation, unpivoted to one row per column.

    A task holds every different value of its rows, so the rows are first dealt
    out in parts of Spark's advisory size, however large the files are."""
    cols = FEEDS[feed].columns
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(c).alias(f"_d{i}"))
        rule = READING_RULES.get((feed, c))
        inv = (F.count(F.when(F.col(c).isNotNull() & rule(c).isNull(), 1)) if rule
               else F.lit(None).cast("bigint"))
        aggs.append(inv.alias(f"_i{i}"))
    wide = raw.select(*cols).hint("rebalance", FEEDS[feed].key).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                     F.col(f"_d{i}").alias("distinct_count"),
                     F.col(f"_i{i}").cast("bigint").alias("invalid_count"))
            for i, c in enumerate(cols)]
    return (wide.select(F.col("_total"), F.explode(F.array(*rows)).alias("_r"))
            .select(F.lit(feed).alias("feed"), "_r.column_name",
                    F.col("_total").alias("total_rows"), "_r.null_count",
                    "_r.distinct_count", "_r.invalid_count"))


def reject_counts_by_file(raw: DataFrame, feed: str) -> DataFrame:
    """Rows and quarantined rows per feed file."""
    spec = FEEDS[feed]
    bad = F.lit(False)
    for c in spec.reject_columns:
        bad = bad | F.col(c).isNull()
    return (raw.groupBy("source_file")
            .agg(F.max("file_time").alias("file_time"),
                 F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(bad, 1)).alias("rejected_rows"))
            .select(F.lit(feed).alias("feed"), "source_file", "file_time", "total_rows",
                    "rejected_rows"))


BUSINESS_DATES = {"orders": "order_date", "inventory": "last_updated"}


def feed_freshness(raw: DataFrame, feed: str) -> DataFrame:
    """Files, rows, landing times and newest business date per feed."""
    bd = BUSINESS_DATES.get(feed)
    latest = F.max(date_text(bd)) if bd else F.lit(None).cast("date")
    return raw.agg(F.lit(feed).alias("feed"),
                   F.count_distinct("source_file").alias("files"),
                   F.count(F.lit(1)).alias("total_rows"),
                   F.min("file_time").alias("first_file_time"),
                   F.max("file_time").alias("last_file_time"),
                   latest.alias("latest_business_date"))


def late_arriving_orders(raw_orders: DataFrame, late_days: int = 7) -> DataFrame:
    """Per order file, rows landing more than a week late and the worst delay."""
    delay = F.datediff(utc_date("file_time"), date_text("order_date"))
    return (raw_orders.groupBy("source_file")
            .agg(utc_date(F.max("file_time")).alias("file_date"),
                 F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(delay > late_days, 1)).alias("late_rows"),
                 F.max(delay).cast("int").alias("max_delay_days"))
            .orderBy("source_file"))


# -- customer identity ------------------------------------------------------------

def email_key(c: str = "email") -> Column:
    """Email compared without surrounding white space or case."""
    return F.lower(stripped(c))


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Normalised emails shared by two or more clean customer ids."""
    g = (customers.select(email_key().alias("email_key"), "customer_id")
         .groupBy("email_key").agg(F.array_sort(F.collect_set("customer_id")).alias("ids")))
    return (g.select("email_key", F.size("ids").cast("bigint").alias("customer_count"),
                     F.col("ids").alias("customer_ids"))
            .where(F.col("customer_count") >= 2)
            .orderBy("email_key"))


def identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by a shared email key.

    Ids with one email key are linked to the smallest id that has it, so an
    email shared by many ids adds one link for each, never all pairs.
    """
    seen = (raw_customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
            .select("customer_id", email_key().alias("ek")).distinct())
    first = seen.groupBy("ek").agg(F.min("customer_id").alias("first_id"))
    clusters = connected_components(seen.join(first, "ek"), "customer_id", "first_id")
    labels = (seen.select("customer_id").distinct()
              .join(clusters, F.col("customer_id") == F.col("node"), "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


# -- recovery, turnover, repeat purchase --------------------------------------------

def payment_recovery_rate(payments: DataFrame) -> DataFrame:
    """Of the orders whose first payment attempt failed, the share later paid,
    per mode of that first attempt.  Payments are pre-aggregated per order."""
    st = _norm("payment_status")
    per = (payments.groupBy("order_id")
           .agg(F.min_by(F.struct(st.alias("status"), _norm("payment_mode").alias("mode")),
                         F.struct("file_time", "payment_id")).alias("_first"),
                F.count(F.when(st == "PAID", 1)).alias("_paid")))
    failed_first = per.where(F.col("_first.status") == "FAILED")
    g = (failed_first.groupBy(F.col("_first.mode").alias("first_payment_mode"))
         .agg(F.count(F.lit(1)).alias("failed_first_orders"),
              F.count(F.when(F.col("_paid") > 0, 1)).alias("recovered_orders")))
    rate = F.round(F.col("recovered_orders").cast(DecimalType(20, 0))
                   / F.col("failed_first_orders"), 4).cast("double")
    return (g.withColumn("recovery_rate", rate)
            .orderBy(F.asc_nulls_last("first_payment_mode")))


def inventory_turnover(orders: DataFrame, per_file_inventory: DataFrame) -> DataFrame:
    """Units sold per product and month over the average units on hand in that
    month's stock snapshots (all warehouses summed per snapshot)."""
    sold = (orders.where(F.col("order_date").isNotNull())
            .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units_sold")))
    snaps = (per_file_inventory
             .groupBy("product_id", "source_file", "file_time")
             .agg(F.sum("stock_quantity").alias("_on_hand"))
             .groupBy("product_id", F.trunc(utc_date("file_time"), "month").alias("month"))
             .agg(F.avg("_on_hand").alias("average_on_hand")))
    j = snaps.join(sold, ["product_id", "month"], "left").withColumn(
        "units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
    turnover = F.when(F.col("average_on_hand") > 0,
                      F.round(F.col("units_sold") / F.col("average_on_hand"), 4))
    return (j.select("product_id", "month", "units_sold",
                     F.round("average_on_hand", 2).alias("average_on_hand"),
                     turnover.alias("turnover"))
            .orderBy("product_id", "month"))


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Median and mean days between a customer's consecutive order days, per
    first-order month.  Orders are first reduced to distinct (customer, day),
    so even the largest account contributes at most one row per day."""
    days = (orders.where(F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select(
        "customer_id",
        F.min("order_date").over(Window.partitionBy("customer_id")).alias("_first"),
        F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"))
    g = (gaps.where(F.col("gap").isNotNull())
         .groupBy(F.trunc("_first", "month").alias("cohort_month"))
         .agg(F.count_distinct("customer_id").alias("repeat_customers"),
              F.count(F.lit(1)).alias("intervals"),
              F.percentile("gap", 0.5).alias("median_days"),
              F.round(F.avg("gap"), 2).alias("mean_days")))
    return g.orderBy("cohort_month")
