"""Named queries over a folder of landed feeds.

Each function takes ``(spark, source_dir)`` plus optional parameters and
returns a DataFrame.  ``source_dir`` holds one Parquet table per raw feed
(``raw_customers.parquet`` ...), each with the landing columns ``source_file``
and ``file_time``.

Queries with a ``curated_root`` keep a stored table or log: they write it below
that folder (by default a fresh one in the shared checkpoint folder) and return
what was written.  The others only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality, scd
from martforge.plans import analytics, erasure, over_time, pipeline, reports
from martforge.plans import operations as ops
from martforge.session import scratch_path, stage
from martforge.sources import sinks
from martforge.sources.feeds import FEEDS
from martforge.plans.warehouse import Warehouse


def _wh(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> Warehouse:
    return Warehouse(spark, source_dir, run_ts=run_ts)


def _paths(spark: SparkSession, curated_root: str | None) -> dict[str, str]:
    return pipeline.curated_paths(curated_root or scratch_path(spark, "curated"))


def _quarantine(spark, source_dir, feed, run_ts, curated_root) -> DataFrame:
    rejects = _wh(spark, source_dir, run_ts).rejects(feed)
    sinks.append_log(rejects, f"{_paths(spark, curated_root)['rejects']}/{feed}")
    return rejects


# -- quarantine and cleaning ---------------------------------------------------

def reject_customers(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Raw customer rows missing id, name or email, before deduplication."""
    return _quarantine(spark, source_dir, "customers", run_ts, curated_root)


def reject_products(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Raw product rows missing id, name, category or price."""
    return _quarantine(spark, source_dir, "products", run_ts, curated_root)


def reject_orders(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Raw order rows missing any of their five fields."""
    return _quarantine(spark, source_dir, "orders", run_ts, curated_root)


def reject_payments(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Raw payment rows missing any of their four fields."""
    return _quarantine(spark, source_dir, "payments", run_ts, curated_root)


def reject_inventory(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Raw stock rows missing any of their six fields."""
    return _quarantine(spark, source_dir, "inventory", run_ts, curated_root)


def clean_customers(spark, source_dir) -> DataFrame:
    """Newest row per customer_id, kept only with id, name and email present."""
    return _wh(spark, source_dir).clean("customers")


def clean_products(spark, source_dir) -> DataFrame:
    """Newest row per product_id with a readable price above 0 and id, name, category present."""
    return _wh(spark, source_dir).clean("products")


def clean_orders(spark, source_dir) -> DataFrame:
    """Newest row per order_id with typed quantity (above 0) and order date
    (null when unreadable)."""
    return _wh(spark, source_dir).clean("orders")


def clean_payments(spark, source_dir) -> DataFrame:
    """Newest row per payment_id with all four fields present; values are not normalised."""
    return _wh(spark, source_dir).clean("payments")


def clean_inventory(spark, source_dir) -> DataFrame:
    """Newest row per inventory_id, typed, with ids present and stock and level not negative."""
    return _wh(spark, source_dir).clean("inventory")


# -- dimensions and facts --------------------------------------------------------

def customer_dimension_load(spark, source_dir, curated_root=None) -> DataFrame:
    """Merge every customer file not merged yet, in order, into the stored
    Type 2 dimension; returns its full history."""
    path = _paths(spark, curated_root)["dim_customer_scd2"]
    pipeline.publish_customers(_wh(spark, source_dir), path)
    return sinks.read_table(spark, path, scd.dimension_schema())


def late_customer_file(spark, source_dir, late_file: str | None = None,
                       curated_root=None) -> DataFrame:
    """The stored dimension history after one customer file came last, whatever
    its own time: the other files are loaded first and are then no longer read.
    ``late_file`` is a ``source_file``, by default the one before the newest."""
    path = _paths(spark, curated_root)["dim_customer_scd2"]
    raw = _wh(spark, source_dir).raw("customers")
    if late_file is None:
        newest = scd.customer_runs(raw).orderBy(F.desc("run_idx")).select("source_file").take(2)
        late_file = newest[-1][0] if newest else ""
    late = F.col("source_file") == late_file
    for files in (raw.where(~late), raw.where(late)):
        pipeline.publish_customers(Warehouse(spark, raw={"customers": files}), path)
    return sinks.read_table(spark, path, scd.dimension_schema())


def current_customers(spark, source_dir) -> DataFrame:
    """The current version of every customer ever loaded into the Type 2 dimension."""
    return _wh(spark, source_dir).current_customers()


def product_dimension_load(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Replace the Type 1 product dimension: every clean product, stamped; no history."""
    path = _paths(spark, curated_root)["dim_product_scd1"]
    sinks.write_snapshot(_wh(spark, source_dir, run_ts).product_dimension(), path)
    return sinks.read_table(spark, path)


def fact_orders_build(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Replace the order fact, in folders by year and month: clean orders
    left-joined to current customers, products and payments."""
    path = _paths(spark, curated_root)["fact_orders"]
    pipeline.write_fact_orders(_wh(spark, source_dir, run_ts).fact_orders(), path)
    return pipeline.read_fact_orders(spark, path)


def fact_inventory_build(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Replace the inventory fact: clean stock rows with product name, category and price."""
    path = _paths(spark, curated_root)["fact_inventory"]
    sinks.write_snapshot(_wh(spark, source_dir, run_ts).fact_inventory(), path)
    return sinks.read_table(spark, path)


def customers_as_of(spark, source_dir, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """The customer version valid on ``as_of`` (default: end of the first quarter)."""
    return scd.versions_as_of(_wh(spark, source_dir).customer_dimension(), as_of)


def customer_city_moves(spark, source_dir) -> DataFrame:
    """Every change of city or state between consecutive versions of a customer."""
    return scd.city_moves(_wh(spark, source_dir).customer_dimension())


def customer_change_classes(spark, source_dir) -> DataFrame:
    """Per customer file, each key classified NEW, CHANGED, UNCHANGED or ABSENT."""
    return scd.change_classes(_wh(spark, source_dir).raw("customers"))


# -- KPI reports --------------------------------------------------------------------

def total_revenue(spark, source_dir) -> DataFrame:
    """Exact revenue over the order fact, rounded to cents."""
    return reports.total_revenue(_wh(spark, source_dir).fact_orders(customers=False))


def total_orders(spark, source_dir) -> DataFrame:
    """Number of order rows in the order fact (an order with two payments counts twice)."""
    return reports.total_orders(_wh(spark, source_dir).fact_orders(customers=False, products=False))


def top_customers(spark, source_dir, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue."""
    return reports.top_customers(_wh(spark, source_dir).fact_orders(customers=False), n)


def revenue_by_city(spark, source_dir) -> DataFrame:
    """Revenue per customer city, highest first."""
    return reports.revenue_by_city(_wh(spark, source_dir).fact_orders())


def monthly_revenue(spark, source_dir) -> DataFrame:
    """Revenue per calendar month of the order date, in calendar order."""
    return reports.monthly_revenue(_wh(spark, source_dir).fact_orders(customers=False))


def revenue_by_payment_method(spark, source_dir) -> DataFrame:
    """Order rows and revenue per payment mode, highest revenue first."""
    return reports.revenue_by_payment_method(_wh(spark, source_dir).fact_orders(customers=False))


def revenue_by_category(spark, source_dir) -> DataFrame:
    """Revenue and order rows per product category, for orders of known products."""
    return reports.revenue_by_category(_wh(spark, source_dir).fact_orders(customers=False))


def revenue_by_brand(spark, source_dir) -> DataFrame:
    """Revenue and order rows per product brand, for orders of known products."""
    w = _wh(spark, source_dir)
    if not w.has_column("products", "brand"):
        raise ValueError("revenue_by_brand needs a 'brand' column in the product feed")
    return reports.revenue_by_brand(w.fact_orders(customers=False, carry=("brand",)))


def revenue_by_gender(spark, source_dir) -> DataFrame:
    """Distinct customers and revenue per customer gender, for known customers."""
    w = _wh(spark, source_dir)
    if not w.has_column("customers", "gender"):
        raise ValueError("revenue_by_gender needs a 'gender' column in the customer feed")
    return reports.revenue_by_gender(w.fact_orders(customers=False), w.current_customers())


def average_order_value(spark, source_dir) -> DataFrame:
    """Mean amount per order row over finite amounts, rounded to cents."""
    return reports.average_order_value(_wh(spark, source_dir).fact_orders(customers=False))


def best_month(spark, source_dir) -> DataFrame:
    """The calendar month with the highest revenue."""
    return reports.best_month(_wh(spark, source_dir).fact_orders(customers=False))


def orders_by_year(spark, source_dir) -> DataFrame:
    """Order rows per order year, in year order."""
    return reports.orders_by_year(
        _wh(spark, source_dir).fact_orders(customers=False, products=False))


def top_products(spark, source_dir, n: int = 10) -> DataFrame:
    """The n product names with the highest revenue (products sharing a name merge)."""
    return reports.top_products(_wh(spark, source_dir).fact_orders(customers=False), n)


def revenue_by_state(spark, source_dir) -> DataFrame:
    """Revenue per current customer state, for known customers."""
    w = _wh(spark, source_dir)
    return reports.revenue_by_state(w.fact_orders(customers=False), w.current_customers())


def city_revenue_share(spark, source_dir) -> DataFrame:
    """Each city's share of total revenue in percent."""
    return reports.city_revenue_share(_wh(spark, source_dir).fact_orders())


def revenue_by_product(spark, source_dir) -> DataFrame:
    """Unrounded double revenue per product name carried in the fact."""
    return reports.revenue_by_product(_wh(spark, source_dir).fact_orders(customers=False))


def low_stock(spark, source_dir) -> DataFrame:
    """Inventory rows strictly below their reorder level."""
    return reports.low_stock(_wh(spark, source_dir).fact_inventory())


def orders_by_payment_status(spark, source_dir) -> DataFrame:
    """Order rows per payment status text; unpaid orders form the null group."""
    return reports.orders_by_payment_status(
        _wh(spark, source_dir).fact_orders(customers=False, products=False))


def business_report_run(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """All business reports over stored tables, as one long table: report,
    label, measure and value.  The tables are loaded first and can afterwards be
    queried in SQL as ``fact_orders``, ``customers`` and ``products``."""
    root = curated_root or scratch_path(spark, "curated")
    customer_dimension_load(spark, source_dir, root)
    product_dimension_load(spark, source_dir, run_ts, root)
    fact_orders_build(spark, source_dir, run_ts, root)
    sinks.register_tables(spark, root)
    return reports.run_business_reports(spark)


# -- analytics ----------------------------------------------------------------------

def daily_revenue(spark, source_dir) -> DataFrame:
    """Order rows, units and revenue per order date."""
    return analytics.daily_revenue(_wh(spark, source_dir).fact_orders(customers=False))


def category_month_revenue(spark, source_dir) -> DataFrame:
    """Order rows and revenue per month and product category."""
    return analytics.category_month_revenue(_wh(spark, source_dir).fact_orders(customers=False))


def revenue_rollup_state_city(spark, source_dir) -> DataFrame:
    """Revenue per (state, city), per state and in total, in one rollup."""
    return analytics.revenue_rollup_state_city(_wh(spark, source_dir).fact_orders())


def customer_rfm(spark, source_dir, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer up to ``as_of``."""
    w = _wh(spark, source_dir)
    return analytics.customer_rfm(w.clean("orders"), w.product_dimension(), as_of)


def cohort_retention(spark, source_dir) -> DataFrame:
    """Active customers per first-order month and months since it."""
    return analytics.cohort_retention(_wh(spark, source_dir).clean("orders"))


def new_vs_returning_by_month(spark, source_dir) -> DataFrame:
    """First-time and returning ordering customers per month."""
    return analytics.new_vs_returning_by_month(_wh(spark, source_dir).clean("orders"))


def top_products_per_category(spark, source_dir, n: int = 3) -> DataFrame:
    """The n highest-revenue products of each category."""
    return analytics.top_products_per_category(
        _wh(spark, source_dir).fact_orders(customers=False), n)


def top_customers_per_state(spark, source_dir, n: int = 5) -> DataFrame:
    """The n highest-revenue customers of each current state."""
    w = _wh(spark, source_dir)
    return analytics.top_customers_per_state(
        w.fact_orders(customers=False), w.current_customers(), n)


def running_monthly_revenue(spark, source_dir) -> DataFrame:
    """Monthly revenue with its running total."""
    return analytics.running_monthly_revenue(_wh(spark, source_dir).fact_orders(customers=False))


def month_over_month_growth(spark, source_dir) -> DataFrame:
    """Monthly revenue against the calendar month before, with growth in percent."""
    return analytics.month_over_month_growth(_wh(spark, source_dir).fact_orders(customers=False))


def order_value_percentiles(spark, source_dir) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of amounts per category."""
    return analytics.order_value_percentiles(_wh(spark, source_dir).fact_orders(customers=False))


def approx_distinct_customers_by_month(spark, source_dir) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per month."""
    return analytics.approx_distinct_customers_by_month(_wh(spark, source_dir).clean("orders"))


def approx_order_value_quantiles(spark, source_dir) -> DataFrame:
    """Sketched median, 90th and 99th percentile of amounts per month."""
    return analytics.approx_order_value_quantiles(
        _wh(spark, source_dir).fact_orders(customers=False))


def approx_top_products(spark, source_dir, k: int = 20) -> DataFrame:
    """The k most ordered products with their order counts."""
    return analytics.top_ordered_products(_wh(spark, source_dir).clean("orders"), k)


def stratified_order_sample(spark, source_dir, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of clean orders, independent per order."""
    return analytics.stratified_sample(_wh(spark, source_dir).clean("orders"), fraction, seed)


def co_purchased_products(spark, source_dir, n: int = 100) -> DataFrame:
    """The n product pairs found together in the most customer-day baskets."""
    return analytics.co_purchased_products(_wh(spark, source_dir).clean("orders"), n)


def revenue_by_state_at_order_time(spark, source_dir) -> DataFrame:
    """Revenue per state of the customer version valid on the order date."""
    w = _wh(spark, source_dir)
    return analytics.revenue_by_state_at_order_time(
        w.fact_orders(customers=False), w.customer_dimension())


# -- operations -----------------------------------------------------------------------

def payment_success_rate_by_mode(spark, source_dir) -> DataFrame:
    """Attempts, paid and failed payments and success rate per normalised mode."""
    return ops.payment_success_rate_by_mode(_wh(spark, source_dir).clean("payments"))


def unpaid_orders(spark, source_dir) -> DataFrame:
    """Clean orders without a PAID payment, with payment count and latest status."""
    w = _wh(spark, source_dir)
    return ops.unpaid_orders(w.clean("orders"), w.clean("payments"))


def orphan_payments(spark, source_dir) -> DataFrame:
    """Clean payments whose order id matches no clean order."""
    w = _wh(spark, source_dir)
    return ops.orphan_payments(w.clean("payments"), w.clean("orders"))


def multi_payment_orders(spark, source_dir) -> DataFrame:
    """Clean orders with two or more clean payments."""
    w = _wh(spark, source_dir)
    return ops.multi_payment_orders(w.clean("orders"), w.clean("payments"))


def referential_integrity_report(spark, source_dir) -> DataFrame:
    """Child rows, orphan rows and orphan keys for each reference between feeds."""
    w = _wh(spark, source_dir)
    return ops.referential_integrity(w.clean("orders"), w.clean("payments"),
                                     w.clean("inventory"), w.current_customers(),
                                     w.product_dimension())


def stock_by_warehouse(spark, source_dir) -> DataFrame:
    """Items, units, low and at-level items per warehouse."""
    return ops.stock_by_warehouse(_wh(spark, source_dir).fact_inventory())


def stock_value_by_category(spark, source_dir) -> DataFrame:
    """Units on hand and their value at current price per category."""
    return ops.stock_value_by_category(_wh(spark, source_dir).fact_inventory())


def days_of_cover(spark, source_dir, as_of: dt.date = dt.date(2026, 6, 30),
                  window: int = 28) -> DataFrame:
    """Days each product's stock lasts at the sales rate of the last ``window`` days."""
    w = _wh(spark, source_dir)
    return ops.days_of_cover(w.clean("inventory"), w.clean("orders"), as_of, window)


def low_stock_by_product(spark, source_dir) -> DataFrame:
    """Products below their level in a warehouse, with totals across warehouses."""
    return ops.low_stock_by_product(_wh(spark, source_dir).fact_inventory())


def stock_movements(spark, source_dir) -> DataFrame:
    """Stock per inventory id per snapshot with the change since its previous one."""
    return ops.stock_movements(quality.clean_inventory_per_file(
        _wh(spark, source_dir).raw("inventory")))


def product_price_history(spark, source_dir) -> DataFrame:
    """Price per product per export with the change since its previous export."""
    return ops.product_price_history(quality.clean_products_per_file(
        _wh(spark, source_dir).raw("products")))


def _each_feed(w: Warehouse, build) -> DataFrame:
    out = None
    for feed in FEEDS:
        part = build(w.raw(feed), feed)
        out = part if out is None else out.unionByName(part)
    return out


def feed_quality_profile(spark, source_dir) -> DataFrame:
    """Nulls, distinct values and unreadable values of every raw business column."""
    return _each_feed(_wh(spark, source_dir), ops.feed_profile)


def reject_counts_by_file(spark, source_dir) -> DataFrame:
    """Rows and quarantined rows per feed file."""
    return _each_feed(_wh(spark, source_dir), ops.reject_counts_by_file)


def feed_freshness(spark, source_dir) -> DataFrame:
    """Files, rows, landing times and newest business date per feed."""
    return _each_feed(_wh(spark, source_dir), ops.feed_freshness)


def late_arriving_orders(spark, source_dir) -> DataFrame:
    """Per order file, rows landing more than a week late and the worst delay."""
    return ops.late_arriving_orders(_wh(spark, source_dir).raw("orders"))


def duplicate_customer_emails(spark, source_dir) -> DataFrame:
    """Normalised emails shared by two or more clean customer ids."""
    return ops.duplicate_customer_emails(_wh(spark, source_dir).clean("customers"))


def customer_identity_clusters(spark, source_dir) -> DataFrame:
    """Customer ids grouped into identities linked through shared emails."""
    return ops.identity_clusters(_wh(spark, source_dir).raw("customers"))


# -- loads and controls -----------------------------------------------------------------

def warehouse_load(spark, source_dir, curated_root: str | None = None, run_ts=None,
                   job_name: str = pipeline.DEFAULT_JOB_NAME) -> DataFrame:
    """Run the whole batch load into ``curated_root`` (default: a fresh
    folder under the shared checkpoint folder) and return its
    reconciliation rows."""
    root = curated_root or scratch_path(spark, "curated")
    return pipeline.run_warehouse(spark, _wh(spark, source_dir, run_ts), root, job_name)


def reconcile_counts(spark, source_dir, run_ts=None, curated_root=None) -> DataFrame:
    """Source, valid, reject and target counts with a status per feed, taken
    from the writes of a load and appended to its reconciliation log."""
    return warehouse_load(spark, source_dir, curated_root, run_ts)


def audit_log(spark, source_dir, run_ts=None, curated_root: str | None = None,
              job_name: str = pipeline.DEFAULT_JOB_NAME) -> DataFrame:
    """Path and rows written of each table that a load published, appended to
    its audit log; a load that fails records none."""
    root = curated_root or scratch_path(spark, "curated")
    return pipeline.load_tables(spark, _wh(spark, source_dir, run_ts), root, job_name)[1]


def incremental_fact_orders(spark, source_dir, cut: dt.datetime = dt.datetime(2026, 4, 1),
                            run_ts=None, fact_path: str | None = None) -> DataFrame:
    """Order fact built up to ``cut`` and then upserted with the files it lacks."""
    path = fact_path or scratch_path(spark, "fact_orders")
    return pipeline.incremental_fact_orders(_wh(spark, source_dir, run_ts), path, cut, run_ts)


def fact_dimension_refresh(spark, source_dir, cut: dt.datetime = dt.datetime(2026, 5, 1),
                           run_ts: dt.datetime = dt.datetime(2026, 7, 1), curated_root=None) -> DataFrame:
    """The stored order fact after the customer and product files from ``cut``
    on were carried through to it.  It is first built without them, stamped
    with ``cut``; the rows that they change are stamped with ``run_ts``."""
    root = curated_root or scratch_path(spark, "curated")
    everything = _wh(spark, source_dir, run_ts)
    early = F.col("file_time") < F.lit(cut).cast("timestamp")
    first = Warehouse(spark, run_ts=cut, raw={
        f: df.where(early) if f in ("customers", "products") else df
        for f in ("customers", "products", "orders", "payments") for df in [everything.raw(f)]})
    paths = pipeline.curated_paths(root)
    pipeline.publish_customers(first, paths["dim_customer_scd2"])
    sinks.write_snapshot(first.product_dimension(), paths["dim_product_scd1"])
    pipeline.write_fact_orders(first.fact_orders(), paths["fact_orders"])
    pipeline.refresh_fact_dimensions(everything, root, run_ts)
    return pipeline.read_fact_orders(spark, paths["fact_orders"])


# -- learned jobs ----------------------------------------------------------------------


# -- further operational reports ------------------------------------------------------

def payment_recovery_rate(spark, source_dir) -> DataFrame:
    """Share of orders with a failed first payment that were paid later."""
    return ops.payment_recovery_rate(_wh(spark, source_dir).clean("payments"))


def inventory_turnover(spark, source_dir) -> DataFrame:
    """Monthly units sold over average units on hand, per product."""
    w = _wh(spark, source_dir)
    return ops.inventory_turnover(w.clean("orders"),
                                  quality.clean_inventory_per_file(w.raw("inventory")))


def repeat_purchase_interval(spark, source_dir) -> DataFrame:
    """Days between a customer's consecutive order days, per first-order month."""
    return ops.repeat_purchase_interval(_wh(spark, source_dir).clean("orders"))


# -- tables at one time against another ---------------------------------------------

def revenue_restatement(spark, source_dir) -> DataFrame:
    """Each month's order rows and revenue at its close and now, with the change."""
    w = _wh(spark, source_dir)
    return over_time.revenue_restatement(w.raw("orders"), w.raw("payments"), w.raw("products"))


def warehouse_fill_rate(spark, source_dir) -> DataFrame:
    """Share of ordered units whose product was in stock in some warehouse."""
    w = _wh(spark, source_dir)
    return over_time.warehouse_fill_rate(w.clean("orders"), w.raw("inventory"))


def stock_reconciliation(spark, source_dir) -> DataFrame:
    """Stock change per product between stock files, against the units sold."""
    w = _wh(spark, source_dir)
    return over_time.stock_reconciliation(w.clean("orders"), w.raw("inventory"))


def price_volume_effect(spark, source_dir) -> DataFrame:
    """Each category's monthly revenue change, split into price and volume effects."""
    w = _wh(spark, source_dir)
    return over_time.price_volume_effect(w.clean("orders"), w.raw("products"), w.clean("products"))


def stock_transfer_plan(spark, source_dir) -> DataFrame:
    """Transfers between warehouses that cover shortages from surpluses elsewhere."""
    return ops.stock_transfer_plan(_wh(spark, source_dir).clean("inventory"))


def customer_erasure(spark, source_dir, ids: list[str] | None = None, curated_root=None) -> DataFrame:
    """Load the customer dimension, the order fact and the customer rejects, erase
    the personal data of ``ids`` from them, and count the rows that held it.

    Without ``ids``, the customers that the newest customer file no longer names
    are taken to have asked for it.
    """
    root = curated_root or scratch_path(spark, "curated")
    customer_dimension_load(spark, source_dir, root)
    fact_orders_build(spark, source_dir, curated_root=root)
    reject_customers(spark, source_dir, curated_root=root)
    raw = _wh(spark, source_dir).raw("customers")
    if ids is None:
        newest = raw.where(F.col("file_time") == raw.agg(F.max("file_time")).scalar())
        asked = raw.select("customer_id").join(newest, "customer_id", "left_anti")
    else:
        asked = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    return erasure.erase_customers(spark, asked, raw, root)
