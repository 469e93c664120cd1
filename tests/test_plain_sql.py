"""Spark queries against their plain-SQL statements run in DuckDB."""

import math
import os

import duckdb
import pytest

from martforge.plans import queries as q
from martforge.plans import plain_sql as sql

RAW = ["raw_customers", "raw_products", "raw_orders", "raw_payments", "raw_inventory"]

CHECKED = [
    "reject_customers", "reject_products", "reject_orders", "reject_payments",
    "reject_inventory", "clean_customers", "clean_products", "clean_orders", "clean_payments",
    "clean_inventory", "customer_dimension_load", "current_customers", "product_dimension_load",
    "fact_orders_build", "fact_inventory_build", "total_revenue", "total_orders",
    "top_customers", "revenue_by_city", "monthly_revenue", "revenue_by_payment_method",
    "revenue_by_category", "revenue_by_brand", "revenue_by_gender", "average_order_value",
    "best_month", "orders_by_year", "top_products", "revenue_by_state", "city_revenue_share",
    "revenue_by_product", "low_stock", "orders_by_payment_status",
    "daily_revenue",
    "category_month_revenue",
    "revenue_rollup_state_city",
    "customer_rfm",
    "cohort_retention",
    "new_vs_returning_by_month",
    "top_products_per_category",
    "top_customers_per_state",
    "running_monthly_revenue",
    "month_over_month_growth",
    "order_value_percentiles",
    "approx_top_products",
    "payment_success_rate_by_mode",
    "unpaid_orders",
    "orphan_payments",
    "multi_payment_orders",
    "referential_integrity_report",
    "stock_by_warehouse",
    "stock_value_by_category",
    "days_of_cover",
    "low_stock_by_product",
    "stock_movements",
    "product_price_history",
    "reject_counts_by_file",
    "feed_freshness",
    "late_arriving_orders",
    "customers_as_of",
    "customer_city_moves",
    "revenue_by_state_at_order_time",
    "duplicate_customer_emails",
    "reconcile_counts",
    "feed_quality_profile",
    "co_purchased_products",
    "payment_recovery_rate",
    "repeat_purchase_interval",
    "inventory_turnover",
    "warehouse_fill_rate",
    "stock_reconciliation",
    "price_volume_effect",
    "customer_erasure",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, folder, name):
    con = _duck(folder)
    want = con.execute(getattr(sql, name.upper() + "_SQL")).fetchall()
    df = getattr(q, name)(spark, folder)
    got = df.collect()
    assert len(df.columns) == len(con.execute(
        getattr(sql, name.upper() + "_SQL")).description)
    a = sorted((tuple(_norm(list(x)) if isinstance(x, list) else _norm(x) for x in r)
                for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    assert a == b


def test_restated_months_equal_the_fact_of_each_close(spark, folder):
    con = _duck(folder)

    def fact(moment):
        rows = con.execute(sql.monthly_fact_at(f"TIMESTAMPTZ '{moment} 00:00:00+00'")).fetchall()
        return {(y, m): (n, revenue) for y, m, n, revenue in rows}

    now, none = fact("2999-01-01"), (0, None)
    closes = {(2026, m): fact(f"2026-{m + 1:02d}-01").get((2026, m), none) for m in range(1, 8)}
    got = {(r.year, r.month): r for r in q.revenue_restatement(spark, folder).collect()}
    assert got.keys() == now.keys() | {k for k, v in closes.items() if v != none}
    for key, r in got.items():
        assert ((r.closing_orders, r.closing_revenue), (r.current_orders, r.current_revenue)) == (
            closes[key], now.get(key, none)), key
        known = None not in (r.current_revenue, r.closing_revenue)
        assert r.revenue_change == (
            pytest.approx(r.current_revenue - r.closing_revenue, abs=0.011) if known else None)
