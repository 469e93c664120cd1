"""The business KPI reports over the order and inventory facts.

``f`` is the order fact and ``c`` the current customers.  Revenue figures
(``REV``) add each amount as an exact decimal and round half away from zero to
cents.  Orders of unknown products or customers drop out of the reports by
category, brand, product, gender and state; the others keep a null group.  Ties are broken by the group key
and nulls sort last, so every result has one defined order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.money import money_mean, money_sum, money_total, rev, share_pct


def total_revenue(f: DataFrame) -> DataFrame:
    """Exact revenue over the order fact, rounded to cents."""
    return f.agg(rev("total_amount").alias("total_revenue"))


def total_orders(f: DataFrame) -> DataFrame:
    """Number of order rows in the order fact (an order with two payments counts twice)."""
    return f.agg(F.count("order_id").alias("total_orders"))


def top_customers(f: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue."""
    return (f.groupBy("customer_id").agg(rev("total_amount").alias("customer_spend"))
            .orderBy(F.desc_nulls_last("customer_spend"), F.asc_nulls_last("customer_id"))
            .limit(n))


def revenue_by_city(f: DataFrame) -> DataFrame:
    """Revenue per customer city, highest first."""
    return (f.groupBy("city").agg(rev("total_amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("city")))


def monthly_revenue(f: DataFrame) -> DataFrame:
    """Revenue per calendar month of the order date, in calendar order."""
    return (f.groupBy("year", "month").agg(rev("total_amount").alias("revenue"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def revenue_by_payment_method(f: DataFrame) -> DataFrame:
    """Order rows and revenue per payment mode, highest revenue first."""
    return (f.groupBy(F.col("payment_mode").alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("total_orders"), rev("total_amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("payment_method")))


def of_known_products(f: DataFrame) -> DataFrame:
    """Fact rows whose product has a clean row; those, and only those, have a price."""
    return f.where(F.col("price").isNotNull())


def _by_product_attribute(f: DataFrame, attr: str) -> DataFrame:
    return (of_known_products(f).groupBy(attr)
            .agg(rev("total_amount").alias("revenue"), F.count("order_id").alias("total_orders"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(attr)))


def revenue_by_category(f: DataFrame) -> DataFrame:
    """Revenue and order rows per product category, for orders of known products."""
    return _by_product_attribute(f, "category")


def revenue_by_brand(f: DataFrame) -> DataFrame:
    """Revenue and order rows per product brand, for orders of known products.
    ``f`` carries the column ``brand``."""
    return _by_product_attribute(f, "brand")


def revenue_by_gender(f: DataFrame, c: DataFrame) -> DataFrame:
    """Distinct customers and revenue per customer gender, for known customers."""
    matched = f.select("customer_id", "total_amount").join(
        c.select("customer_id", "gender"), "customer_id")
    return (matched.groupBy("gender")
            .agg(F.count_distinct("customer_id").alias("total_customers"),
                 rev("total_amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("gender")))


def average_order_value(f: DataFrame) -> DataFrame:
    """Mean amount per order row over finite amounts, rounded to cents."""
    return f.agg(money_mean("total_amount").alias("average_order_value"))


def best_month(f: DataFrame) -> DataFrame:
    """The calendar month with the highest revenue."""
    return (monthly_revenue(f)
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("year"),
                     F.asc_nulls_last("month"))
            .limit(1))


def orders_by_year(f: DataFrame) -> DataFrame:
    """Order rows per order year, in year order."""
    return (f.groupBy("year").agg(F.count("order_id").alias("total_orders"))
            .orderBy(F.asc_nulls_last("year")))


def top_products(f: DataFrame, n: int = 10) -> DataFrame:
    """The n product names with the highest revenue (products sharing a name merge)."""
    return (of_known_products(f).groupBy("product_name")
            .agg(F.count("order_id").alias("total_orders"), rev("total_amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product_name"))
            .limit(n))


def revenue_by_state(f: DataFrame, c: DataFrame) -> DataFrame:
    """Revenue per current customer state, for known customers."""
    matched = f.select("customer_id", "total_amount").join(
        c.select("customer_id", "state"), "customer_id")
    return (matched.groupBy("state").agg(rev("total_amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("state")))


def city_revenue_share(f: DataFrame) -> DataFrame:
    """Each city's exact sum over the grand total.  The total is summed from
    the per-city sums (one row per city after the aggregate), so the fact is
    scanned once."""
    by_city = f.groupBy("city").agg(money_sum("total_amount").alias("_s"))
    with_total = by_city.withColumn("_t", money_total("_s", Window.partitionBy()))
    return (with_total
            .select("city", share_pct(F.col("_s"), F.col("_t")).alias("revenue_percentage"))
            .orderBy(F.desc_nulls_last("revenue_percentage"), F.asc_nulls_last("city")))


def revenue_by_product(f: DataFrame) -> DataFrame:
    """Plain double sum by the fact's own product name, unrounded."""
    return (f.groupBy("product_name").agg(F.sum("total_amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product_name")))


def low_stock(fi: DataFrame) -> DataFrame:
    """Inventory rows strictly below their reorder level."""
    return (fi.where(F.col("stock_quantity") < F.col("reorder_level"))
            .select("product_name", "warehouse_id", "stock_quantity"))


def orders_by_payment_status(f: DataFrame) -> DataFrame:
    """Order rows per payment status text; unpaid orders form the null group."""
    return (f.groupBy("payment_status").agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.asc_nulls_last("payment_status")))


#: Each business report with the columns of its group, over the tables that
#: users query by name: the order fact, current customers and products.
BUSINESS_REPORTS = {
    "total_revenue": ((), lambda f, c, p: total_revenue(f)),
    "total_orders": ((), lambda f, c, p: total_orders(f)),
    "top_customers": (("customer_id",), lambda f, c, p: top_customers(f)),
    "revenue_by_city": (("city",), lambda f, c, p: revenue_by_city(f)),
    "monthly_revenue": (("year", "month"), lambda f, c, p: monthly_revenue(f)),
    "revenue_by_payment_method": (("payment_method",), lambda f, c, p: revenue_by_payment_method(f)),
    "revenue_by_category": (("category",), lambda f, c, p: revenue_by_category(f)),
    "revenue_by_brand": (("brand",), lambda f, c, p: revenue_by_brand(
        f.join(p.select("product_id", "brand"), "product_id"))),
    "revenue_by_gender": (("gender",), lambda f, c, p: revenue_by_gender(f, c)),
    "average_order_value": ((), lambda f, c, p: average_order_value(f)),
    "best_month": (("year", "month"), lambda f, c, p: best_month(f)),
    "orders_by_year": (("year",), lambda f, c, p: orders_by_year(f)),
    "top_products": (("product_name",), lambda f, c, p: top_products(f)),
    "revenue_by_state": (("state",), lambda f, c, p: revenue_by_state(f, c)),
    "city_revenue_share": (("city",), lambda f, c, p: city_revenue_share(f)),
}


def _long(name: str, group: tuple[str, ...], report: DataFrame) -> DataFrame:
    """One row per report row and measure: report, label, measure, value."""
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                for c in report.columns if c not in group]
    forms = {(): F.lit(None).cast("string"), ("year",): F.format_string("%04d", "year"),
             ("year", "month"): F.format_string("%04d-%02d", "year", "month")}
    label = forms[group] if group in forms else F.col(group[0])
    label = F.when(F.col(group[0]).isNotNull(), label) if group else label
    return (report.select(label.alias("label"), F.explode(F.array(*measures)).alias("m"))
            .select(F.lit(name).alias("report"), "label", "m.measure", "m.value"))


def run_business_reports(spark: SparkSession) -> DataFrame:
    """All business reports in one long table, over the registered tables
    ``fact_orders``, ``customers`` and ``products``.

    ``label`` is the group as text: months as yyyy-mm, years as yyyy, null for
    the null group and for reports without one.
    """
    tables = [spark.table(t) for t in ("fact_orders", "customers", "products")]
    return reduce(DataFrame.unionByName, [
        _long(name, group, report(*tables)) for name, (group, report) in BUSINESS_REPORTS.items()])
