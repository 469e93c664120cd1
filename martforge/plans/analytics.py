"""Analytical reports beyond the KPI set: time series, rollups, customer
behaviour, ranked lists, percentiles, sketches, sampling and basket pairs.

All are aggregations planned as partial + final aggregates; windows run only
over already aggregated rows (months, products per category, customer
months), never over raw order rows, so a hot customer or product never
gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.money import cents, money_less, money_sum, money_total, rev, share_pct
from martforge.plans.reports import of_known_products


def daily_revenue(f: DataFrame) -> DataFrame:
    """Order rows, units and revenue per order date (null date is a group)."""
    return (f.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 rev("total_amount").alias("revenue"))
            .orderBy(F.asc_nulls_last("order_date")))


def category_month_revenue(f: DataFrame) -> DataFrame:
    """Order rows and revenue per month and product category."""
    return (f.groupBy("year", "month", "category")
            .agg(F.count(F.lit(1)).alias("total_orders"), rev("total_amount").alias("revenue"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"),
                     F.asc_nulls_last("category")))


def revenue_rollup_state_city(f: DataFrame) -> DataFrame:
    """City rows, state subtotals and a grand total in one rollup; subtotals
    come from exact sums, not from rounded children."""
    g = (f.rollup("state", "city")
         .agg(money_sum("total_amount").alias("_s"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("city"))
             .when(F.col("_g") == 1, F.lit("state")).otherwise(F.lit("total")))
    return (g.select(level.alias("level"), "state", "city", cents(F.col("_s")).alias("revenue"))
            .orderBy(F.col("_g"), F.asc_nulls_last("state"), F.asc_nulls_last("city")))


def customer_rfm(orders: DataFrame, products: DataFrame,
                 as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Recency (days since the last order), frequency (orders) and monetary
    value (exact sum of quantity x current price) per ordering customer."""
    d = F.lit(as_of).cast("date")
    o = (orders.where(F.col("order_date").isNotNull() & (F.col("order_date") <= d))
         .select("order_id", "customer_id", "product_id", "quantity", "order_date")
         .join(products.select("product_id", "price"), "product_id", "left"))
    return (o.groupBy("customer_id")
            .agg(F.datediff(d, F.max("order_date")).cast("int").alias("recency_days"),
                 F.count("order_id").alias("frequency"),
                 rev(F.col("quantity").cast("double") * F.col("price")).alias("monetary")))


def _customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, order month) with the customer's first month."""
    cm = (orders.where(F.col("order_date").isNotNull())
          .select("customer_id", F.trunc("order_date", "month").alias("month"))
          .distinct())
    return cm.withColumn("first_month",
                         F.min("month").over(Window.partitionBy("customer_id")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order cohort and months since it."""
    cm = _customer_months(orders).withColumn(
        "month_offset", F.months_between("month", "first_month").cast("int"))
    g = (cm.groupBy(F.col("first_month").alias("cohort_month"), "month_offset")
         .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (g.select("cohort_month", "month_offset", size.cast("bigint").alias("cohort_size"),
                     "active_customers")
            .orderBy("cohort_month", "month_offset"))


def new_vs_returning_by_month(orders: DataFrame) -> DataFrame:
    """First-time and returning ordering customers per month."""
    cm = _customer_months(orders)
    is_new = F.col("month") == F.col("first_month")
    return (cm.groupBy(F.year("month").alias("year"), F.month("month").alias("month"))
            .agg(F.count(F.when(is_new, 1)).alias("new_customers"),
                 F.count(F.when(~is_new, 1)).alias("returning_customers"))
            .orderBy("year", "month"))


def _top_per_group(g: DataFrame, group: str, item: str, n: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(item))
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_products_per_category(f: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-revenue products of each category."""
    g = (of_known_products(f).groupBy("category", "product_id", "product_name")
         .agg(rev("total_amount").alias("revenue")))
    return (_top_per_group(g, "category", "product_id", n)
            .select("category", "rank", "product_id", "product_name", "revenue")
            .orderBy(F.asc_nulls_last("category"), "rank"))


def top_customers_per_state(f: DataFrame, c: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-revenue customers of each current state."""
    matched = f.select("customer_id", "total_amount").join(
        c.select("customer_id", "state"), "customer_id")
    g = matched.groupBy("state", "customer_id").agg(rev("total_amount").alias("revenue"))
    return (_top_per_group(g, "state", "customer_id", n)
            .select("state", "rank", "customer_id", "revenue")
            .orderBy(F.asc_nulls_last("state"), "rank"))


def _month_sums(f: DataFrame) -> DataFrame:
    return (f.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month").agg(money_sum("total_amount").alias("_s")))


def running_monthly_revenue(f: DataFrame) -> DataFrame:
    """Monthly revenue and the running total (a window over the few month rows)."""
    m = _month_sums(f)
    run = money_total("_s", Window.orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, 0))
    return (m.select("year", "month", cents(F.col("_s")).alias("revenue"),
                     cents(run).alias("cumulative_revenue"))
            .orderBy("year", "month"))


def month_over_month_growth(f: DataFrame) -> DataFrame:
    """Revenue against the calendar month just before, from exact sums."""
    m = _month_sums(f).withColumn("_k", F.col("year") * 12 + F.col("month") - 1)
    prev = m.select((F.col("_k") + 1).alias("_k"), F.col("_s").alias("_p"))
    j = m.join(prev, "_k", "left")
    return (j.select("year", "month", cents(F.col("_s")).alias("revenue"),
                     cents(F.col("_p")).alias("previous_revenue"),
                     share_pct(money_less("_s", "_p"), "_p").alias("growth_pct"))
            .orderBy("year", "month"))


def order_value_percentiles(f: DataFrame, quantiles=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles per category.

    Amounts are first counted per (category, amount).  Cumulative counts
    are then a distributed prefix sum: the counts are range-partitioned by
    (category, amount), each partition cumulates its own rows, and a small
    table with one row per (category, partition) supplies the offset of
offset of everything before it.  A large category is spread over many tasks.
    The p-th percentile is the smallest amount whose cumulative count
    reaches p% of the group (compared in integers: 100 * cum >= p * n).
    """
    fin = f.where(~F.isnan("total_amount") & (F.abs("total_amount") != float("inf")))
    counts = fin.groupBy("category", "total_amount").agg(F.count(F.lit(1)).alias("_c"))
    ranged = (counts.repartitionByRange("category", "total_amount")
              .withColumn("_p", F.spark_partition_id()).checkpoint())
    parts = ranged.groupBy("category", "_p").agg(F.sum("_c").alias("_s"))
    offsets = parts.select(
        F.col("category").alias("_oc"), F.col("_p").alias("_op"),
        (F.sum("_s").over(Window.partitionBy("category").orderBy("_p")) - F.col("_s"))
        .alias("_off"),
        F.sum("_s").over(Window.partitionBy("category")).alias("_n"))
    local = Window.partitionBy("category", "_p").orderBy("total_amount").rowsBetween(
        Window.unboundedPreceding, 0)
    cum = (ranged.withColumn("_loc", F.sum("_c").over(local))
           .join(offsets, F.col("category").eqNullSafe(F.col("_oc"))
                 & (F.col("_p") == F.col("_op")))
           .select("category", "total_amount", (F.col("_off") + F.col("_loc")).alias("_cum"),
                   "_n"))
    aggs = [F.max("_n").alias("orders")]
    for q in quantiles:
        reached = F.col("_cum") * 100 >= F.col("_n") * q
        aggs.append(F.min(F.when(reached, F.col("total_amount"))).alias(f"p{q}"))
    return cum.groupBy("category").agg(*aggs).orderBy(F.asc_nulls_last("category"))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per month (relative error ~rsd)."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("distinct_customers"))
            .orderBy("year", "month"))


def approx_order_value_quantiles(f: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style quantile sketches per month; each result is an
    observed amount with rank error at most 1/accuracy of the month's rows."""
    fin = f.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                  & ~F.isnan("total_amount") & (F.abs("total_amount") != float("inf")))
    pq = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (fin.groupBy("year", "month").agg(pq.alias("_q"))
            .select("year", "month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
            .orderBy("year", "month"))


def top_ordered_products(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k most ordered products with their order counts.

    Counting is one pass with map-side combining, so each task ships one
    partial count per product it saw; the counts are exact, which is within
    any error budget an approximate sketch would be given.
    """
    return (orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc_nulls_last("product_id"))
            .limit(k))


def stratified_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample per order from a seeded hash of its id.

    Every order is drawn independently with probability ``fraction`` in
    whatever month stratum it falls, and the draw depends only on the id and
    the seed, never on partitioning, so reruns give the same sample.
    """
    bits = F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits / F.lit(float(1 << 53))
    return orders.where(u < F.lit(fraction))


def revenue_by_state_at_order_time(f: DataFrame, dim: DataFrame) -> DataFrame:
    """Revenue by the customer's state in the version valid on the order date
    (an as-of range join on customer_id)."""
    fo = f.where(F.col("order_date").isNotNull()).select(
        F.col("customer_id").alias("_cid"), "order_date", "total_amount")
    d = dim.select("customer_id", "state", F.col("effective_start_date").alias("_s"),
                   F.col("effective_end_date").alias("_e"))
    cond = ((F.col("_cid") == F.col("customer_id")) & (F.col("_s") <= F.col("order_date"))
            & (F.col("_e").isNull() | (F.col("order_date") < F.col("_e"))))
    return (fo.join(d, cond).groupBy("state").agg(rev("total_amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("state")))


def _basket_items(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("order_date").isNotNull())
            .select("customer_id", "order_date", "product_id").distinct())


def _in_company(items: DataFrame) -> DataFrame:
    """The items of baskets with two products or more; the others form no pair."""
    basket = ["customer_id", "order_date"]
    several = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return items.join(several.select(*basket), basket, "left_semi")


def _pair_counts(items: DataFrame, chunk: int) -> DataFrame:
    """Baskets per product pair, with every basket split into chunks of at
    most ``chunk`` items.  Pairs are produced per chunk pair (i <= j) keyed by
    (basket, i, j), so no task ever handles more than chunk x chunk pairs of
    one basket, however large the basket."""
    basket = ["customer_id", "order_date"]
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("_n"))
    it = (items.join(sizes, basket)
          .withColumn("_k", F.ceil(F.col("_n") / F.lit(chunk)).cast("int"))
          .withColumn("_c", F.pmod(F.xxhash64("product_id"), F.col("_k")).cast("int")))
    left = it.select(*basket, F.col("_c").alias("_i"),
                     F.explode(F.sequence(F.col("_c"), F.col("_k") - 1)).alias("_j"),
                     F.col("product_id").alias("a"))
    right = it.select(*basket, F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_i"),
                      F.col("_c").alias("_j"), F.col("product_id").alias("b"))
    pairs = (left.join(right, basket + ["_i", "_j"])
             .where((F.col("_i") < F.col("_j")) | (F.col("a") < F.col("b"))))
    return (pairs.groupBy(F.least("a", "b").alias("product_a"),
                          F.greatest("a", "b").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("baskets")))


def co_purchased_products(orders: DataFrame, n: int = 100, probe: int = 64,
                          chunk: int = 256) -> DataFrame:
    """The n product pairs found together in the most baskets (one customer,
    one day), exactly.

    A pair can only reach the n-th best count if both products are in at
    least that many baskets together with another product.  The pairs among the
    ``probe`` most common products give a lower bound for that count, so products
    below it are pruned before the full pair count, which keeps the exact answer.
    """
    # The bound and the final count are two jobs over the same basket items:
    # write them once to the checkpoint folder instead of deduplicating the
    # orders twice.
    items = _in_company(_basket_items(orders).checkpoint()).checkpoint()
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_s"))
    common = support.orderBy(F.desc("_s"), F.asc("product_id")).limit(probe)
    probe_pairs = _pair_counts(items.join(F.broadcast(common.select("product_id")),
                                          "product_id", "left_semi"), chunk)
    best = probe_pairs.orderBy(F.desc("baskets")).limit(n).agg(
        F.count(F.lit(1)).alias("k"), F.min("baskets").alias("m")).first()
    bound = best["m"] if best["k"] >= n else 1
    # Without the rarer products, others may be left alone in their baskets.
    items = _in_company(items.join(support.where(F.col("_s") >= bound), "product_id", "left_semi"))
    keep = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_s")).where(F.col("_s") >= bound)
    counts = _pair_counts(items.join(keep, "product_id", "left_semi"), chunk)
    return (counts.orderBy(F.desc("baskets"), F.asc("product_a"), F.asc("product_b"))
            .limit(n))
