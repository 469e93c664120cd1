"""Analytics queries against brute-force versions computed in plain Python."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martforge.plans import analytics, operations
from martforge.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, odd_dir):
    return Warehouse(spark, odd_dir)


@pytest.fixture(scope="module")
def orders(wh):
    return [r.asDict() for r in wh.clean("orders").collect()]


def test_co_purchased_pairs_brute_force(wh, orders):
    baskets = defaultdict(set)
    for o in orders:
        if o["order_date"] is not None:
            baskets[(o["customer_id"], o["order_date"])].add(o["product_id"])
    pairs = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] += 1
    want = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [((r.product_a, r.product_b), r.baskets)
           for r in analytics.co_purchased_products(wh.clean("orders")).collect()]
    assert got == want


def test_pair_chunks_cover_large_baskets(spark):
    # Made-up basket of 40 products for one customer-day, split in chunks of 7.
    rows = [("C1", dt.date(2026, 1, 1), f"P{i:02d}") for i in range(40)]
    items = spark.createDataFrame(rows, "customer_id string, order_date date, product_id string")
    counts = analytics._pair_counts(items, chunk=7)
    assert counts.count() == 40 * 39 // 2
    assert counts.agg(F.max("baskets")).first()[0] == 1


def test_identity_clusters_union_find(wh):
    raw = [r.asDict() for r in wh.raw("customers").collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for r in raw:
        if r["customer_id"] is None or r["email"] is None:
            continue
        parent.setdefault(r["customer_id"], r["customer_id"])
        by_email[r["email"].strip(" \t\n\r\f\v").lower()].append(r["customer_id"])
    for ids in by_email.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    want = sorted((x, min(g), len(g)) for g in groups.values() for x in g)
    got = sorted(tuple(r) for r in operations.identity_clusters(wh.raw("customers")).collect())
    assert got == want


def test_percentiles_nearest_rank(wh):
    f = [r.asDict() for r in wh.fact_orders().select("category", "total_amount").collect()]
    groups = defaultdict(list)
    for r in f:
        v = r["total_amount"]
        if v is not None and math.isfinite(v):
            groups[r["category"]].append(v)
    want = {}
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        want[k] = (n,) + tuple(vals[math.ceil(q * n / 100) - 1] for q in (50, 90, 99))
    got = {r.category: (r.orders, r.p50, r.p90, r.p99)
           for r in analytics.order_value_percentiles(wh.fact_orders()).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(wh):
    exact = {(r.year, r.month): r.n for r in wh.clean("orders")
             .where(F.col("order_date").isNotNull())
             .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {(r.year, r.month): r.distinct_customers
           for r in analytics.approx_distinct_customers_by_month(wh.clean("orders")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sample_is_reproducible_and_proportional(wh):
    o = wh.clean("orders")
    a = analytics.stratified_sample(o, 0.1, seed=3)
    b = analytics.stratified_sample(o.repartition(7), 0.1, seed=3)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    strata = o.groupBy(F.trunc("order_date", "month").alias("m")).count().collect()
    got = {r.m: r["count"] for r in a.groupBy(F.trunc("order_date", "month").alias("m"))
           .count().collect()}
    for r in strata:
        n, k = r["count"], got.get(r.m, 0)
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_cohorts_and_new_customers(wh, orders):
    months = defaultdict(set)
    for o in orders:
        if o["order_date"] is not None:
            months[o["customer_id"]].add(o["order_date"].replace(day=1))
    first = {c: min(ms) for c, ms in months.items()}
    want = Counter()
    for c, ms in months.items():
        for m in ms:
            k = (m.year - first[c].year) * 12 + m.month - first[c].month
            want[(first[c], k)] += 1
    got = {(r.cohort_month, r.month_offset): r.active_customers
           for r in analytics.cohort_retention(wh.clean("orders")).collect()}
    assert got == dict(want)
    new = Counter((first[c].year, first[c].month) for c in first)
    got_new = {(r.year, r.month): r.new_customers
               for r in analytics.new_vs_returning_by_month(wh.clean("orders")).collect()}
    assert got_new == dict(new)


def test_rollup_levels(wh):
    out = analytics.revenue_rollup_state_city(wh.fact_orders()).collect()
    levels = Counter(r.level for r in out)
    assert levels["total"] == 1
    states = {r.state for r in out if r.level == "state"}
    assert states == {r.state for r in out if r.level == "city"}


def test_approx_quantiles_are_amounts_within_one_percent_rank(wh):
    rows = wh.fact_orders().select("year", "month", "total_amount").collect()
    by_month = defaultdict(list)
    for r in rows:
        v = r.total_amount
        if r.year is not None and r.month is not None and v is not None and math.isfinite(v):
            by_month[(r.year, r.month)].append(v)
    got = {(r.year, r.month): r for r in
           analytics.approx_order_value_quantiles(wh.fact_orders()).collect()}
    assert got.keys() == by_month.keys()
    for k, vals in by_month.items():
        vals.sort()
        n = len(vals)

        def nearest(q):
            return vals[max(0, math.ceil(q * n) - 1)]

        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[k][col]
            assert v in vals
            assert nearest(max(q - 0.01, 0.0)) <= v <= nearest(min(q + 0.01, 1.0))


def test_percentiles_across_many_range_partitions(spark):
    import random
    rng = random.Random(5)
    # Made-up amounts: one category holds most rows, with ties and a null category.
    rows = [("big", float(rng.randint(1, 400))) for _ in range(3000)]
    rows += [("small", float(rng.randint(1, 50))) for _ in range(200)]
    rows += [(None, float(rng.randint(1, 9))) for _ in range(30)]
    f = spark.createDataFrame(rows, "category string, total_amount double")
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",
                                          "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        got = {r.category: (r.orders, r.p50, r.p90, r.p99)
               for r in analytics.order_value_percentiles(f).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    groups = defaultdict(list)
    for c, v in rows:
        groups[c].append(v)
    want = {}
    for c, vals in groups.items():
        vals.sort()
        n = len(vals)
        want[c] = (n,) + tuple(vals[math.ceil(q * n / 100) - 1] for q in (50, 90, 99))
    assert got == want


def test_products_bought_alone_are_not_paired(spark, monkeypatch):
    # Made-up baskets: S is bought most often, but only once together with another product.
    rows = ([("C1", dt.date(2026, 1, d), p) for d in (1, 2, 3) for p in "AB"]
            + [("C2", dt.date(2026, 1, d), "S") for d in range(1, 11)]
            + [("C3", dt.date(2026, 1, 1), p) for p in "AS"])
    orders = spark.createDataFrame(rows, "customer_id string, order_date date, product_id string")
    paired, count = [], analytics._pair_counts
    monkeypatch.setattr(analytics, "_pair_counts",
                        lambda items, chunk: paired.append(items) or count(items, chunk))
    assert list(map(tuple, analytics.co_purchased_products(orders, n=1).collect())) == [("A", "B", 3)]
    assert {r.product_id for r in paired[-1].collect()} == {"A", "B"}
