"""Properties: the newest-row rule against plain Python on generated rows,
and results that do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martforge.operators.quality import dedupe_newest
from martforge.plans import reports
from martforge.plans.warehouse import Warehouse

# Made-up values: few keys and files so that ties and repeats are common.
KEYS = st.sampled_from(["K1", "K2", "k1", " K1", None])
TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b", "ab", "B", "é", "zz", "NULL"]))
FILES = st.sampled_from([("f/a.csv", 1), ("f/b.csv", 1), ("f/c.csv", 2), ("f/ab.csv", 2)])
ROWS = st.lists(st.tuples(KEYS, TEXT, TEXT, FILES), min_size=1, max_size=25)


def _expected(rows):
    best = {}
    for k, x, y, (f, t) in rows:
        order = (-t, [-ord(c) for c in f] + [1], (x is None, x or ""), (y is None, y or ""))
        if k not in best or order < best[k][0]:
            best[k] = (order, (k, x, y, f))
    return sorted((v for _, v in best.values()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(ROWS)
def test_newest_row_rule(spark, rows):
    base = dt.datetime(2026, 1, 1)
    data = [(k, x, y, f, base + dt.timedelta(hours=t)) for k, x, y, (f, t) in rows]
    df = spark.createDataFrame(data, "k string, x string, y string, source_file string, "
                                     "file_time timestamp")
    got = sorted((tuple(r) for r in dedupe_newest(df, "k", ["x", "y"])
                  .select("k", "x", "y", "source_file").collect()), key=repr)
    assert got == _expected(rows)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    plain = Warehouse(spark, odd_dir)
    shuffled = Warehouse(spark, raw={f: plain.raw(f).repartition(7)
                                     for f in ("customers", "products", "orders", "payments",
                                               "inventory")})
    for report in (reports.monthly_revenue, reports.revenue_by_city, reports.top_customers):
        a = [tuple(r) for r in report(plain.fact_orders()).collect()]
        b = [tuple(r) for r in report(shuffled.fact_orders()).collect()]
        assert a == b
    dim_a, dim_b = plain.customer_dimension(), shuffled.customer_dimension()
    assert dim_a.exceptAll(dim_b).count() == 0 and dim_b.exceptAll(dim_a).count() == 0
