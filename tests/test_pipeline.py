"""The batch load: publishing, reruns and failure paths."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martforge.plans import pipeline, reports
from martforge.plans import queries as q
from martforge.plans.warehouse import Warehouse
from martforge.sources.feeds import MissingColumnError, conform, FEEDS

from fixture_feeds import raw_feeds

RUN_TS = dt.datetime(2026, 6, 1, 7, 0)


def test_load_twice_keeps_tables_and_grows_logs(spark, tmp_root):
    w = Warehouse(spark, raw=raw_feeds(spark), run_ts=RUN_TS)
    first = {tuple(r) for r in pipeline.run_warehouse(spark, w, tmp_root).collect()}
    dim1 = spark.read.parquet(f"{tmp_root}/dim_customer_scd2").collect()
    fact1 = spark.read.parquet(f"{tmp_root}/fact_orders").count()
    w2 = Warehouse(spark, raw=raw_feeds(spark), run_ts=RUN_TS)
    second = {tuple(r) for r in pipeline.run_warehouse(spark, w2, tmp_root).collect()}
    assert first == second
    assert sorted(map(tuple, dim1), key=repr) == sorted(
        map(tuple, spark.read.parquet(f"{tmp_root}/dim_customer_scd2").collect()), key=repr)
    assert spark.read.parquet(f"{tmp_root}/fact_orders").count() == fact1
    assert spark.read.json(f"{tmp_root}/reconciliation").count() == 10
    assert spark.read.json(f"{tmp_root}/audit").count() == 8
    status = {r[0]: r[5] for r in first}
    assert status == {"customers": "PASS", "products": "PASS", "orders": "FAIL",
                      "payments": "REFERENCE_ONLY", "inventory": "PASS"}
    # Orders without a date land in the null partition.
    assert os.path.isdir(f"{tmp_root}/fact_orders/year=__HIVE_DEFAULT_PARTITION__")


def test_unreadable_dimension_raises(spark, tmp_root):
    os.makedirs(f"{tmp_root}/dim_customer_scd2")
    with open(f"{tmp_root}/dim_customer_scd2/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # deliberately corrupted file, made up for the test
    w = Warehouse(spark, raw=raw_feeds(spark), run_ts=RUN_TS)
    with pytest.raises(Exception):
        pipeline.run_warehouse(spark, w, tmp_root)
    assert os.path.exists(f"{tmp_root}/dim_customer_scd2/part-0.parquet")


def test_missing_column_raises(spark):
    raw = raw_feeds(spark)["orders"].drop("quantity")
    with pytest.raises(MissingColumnError):
        conform(raw, FEEDS["orders"])


def test_reconciliation_counts_the_rows_of_each_table(spark, tmp_root, sf001):
    rows = {r.entity_name: r for r in
            q.reconcile_counts(spark, sf001, curated_root=tmp_root).collect()}
    w = Warehouse(spark, sf001)
    orders = w.fact_orders().count()
    targets = {"customers": w.customer_dimension().count(), "orders": orders, "payments": orders,
               "products": w.product_dimension().count(), "inventory": w.fact_inventory().count()}
    for feed, target in targets.items():
        assert tuple(rows[feed])[1:5] == (w.raw(feed).count(), w.clean(feed).count(),
                                          w.rejects(feed).count(), target)
    assert spark.read.json(f"{tmp_root}/reconciliation").count() == 5


def test_audit_reports_only_what_was_written(spark, tmp_root, sf001):
    audit = q.audit_log(spark, sf001, curated_root=tmp_root, job_name="nightly").collect()
    assert {r.entity_name for r in audit} == {"dim_customer_scd2", "dim_product_scd1",
                                              "fact_orders", "fact_inventory"}
    for r in audit:
        assert (r.job_name, r.job_status) == ("nightly", "SUCCESS")
        assert spark.read.parquet(r.target_path).count() == r.record_count
    assert spark.read.json(f"{tmp_root}/audit").count() == 4


def test_failed_load_leaves_no_audit_row(spark, tmp_root):
    os.makedirs(f"{tmp_root}/dim_customer_scd2")
    with open(f"{tmp_root}/dim_customer_scd2/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # deliberately corrupted file, made up for the test
    w = Warehouse(spark, raw=raw_feeds(spark), run_ts=RUN_TS)
    with pytest.raises(Exception):
        pipeline.load_tables(spark, w, tmp_root)
    assert not os.path.exists(f"{tmp_root}/audit")


@pytest.mark.parametrize("feed", ["customers", "products", "orders", "payments", "inventory"])
def test_reject_queries_append_to_their_folder(spark, tmp_root, odd_dir, feed):
    for runs in (1, 2):
        rows = getattr(q, f"reject_{feed}")(spark, odd_dir, curated_root=tmp_root).count()
        assert rows and spark.read.json(f"{tmp_root}/rejects/{feed}").count() == runs * rows


def test_table_queries_replace_their_table(spark, tmp_root, sf001):
    tables = {"customer_dimension_load": "dim_customer_scd2", "fact_orders_build": "fact_orders",
              "product_dimension_load": "dim_product_scd1", "fact_inventory_build": "fact_inventory"}
    for query, table in tables.items():
        for _ in range(2):
            rows = getattr(q, query)(spark, sf001, curated_root=tmp_root).count()
            assert rows and spark.read.parquet(f"{tmp_root}/{table}").count() == rows


def test_incremental_fact_rerun_writes_nothing(spark, tmp_root, sf001):
    def stored():
        return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
                for folder, _, files in os.walk(tmp_root) for f in files}

    first = q.incremental_fact_orders(spark, sf001, fact_path=f"{tmp_root}/fact").count()
    before = stored()
    assert q.incremental_fact_orders(spark, sf001, fact_path=f"{tmp_root}/fact").count() == first
    assert stored() == before


@pytest.mark.parametrize("query", ["revenue_by_category", "revenue_by_brand", "top_products",
                                   "top_products_per_category"])
def test_product_reports_join_the_products_once(spark, sf001, query):
    plan = getattr(q, query)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # payments and products


@pytest.mark.parametrize("cut", [dt.datetime(2025, 1, 1), dt.datetime(2026, 3, 15),
                                 dt.datetime(2027, 1, 1)])
def test_incremental_fact_equals_rebuild(spark, tmp_root, sf001, cut):
    inc = q.incremental_fact_orders(spark, sf001, cut=cut, fact_path=f"{tmp_root}/fact")
    full = q.fact_orders_build(spark, sf001)
    inc = inc.select(*full.columns)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_partition_filter_reaches_scan(spark, tmp_root):
    w = Warehouse(spark, raw=raw_feeds(spark), run_ts=RUN_TS)
    pipeline.run_warehouse(spark, w, tmp_root)
    df = spark.read.parquet(f"{tmp_root}/fact_orders").where(F.col("month") == 6)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_report_plans_stay_in_the_jvm(spark, sf001):
    frames = [getattr(q, name)(spark, sf001) for name in (
        "monthly_revenue", "revenue_by_state", "co_purchased_products", "order_value_percentiles")]
    for frame in [*frames, Warehouse(spark, sf001).customer_dimension()]:
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_registered_tables_answer_sql(spark, tmp_root):
    from martforge.sources import sinks
    w = Warehouse(spark, raw=raw_feeds(spark), run_ts=RUN_TS)
    pipeline.run_warehouse(spark, w, tmp_root)
    names = sinks.register_tables(spark, tmp_root)
    assert names == ["dim_customer_scd2", "dim_product_scd1", "fact_orders", "fact_inventory"]
    total = spark.sql("SELECT ROUND(SUM(total_amount), 2) FROM fact_orders").first()[0]
    assert total == 187.5


def test_dimension_merge_plans_no_join(spark, sf001):
    plan = Warehouse(spark, sf001).customer_dimension()._jdf.queryExecution().executedPlan() \
        .toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2


def test_load_writes_exactly_the_query_rows(spark, tmp_root, sf001):
    stamp = dt.datetime(2026, 10, 1, 0, 0)
    q.warehouse_load(spark, sf001, tmp_root, run_ts=stamp).collect()

    def same(a, b):
        b = b.select(*a.columns)
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    assert same(spark.read.parquet(f"{tmp_root}/dim_customer_scd2"),
                q.customer_dimension_load(spark, sf001))
    assert same(spark.read.parquet(f"{tmp_root}/dim_product_scd1"),
                q.product_dimension_load(spark, sf001, run_ts=stamp))
    assert same(pipeline.read_fact_orders(spark, f"{tmp_root}/fact_orders"),
                q.fact_orders_build(spark, sf001, run_ts=stamp))
    assert same(spark.read.parquet(f"{tmp_root}/fact_inventory"),
                q.fact_inventory_build(spark, sf001, run_ts=stamp))
    for feed in ("customers", "products", "orders", "payments", "inventory"):
        written = spark.read.json(f"{tmp_root}/rejects/{feed}")
        assert written.count() == getattr(q, f"reject_{feed}")(spark, sf001).count()


def test_report_run_has_every_row_of_every_report(spark, odd_dir):
    rows = q.business_report_run(spark, odd_dir).collect()
    got = {}
    for r in rows:
        assert (r.label, r.measure) not in got.setdefault(r.report, {})
        got[r.report][r.label, r.measure] = r.value
    assert set(got) == set(reports.BUSINESS_REPORTS) and len(got) == 15
    for name, found in got.items():
        want = {}
        for r in getattr(q, name)(spark, odd_dir).collect():
            row = r.asDict()
            year, month = row.pop("year", None), row.pop("month", None)
            label = f"{year:04d}-{month:02d}" if month else f"{year:04d}" if year else None
            text = [c for c, v in row.items() if isinstance(v, str)]
            label = row[text[0]] if text else label
            want |= {(label, c): v for c, v in row.items() if not isinstance(v, str) and c not in (
                "customer_id", "city", "payment_method", "category", "brand", "gender", "product_name", "state")}
        assert found == want, name


def test_reports_in_sql_use_current_customers(spark, sf001):
    q.business_report_run(spark, sf001)
    states = spark.sql("SELECT c.state, COUNT(*) AS n, ROUND(SUM(f.total_amount), 2) AS revenue FROM fact_orders f "
                       "JOIN customers c ON f.customer_id = c.customer_id GROUP BY c.state").collect()
    want = {r.state: r.revenue for r in q.revenue_by_state(spark, sf001).collect()}
    assert {r.state: r.revenue for r in states} == pytest.approx(want)
    methods = spark.sql("SELECT payment_method, COUNT(*) FROM fact_orders JOIN products USING (product_id) "
                        "GROUP BY payment_method")
    assert methods.count() > 1


@pytest.mark.parametrize("cut", [dt.datetime(2025, 1, 1), dt.datetime(2026, 5, 1), dt.datetime(2027, 1, 1)])
def test_refreshed_fact_equals_a_rebuild_and_marks_what_changed(spark, tmp_root, odd_dir, cut):
    stamp = dt.datetime(2026, 7, 1)
    w = Warehouse(spark, odd_dir, run_ts=stamp)
    early = {f: w.raw(f).where(F.col("file_time") < F.lit(cut)) if f in ("customers", "products") else w.raw(f)
             for f in ("customers", "products", "orders", "payments")}
    before = Warehouse(spark, raw=early, run_ts=cut).fact_orders().drop("processed_timestamp")
    got = q.fact_dimension_refresh(spark, odd_dir, cut, stamp, tmp_root).cache()
    rows = got.drop("processed_timestamp")
    want = w.fact_orders().drop("processed_timestamp")
    assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()
    old = got.where(F.col("processed_timestamp") == F.lit(cut)).drop("processed_timestamp")
    new = got.where(F.col("processed_timestamp") == F.lit(stamp)).drop("processed_timestamp")
    assert old.exceptAll(before).isEmpty() and new.join(before, new.columns, "left_semi").isEmpty()
    assert old.count() + new.count() == got.count() and new.isEmpty() == (cut.year == 2027)
    assert pipeline.refresh_fact_dimensions(w, tmp_root, dt.datetime(2026, 8, 1)) == 0


def test_only_months_with_changed_rows_are_written(spark, tmp_root):
    raw = raw_feeds(spark)
    first = {**raw, "products": raw["products"].where("product_id != 'P2'")}
    pipeline.run_warehouse(spark, Warehouse(spark, raw=first, run_ts=RUN_TS), tmp_root)
    later = dt.datetime(2026, 7, 1)
    # P2 was ordered in June only; May and the orders without a date stay
    assert pipeline.refresh_fact_dimensions(Warehouse(spark, raw=raw, run_ts=later), tmp_root, later) == 1
    months = pipeline.read_fact_orders(spark, f"{tmp_root}/fact_orders").where(
        F.col("processed_timestamp") == F.lit(later)).select("month", "product_id").distinct().collect()
    assert [tuple(r) for r in months] == [(6, "P2")]
