"""Stops, late files and odd values that must not lose stored rows."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.money import rev
from martforge.operators import scd
from martforge.operators.components import connected_components
from martforge.plans import analytics, pipeline, reports
from martforge.plans import queries as q
from martforge.sources import sinks

SCHEMA = ("customer_id string, customer_name string, email string, city string, state string, "
          "gender string, source_file string, file_time timestamp")


def snapshot(spark, day, city, name=None):
    return spark.createDataFrame(
        [(f"C{i}", f"n{i}", f"e{i}", city, "s", None, name or f"customers/{day}.csv",
          dt.datetime(2026, 1, day)) for i in range(3)], SCHEMA)


def load(spark, raw, path):
    dim = sinks.write_staged(pipeline.merged_customer_dimension(spark, raw, path), path)
    pipeline.record_merged_files(spark, raw, path)
    return sorted(tuple(r) for r in dim.drop("processed_timestamp").collect())


def full(raw):
    return sorted(tuple(r) for r in scd.build_dimension(raw).drop("processed_timestamp").collect())


def test_a_file_is_not_gathered_in_one_task(spark, tmp_root, monkeypatch):
    path, seen = f"{tmp_root}/dim", []
    write = sinks.write_partitioned
    monkeypatch.setattr(sinks, "write_partitioned", lambda df, *a, **b: (seen.append(df), write(df, *a, **b)))
    load(spark, snapshot(spark, 1, "X"), path)
    dealt = [line for line in seen[0]._jdf.queryExecution().executedPlan().toString().splitlines()
             if "hashpartitioning(" in line]
    assert dealt and all("hashpartitioning(customer_id" in line for line in dealt)


def test_interrupted_publish_is_finished_or_raises(spark, tmp_root):
    path = f"{tmp_root}/dim"
    first = snapshot(spark, 1, "X")
    load(spark, first, path)
    os.remove(f"{path}/_SUCCESS")  # as a stop halfway leaves it
    raw = first.union(snapshot(spark, 5, "Y"))
    assert load(spark, raw, path) == full(raw)
    for folder in (path, sinks.staged_path(path)):
        os.remove(f"{folder}/_SUCCESS")
    with pytest.raises(sinks.IncompleteTableError):
        load(spark, raw, path)


def test_table_without_a_declared_column_raises(spark, tmp_root):
    path = f"{tmp_root}/dim"
    scd.build_dimension(snapshot(spark, 1, "X")).drop("current_flag").write.parquet(path)
    with pytest.raises(sinks.IncompleteTableError):
        load(spark, snapshot(spark, 1, "X"), path)


def test_late_files_and_files_of_one_time(spark, tmp_root):
    path = f"{tmp_root}/dim"
    raw = snapshot(spark, 10, "X")
    load(spark, raw, path)
    for new in (snapshot(spark, 20, "Y"), snapshot(spark, 15, "Z"), snapshot(spark, 20, "X", "customers/z.csv")):
        raw = raw.union(new)
        assert load(spark, raw, path) == full(raw)
        assert load(spark, raw, path) == full(raw)  # a rerun changes nothing


def test_any_late_file_gives_the_full_history_from_stored_tables_alone(spark, tmp_root):
    days = {1: "X", 5: "Y", 9: "Y", 12: "X"}
    files = {d: snapshot(spark, d, city) for d, city in days.items()}
    files[9] = files[9].where("customer_id != 'C1'")
    everything = full(reduce(DataFrame.union, files.values()))
    for late in days:
        path = f"{tmp_root}/dim-{late}"
        load(spark, reduce(DataFrame.union, [f for d, f in files.items() if d != late]), path)
        for _ in range(2):  # merging it again changes nothing
            assert load(spark, files[late], path) == everything


def test_late_file_raises_where_earlier_files_left_no_events(spark, tmp_root):
    path = f"{tmp_root}/dim"
    stored = scd.build_dimension(snapshot(spark, 10, "X"))
    sinks.write_snapshot(stored, path)
    with pytest.raises(pipeline.MissingHistoryError):
        load(spark, snapshot(spark, 5, "Y"), path)
    assert spark.read.parquet(path).exceptAll(stored).isEmpty()


@pytest.mark.parametrize("late", ["customers/customers_2026-01-01.csv", None])
def test_late_customer_file_equals_a_load_in_order(spark, odd_dir, late):
    got, want = q.late_customer_file(spark, odd_dir, late), q.customer_dimension_load(spark, odd_dir)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links, "a", "b")
    assert got.count() == 301 and got.where("component = 0").count() == 301


def test_large_amounts_count_in_every_figure(spark):
    amounts = [1e27, 5.0, 5.25, None, float("nan"), float("inf")]
    for order in (amounts, amounts[::-1]):
        f = spark.createDataFrame([(x, f"c{i}", 2026, 1 + i) for i, x in enumerate(order)],
                                  "total_amount double, city string, year int, month int")
        assert f.agg(rev("total_amount")).first()[0] == 1e27
        assert reports.average_order_value(f).first()[0] == pytest.approx(1e27 / 3)
        shares = {order[int(r[0][1:])]: r[1] for r in reports.city_revenue_share(f).collect()}
        assert (shares[1e27], shares[5.0], shares[None]) == (100.0, 0.0, None)
        running = analytics.running_monthly_revenue(f).collect()
        assert running[-1].cumulative_revenue == 1e27
        growth = {r.month: r.growth_pct for r in analytics.month_over_month_growth(f).collect()}
        at = 1 + order.index(5.25)
        assert growth[at] == (5.0 if order is amounts else None)
    f = spark.createDataFrame([(1e18,), (0.01,), (-1e18,), (1e17,), (1e29,), (-1e29,)], "x double")
    assert f.agg(rev("x")).first()[0] == 1e17 + 0.01
    assert f.where("x < 10 AND x > 0").agg(rev("x")).first()[0] == 0.01


def test_reports_join_only_what_they_read(spark, sf001):
    def joins(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins(q.total_orders(spark, sf001)) == 1
    assert joins(q.total_revenue(spark, sf001)) == 2
    assert joins(q.revenue_by_state(spark, sf001)) == 3
