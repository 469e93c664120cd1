"""Loads move and hold no more than they need: what is shuffled, written and
kept in memory as tables grow."""

import glob

import pyarrow.parquet as pq
from fixture_feeds import raw_feeds

from martforge.operators import scd
from martforge.plans import operations, pipeline, queries
from martforge.plans.warehouse import Warehouse
from martforge.sources import sinks


def _plan(df, which="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), which)().toString()


def test_every_task_writes_the_fact_without_another_shuffle(spark, tmp_root):
    rows = spark.range(0, 300, 1, 3).selectExpr("id", "2026 AS year", "5 AS month")
    pipeline.write_fact_orders(rows, f"{tmp_root}/fact")
    assert len(glob.glob(f"{tmp_root}/fact/year=2026/month=5/*.parquet")) == 3
    assert spark.read.parquet(f"{tmp_root}/fact").count() == 300


def test_products_join_the_fact_last(spark):
    plan = _plan(Warehouse(spark, raw=raw_feeds(spark)).fact_orders())
    assert "product_id" in next(line for line in plan.splitlines() if "Join" in line)


def _codecs(path):
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression
            for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_stored_tables_are_compressed_with_zstandard(spark, tmp_root):
    rows = spark.range(10).selectExpr("id", "id % 2 AS part")
    sinks.write_staged(rows, f"{tmp_root}/a")
    sinks.write_partitioned(rows, f"{tmp_root}/b", ["part"])
    assert _codecs(tmp_root) == {"ZSTD"}


def _writes(monkeypatch):
    seen, write = [], sinks.write_partitioned
    monkeypatch.setattr(sinks, "write_partitioned", lambda df, path, cols, **how: (
        seen.append((df, list(cols), how)), write(df, path, cols, **how)))
    return seen


def test_fact_orders_build_does_not_shuffle_the_fact_to_write_it(spark, sf001, tmp_root, monkeypatch):
    seen = _writes(monkeypatch)
    queries.fact_orders_build(spark, sf001, curated_root=tmp_root)
    assert [how["rebalance"] for _, cols, how in seen if "month" in cols] == [False]


def test_refreshed_fact_comes_from_a_compressed_copy(spark, sf001, tmp_root, monkeypatch):
    seen = _writes(monkeypatch)
    queries.fact_dimension_refresh(spark, sf001, curated_root=tmp_root)
    last = [df for df, cols, how in seen if "month" in cols and how["dynamic"]]
    assert last and all(df.inputFiles() for df in last)


def test_upserted_fact_comes_from_a_compressed_copy(spark, sf001, tmp_root, monkeypatch):
    seen = _writes(monkeypatch)
    queries.incremental_fact_orders(spark, sf001, fact_path=f"{tmp_root}/fact_orders")
    last = [df for df, cols, how in seen if "month" in cols and how["dynamic"]]
    assert last and all(df.inputFiles() for df in last)


def test_customer_rows_are_dealt_out_before_they_are_sorted(spark):
    assert "RebalancePartitions" in _plan(scd.run_events(raw_feeds(spark)["customers"]))


def test_versions_are_not_sorted_to_look_up_named_customers(spark):
    events = scd.run_events(raw_feeds(spark)["customers"])
    plan = _plan(scd.insert_runs(scd.merge_runs(None, events), events, events), "sparkPlan")
    assert plan.count("ShuffledHashJoin") == 2


def test_profiled_rows_are_dealt_out_before_values_are_counted(spark):
    assert "RebalancePartitions" in _plan(operations.feed_profile(raw_feeds(spark)["orders"], "orders"))
