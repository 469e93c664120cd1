"""Curated table writers and readers."""

import os

import pytest

from martforge.sources import sinks


def test_missing_table_reads_as_none(spark, tmp_root):
    assert sinks.read_table(spark, os.path.join(tmp_root, "absent")) is None


def test_unreadable_table_raises(spark, tmp_root):
    path = os.path.join(tmp_root, "broken")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as fh:
        fh.write("garbage")  # deliberately corrupted file, made up for the test
    with pytest.raises(Exception):
        sinks.read_table(spark, path).collect()


def test_staged_replace_of_a_table_read_by_its_own_plan(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    spark.range(5).write.parquet(path)
    grown = spark.read.parquet(path).selectExpr("id + 10 as id").union(spark.read.parquet(path))
    staged = sinks.write_staged(grown, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == \
        [0, 1, 2, 3, 4, 10, 11, 12, 13, 14]
    assert staged.count() == 10


def test_append_log_keeps_earlier_rows(spark, tmp_root):
    path = os.path.join(tmp_root, "log")
    sinks.append_log(spark.createDataFrame([("a", None)], "k string, v string"), path)
    sinks.append_log(spark.createDataFrame([("b", "x")], "k string, v string"), path)
    rows = sorted((r.k, r.v) for r in spark.read.schema("k string, v string").json(path).collect())
    assert rows == [("a", None), ("b", "x")]
    # Null fields are left out of the JSON lines.
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.endswith(".json"))
    assert '"v":null' not in text


def test_partitioned_write_lays_out_folders(spark, tmp_root):
    path = os.path.join(tmp_root, "p")
    df = spark.createDataFrame([(2026, 1, "a"), (2026, 2, "b"), (None, None, "c")],
                               "year int, month int, v string")
    sinks.write_partitioned(df, path, ["year", "month"])
    assert sorted(sinks.list_children(spark, path)) == [
        "_SUCCESS", "year=2026", "year=__HIVE_DEFAULT_PARTITION__"]
