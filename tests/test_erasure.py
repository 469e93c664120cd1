"""Erased customers leave every stored table and do not come back."""
from martforge.sources import sinks

from fixture_feeds import RUN1, raw_feeds

# made-up quarantined rows: one with an erased customer's address and no id,
# one with the same address under another customer's id
EXTRA = [(None, "Ann", "ann@example.com", "Austin", "TX", None, "customers/c1.csv", RUN1),
         ("C8", None, "ann@example.com", "Austin", "TX", None, "customers/c1.csv", RUN1)]


def _feeds(spark):
    raw = raw_feeds(spark)
    raw["customers"] = raw["customers"].unionByName(spark.createDataFrame(EXTRA, raw["customers"].schema))
    return raw


def test_a_stopped_rewrite_of_the_rejects_is_finished(spark, tmp_root):
    log, row = f"{tmp_root}/log", [("a", None)]
    sinks.append_log(spark.createDataFrame(row, "x string, y string"), sinks.staged_path(log))
    sinks.recover_log(spark, log)
    assert [tuple(r) for r in sinks.read_log(spark, log, "x string, y string").collect()] == row
