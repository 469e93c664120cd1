"""Type 2 customer dimension.

Each customer file is one run, taken in (file_time, source_file) order; the
run date is the UTC date of its file_time and the run stamp its file_time.
A run's snapshot is the clean customer table over all files up to that run.

A key's snapshot row can only change at runs whose file carries that key,
so the whole merge history follows from the per-file winning row of each
key ("events"): a complete event whose hash differs from the key's previous
complete event opens a version, and the next opened version closes it.
Incomplete events (the newest row misses a required field) leave the key
out of that snapshot, which never changes the dimension.

:func:`merge_runs` applies this to a stored dimension and the events of the
runs after it, with one shuffle by customer_id: no self-joins, and a first
load is the same code with an empty dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.hashing import record_hash
from martforge.functions.ordering import first_rows
from martforge.functions.parsing import utc_date
from martforge.sources.feeds import CUSTOMERS

CUSTOMER_COLUMNS = list(CUSTOMERS.columns)
REQUIRED = ("customer_id", "customer_name", "email")


def event_schema() -> str:
    """DDL schema of the run events, for reading them back."""
    return ("customer_id string, customer_name string, email string, city string, state string, "
            "gender string, source_file string, file_time timestamp, complete boolean, "
            "record_hash string, run_date date")


def dimension_schema() -> str:
    """DDL schema of the Type 2 customer dimension, for reading it back."""
    return ("customer_id string, customer_name string, email string, city string, "
            "state string, gender string, record_hash string, effective_start_date date, "
            "effective_end_date date, current_flag string, processed_timestamp timestamp")


def run_events(raw_customers: DataFrame, after: dt.datetime | None = None,
               null_safe: bool = False) -> DataFrame:
    """Per (customer_id, file) winning row, with its run date, stamp and hash.

    ``after``: only files landed at or after this stamp (an incremental merge).
    ``null_safe``: hash tracked columns position by position (see
    :func:`record_hash`).  Rows with a null customer_id can never be loaded
    and are skipped early.

    Finding the winners sorts all rows of a task, so the rows are first dealt out
    in parts of Spark's advisory size, however large the files are.
    """
    raw = raw_customers.where(F.col("customer_id").isNotNull())
    if after is not None:
        raw = raw.where(F.col("file_time") >= F.lit(after).cast("timestamp"))
    winners = first_rows(raw.hint("rebalance", "customer_id"), ["customer_id", "file_time", "source_file"],
                         [F.asc_nulls_last(c) for c in CUSTOMERS.tiebreak])
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return winners.select(*CUSTOMER_COLUMNS, "source_file", "file_time",
                          complete.alias("complete"),
                          record_hash(null_safe=null_safe).alias("record_hash"),
                          utc_date("file_time").alias("run_date"))


VERSION_COLUMNS = ["record_hash", "effective_start_date", "effective_end_date", "current_flag",
                   "processed_timestamp"]


def merge_runs(dim: DataFrame | None, events: DataFrame, key: str = "customer_id",
               columns: Sequence[str] = tuple(CUSTOMER_COLUMNS)) -> DataFrame:
    """The dimension after applying the runs whose events are given.

    Closed history passes through untouched.  Current versions are the seed
    state per key; the complete events follow in file order.  Returns all
    versions: ``columns``, the key among them, then the version's own columns.
    """
    ev = (events.where(F.col("complete"))
          .select(*columns, "record_hash",
                  F.col("run_date").alias("effective_start_date"),
                  F.col("file_time").alias("processed_timestamp"),
                  F.col("file_time").alias("_t"), F.col("source_file").alias("_f"),
                  F.lit(1).alias("_new")))
    if dim is not None:
        closed = dim.where(F.col("current_flag") != "Y").select(*columns, *VERSION_COLUMNS)
        seeds = (dim.where(F.col("current_flag") == "Y")
                 .select(*columns, "record_hash", "effective_start_date",
                         "processed_timestamp",
                         F.lit(None).cast("timestamp").alias("_t"),
                         F.lit(None).cast("string").alias("_f"),
                         F.lit(0).alias("_new")))
        ev = seeds.unionByName(ev)
    order = Window.partitionBy(key).orderBy(
        F.col("_t").asc_nulls_first(), F.col("_f").asc_nulls_first())
    opened = (ev.withColumn("_prev", F.lag("record_hash").over(order))
              .where((F.col("_new") == 0) | F.col("_prev").isNull()
                     | (F.col("_prev") != F.col("record_hash"))))
    versions = (opened
                .withColumn("effective_end_date", F.lead("effective_start_date").over(order))
                .withColumn("current_flag",
                            F.when(F.col("effective_end_date").isNull(), F.lit("Y"))
                            .otherwise(F.lit("N")))
                .select(*columns, *VERSION_COLUMNS))
    if dim is not None:
        versions = closed.unionByName(versions)
    return versions


def high_water_mark(dim: DataFrame) -> dt.datetime | None:
    """Stamp of the newest run that opened a version in a stored dimension.

    Runs landed later changed nothing, so replaying from this stamp on is
    safe: re-applying an already merged snapshot changes nothing.
    """
    return dim.agg(F.max("processed_timestamp")).first()[0]


def build_dimension(raw_customers: DataFrame, null_safe: bool = False) -> DataFrame:
    """Full history from all customer files (a first load replays every run)."""
    return merge_runs(None, run_events(raw_customers, null_safe=null_safe))


def current_versions(dim: DataFrame) -> DataFrame:
    """Versions flagged current: one per customer ever loaded."""
    return dim.where(F.col("current_flag") == "Y")


def versions_as_of(dim: DataFrame, as_of: dt.date) -> DataFrame:
    """The version of each customer valid on ``as_of``.

    Validity is the half-open range [start, end); a version closed on
    ``as_of`` is no longer valid that day.
    """
    d = F.lit(as_of).cast("date")
    valid = (F.col("effective_start_date") <= d) & (
        F.col("effective_end_date").isNull() | (d < F.col("effective_end_date")))
    return dim.where(valid).select(*CUSTOMER_COLUMNS, "effective_start_date")


def city_moves(dim: DataFrame) -> DataFrame:
    """Every change of city or state between consecutive versions of a key."""
    order = Window.partitionBy("customer_id").orderBy("effective_start_date",
                                                      "processed_timestamp")
    prev = dim.select("customer_id", "city", "state", "effective_start_date",
                      F.lag("city").over(order).alias("from_city"),
                      F.lag("state").over(order).alias("from_state"),
                      F.lag("effective_start_date").over(order).alias("_prev_start"))
    moved = ~F.col("from_city").eqNullSafe(F.col("city")) | \
        ~F.col("from_state").eqNullSafe(F.col("state"))
    return (prev.where(F.col("_prev_start").isNotNull() & moved)
            .select("customer_id", "from_city", "from_state",
                    F.col("city").alias("to_city"), F.col("state").alias("to_state"),
                    F.col("effective_start_date").alias("move_date")))


def customer_runs(raw_customers: DataFrame) -> DataFrame:
    """One row per customer file in run order: run_idx (1-based), file, date.

    This is file metadata (one row per delivered file), so a single ordered
    window over it is cheap.
    """
    files = raw_customers.select("source_file", "file_time").distinct()
    order = Window.orderBy("file_time", "source_file")
    return files.select(F.row_number().over(order).alias("run_idx"), "source_file",
                        "file_time", utc_date("file_time").alias("run_date"))


def insert_runs(dim: DataFrame, events: DataFrame, new: DataFrame) -> DataFrame:
    """The dimension after runs that belong anywhere in its history.

    ``events`` holds the events of every run, those of ``new`` included.  The
    history of each customer that a new run names is told again from all of
    its events; the others keep their versions.

    The named ids are few and narrow beside the rows they are looked up for, so
    they are hashed: versions and events are not sorted for the lookup.
    """
    named = new.where(F.col("complete")).select("customer_id").distinct().hint("shuffle_hash")
    return (dim.join(named, "customer_id", "left_anti")
            .unionByName(merge_runs(None, events.join(named, "customer_id", "left_semi"))))


def latest_complete(events: DataFrame) -> DataFrame:
    """Ids of the customers whose newest row has all required fields."""
    newest = F.max_by("complete", F.struct("file_time", "source_file"))
    return events.groupBy("customer_id").agg(newest.alias("complete")).where("complete").select("customer_id")


def change_classes(raw_customers: DataFrame) -> DataFrame:
    """For each run, classify every key in its snapshot or with a current
    version before it as NEW, CHANGED, UNCHANGED or ABSENT.

    A key gets a row at each run from its first complete event on.  At run r
    the key is in the snapshot when its latest event up to r is complete;
    its current hash before r is the hash of its latest complete event
    before r.  Both come from one ordered window per key.
    """
    runs = customer_runs(raw_customers)
    n_runs = runs.agg(F.max("run_idx")).first()[0] or 0
    ev = (run_events(raw_customers)
          .join(runs.select("source_file", "file_time", "run_idx"),
                ["source_file", "file_time"])
          .select("customer_id", "run_idx", "complete", "record_hash"))
    first = (ev.where("complete").groupBy("customer_id")
             .agg(F.min("run_idx").alias("first_idx")))
    grid = first.select(
        "customer_id",
        F.explode(F.sequence(F.col("first_idx"), F.lit(n_runs))).alias("run_idx"))
    rows = (grid.join(ev, ["customer_id", "run_idx"], "left")
            .withColumn("_h", F.when(F.col("complete"), F.col("record_hash"))))
    upto = Window.partitionBy("customer_id").orderBy("run_idx").rowsBetween(
        Window.unboundedPreceding, 0)
    before = Window.partitionBy("customer_id").orderBy("run_idx").rowsBetween(
        Window.unboundedPreceding, -1)
    state = rows.select(
        "customer_id", "run_idx",
        F.last("complete", ignorenulls=True).over(upto).alias("present"),
        F.last("_h", ignorenulls=True).over(upto).alias("latest_hash"),
        F.last("_h", ignorenulls=True).over(before).alias("current_hash"))
    cls = (F.when(F.col("current_hash").isNull(), F.lit("NEW"))
           .when(~F.col("present"), F.lit("ABSENT"))
           .when(F.col("latest_hash") != F.col("current_hash"), F.lit("CHANGED"))
           .otherwise(F.lit("UNCHANGED")))
    return (state.join(runs, "run_idx")
            .select(F.col("source_file").alias("snapshot_file"), "run_date",
                    "customer_id", cls.alias("change_class")))


# -- one snapshot at a time ---------------------------------------------------------------
#
# The functions below merge a single clean snapshot into a stored dimension,
# generic over the key and the tracked columns.  ``classify_snapshot`` is
# the one join; the observable parts of a merge are filters over it.

def snapshot_events(snapshot: DataFrame, run_date: dt.date, run_ts: dt.datetime,
                    tracked=("customer_name", "email", "city", "state"),
                    source: str = "snapshot") -> DataFrame:
    """A clean snapshot as the events of one run dated ``run_date``."""
    return snapshot.select(
        "*", F.lit(True).alias("complete"), record_hash(tracked).alias("record_hash"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(run_ts).cast("timestamp").alias("file_time"),
        F.lit(source).alias("source_file"))


def classify_snapshot(dim: DataFrame, snapshot: DataFrame, key: str = "customer_id",
                      tracked=("customer_name", "email", "city", "state")) -> DataFrame:
    """Every key of the snapshot or the current versions with its class:
    NEW, CHANGED, UNCHANGED or ABSENT (one full outer join)."""
    cur = current_versions(dim).select(key, F.col("record_hash").alias("_old"))
    new = snapshot.select(key, record_hash(tracked).alias("_new"))
    j = cur.join(new, key, "full_outer")
    cls = (F.when(F.col("_old").isNull(), F.lit("NEW"))
           .when(F.col("_new").isNull(), F.lit("ABSENT"))
           .when(F.col("_old") != F.col("_new"), F.lit("CHANGED"))
           .otherwise(F.lit("UNCHANGED")))
    return j.select(key, cls.alias("change_class"))


def changed_keys(dim: DataFrame, snapshot: DataFrame, key: str = "customer_id",
                 tracked=("customer_name", "email", "city", "state")) -> DataFrame:
    """Keys whose snapshot hash differs from the current version's."""
    return classify_snapshot(dim, snapshot, key, tracked).where(
        F.col("change_class") == "CHANGED").select(key)


def carry_forward(dim: DataFrame, keys: DataFrame, key: str = "customer_id") -> DataFrame:
    """Every version of every key that is not changing, missing keys included."""
    return dim.join(keys, key, "left_anti")


def expire(dim: DataFrame, keys: DataFrame, run_date: dt.date,
           key: str = "customer_id") -> DataFrame:
    """All versions of the changing keys, their current one closed on the run date."""
    d = F.lit(run_date).cast("date")
    rows = dim.join(keys, key, "left_semi")
    is_cur = F.col("current_flag") == "Y"
    return rows.withColumns({
        "effective_end_date": F.when(is_cur, d).otherwise(F.col("effective_end_date")),
        "current_flag": F.when(is_cur, F.lit("N")).otherwise(F.col("current_flag"))})


def _opened(rows: DataFrame, run_date: dt.date, run_ts: dt.datetime,
            tracked, columns) -> DataFrame:
    return rows.select(*columns, record_hash(tracked).alias("record_hash"),
                       F.lit(run_date).cast("date").alias("effective_start_date"),
                       F.lit(None).cast("date").alias("effective_end_date"),
                       F.lit("Y").alias("current_flag"),
                       F.lit(run_ts).cast("timestamp").alias("processed_timestamp"))


def new_versions(snapshot: DataFrame, keys: DataFrame, run_date: dt.date,
                 run_ts: dt.datetime, key: str = "customer_id",
                 tracked=("customer_name", "email", "city", "state"),
                 columns=tuple(CUSTOMER_COLUMNS)) -> DataFrame:
    """The incoming row of each changing key, opened as a version."""
    return _opened(snapshot.join(keys, key, "left_semi"), run_date, run_ts, tracked, columns)


def new_keys(dim: DataFrame, snapshot: DataFrame, run_date: dt.date, run_ts: dt.datetime,
             key: str = "customer_id", tracked=("customer_name", "email", "city", "state"),
             columns=tuple(CUSTOMER_COLUMNS)) -> DataFrame:
    """Incoming rows with no current version, opened as versions."""
    rows = snapshot.join(current_versions(dim).select(key), key, "left_anti")
    return _opened(rows, run_date, run_ts, tracked, columns)


def merge_snapshot(dim: DataFrame | None, snapshot: DataFrame, run_date: dt.date,
                   run_ts: dt.datetime, key: str = "customer_id",
                   tracked=("customer_name", "email", "city", "state"),
                   columns=tuple(CUSTOMER_COLUMNS)) -> DataFrame:
    """The next dimension after one clean snapshot (no joins: one shuffle by
    key and ordered windows).  Equals carry_forward + expire + new_versions
    + new_keys, and merging the same snapshot again changes nothing."""
    return merge_runs(dim, snapshot_events(snapshot, run_date, run_ts, tracked), key, columns)
