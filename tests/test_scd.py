"""The Type 2 customer dimension against a run-by-run replay in plain Python."""

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq

from martforge.operators import scd
from martforge.plans.warehouse import Warehouse

TRACKED = ("customer_name", "email", "city", "state")
BUSINESS = ("customer_id", "customer_name", "email", "city", "state", "gender")


def _key(v):
    return (v is None, v or "")


def _clean(rows):
    """Newest row per key: latest time, greatest file, smallest others."""
    best = {}
    for r in rows:
        k = r["customer_id"]
        order = (-r["file_time"].timestamp(), [-ord(c) for c in r["source_file"]] + [1],
                 [_key(r[c]) for c in BUSINESS[1:]])
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    return {k: r for k, (_, r) in best.items()
            if k is not None and r["customer_name"] is not None and r["email"] is not None}


def _hash(r):
    text = "||".join(r[c] for c in TRACKED if r[c] is not None)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def replay(rows):
    """Apply every customer file in order to a dimension held in a dict."""
    files = sorted({(r["file_time"], r["source_file"]) for r in rows})
    versions, current, classes = [], {}, []
    for t, f in files:
        snap = _clean([r for r in rows if (r["file_time"], r["source_file"]) <= (t, f)])
        run_date = t.astimezone(dt.timezone.utc).date()
        for k in sorted(set(snap) | set(current)):
            if k in snap:
                h = _hash(snap[k])
                if k not in current:
                    cls = "NEW"
                elif versions[current[k]]["record_hash"] != h:
                    cls = "CHANGED"
                    versions[current[k]].update(effective_end_date=run_date, current_flag="N")
                else:
                    cls = "UNCHANGED"
                if cls != "UNCHANGED":
                    v = {c: snap[k][c] for c in BUSINESS}
                    v.update(record_hash=h, effective_start_date=run_date,
                             effective_end_date=None, current_flag="Y")
                    versions.append(v)
                    current[k] = len(versions) - 1
            else:
                cls = "ABSENT"
            classes.append((f, run_date, k, cls))
    return versions, classes


def _raw_rows(odd_dir):
    t = pq.read_table(os.path.join(odd_dir, "raw_customers.parquet")).to_pylist()
    return t


def test_dimension_equals_replay(spark, odd_dir):
    rows = _raw_rows(odd_dir)
    expected, classes = replay(rows)
    w = Warehouse(spark, odd_dir)
    cols = list(BUSINESS) + ["record_hash", "effective_start_date", "effective_end_date",
                             "current_flag"]
    got = sorted((tuple(r) for r in w.customer_dimension().select(*cols).collect()), key=repr)
    want = sorted((tuple(v[c] for c in cols) for v in expected), key=repr)
    assert got == want
    got_cls = sorted((tuple(r) for r in scd.change_classes(w.raw("customers")).collect()),
                     key=repr)
    assert got_cls == sorted(classes, key=repr)


def test_one_current_version_per_key(spark, odd_dir):
    dim = Warehouse(spark, odd_dir).customer_dimension()
    assert dim.where("current_flag = 'Y'").groupBy("customer_id").count() \
        .where("count > 1").count() == 0


def test_remerging_changes_nothing(spark, odd_dir):
    w = Warehouse(spark, odd_dir)
    raw = w.raw("customers")
    dim = w.customer_dimension().cache()
    hw = scd.high_water_mark(dim)
    again = scd.merge_runs(dim, scd.run_events(raw, after=hw))
    assert again.exceptAll(dim).count() == 0 and dim.exceptAll(again).count() == 0
    dim.unpersist()


def test_incremental_merge_equals_full_replay(spark, odd_dir):
    w = Warehouse(spark, odd_dir)
    raw = w.raw("customers")
    files = sorted(r[0] for r in raw.select("file_time").distinct().collect())
    cut = files[2]
    first = scd.build_dimension(raw.where(raw.file_time <= cut)).cache()
    merged = scd.merge_runs(first, scd.run_events(raw, after=scd.high_water_mark(first)))
    full = scd.build_dimension(raw)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    first.unpersist()


def test_snapshot_merge_equals_its_parts(spark, odd_dir):
    from martforge.operators import quality
    w = Warehouse(spark, odd_dir)
    raw = w.raw("customers")
    files = sorted(r[0] for r in raw.select("file_time").distinct().collect())
    dim = scd.build_dimension(raw.where(raw.file_time <= files[2])).cache()
    snap = quality.clean_customers(raw).drop("source_file", "file_time").cache()
    run_date, run_ts = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 3, 0)
    merged = scd.merge_snapshot(dim, snap, run_date, run_ts)
    keys = scd.changed_keys(dim, snap)
    parts = (scd.carry_forward(dim, keys)
             .unionByName(scd.expire(dim, keys, run_date))
             .unionByName(scd.new_versions(snap, keys, run_date, run_ts))
             .unionByName(scd.new_keys(dim, snap, run_date, run_ts)))
    assert merged.exceptAll(parts).count() == 0 and parts.exceptAll(merged).count() == 0
    again = scd.merge_snapshot(merged.cache(), snap, run_date, run_ts)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    classes = {r.change_class for r in scd.classify_snapshot(dim, snap).collect()}
    assert classes <= {"NEW", "CHANGED", "UNCHANGED", "ABSENT"}
    dim.unpersist()
    snap.unpersist()
