"""The batch warehouse load and the incremental order-fact merge.

:func:`run_warehouse` quarantines incomplete rows, merges the customer
dimension (replaying only the customer files not merged yet),
replaces the product dimension and both facts, and appends reconciliation
and audit rows.  Row counts are observed during the writes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.operators import controls, erasure, facts, quality, scd
from martforge.plans.warehouse import Warehouse
from martforge.session import stage
from martforge.sources import sinks
from martforge.sources.feeds import FEEDS

DEFAULT_JOB_NAME = "retail-warehouse-load"


def curated_paths(curated_root: str) -> dict[str, str]:
    root = curated_root.rstrip("/")
    return {
        "dim_customer_scd2": f"{root}/dim_customer_scd2",
        "dim_product_scd1": f"{root}/dim_product_scd1",
        "fact_orders": f"{root}/fact_orders",
        "fact_inventory": f"{root}/fact_inventory",
        "rejects": f"{root}/rejects",
        "reconciliation": f"{root}/reconciliation",
        "audit": f"{root}/audit",
    }


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def _staged(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """A table written for the steps after it, and its rows as written: a task
    that runs again after a lost executor counts once, unlike before a shuffle."""
    df, obs = _observed(df, f"valid_{name}")
    return stage(df, f"clean-{name}"), obs.get["n"]


FILE = ["source_file", "file_time"]
#: ``events``: the file's run events are stored beside the table.
MERGED_FILES = "source_file string, file_time timestamp, events boolean"


class MissingHistoryError(RuntimeError):
    """Stored tables lack files that a late one would have to be merged with."""


def merged_files_path(path: str) -> str:
    return f"{path.rstrip('/')}_files"


def events_path(path: str) -> str:
    return f"{path.rstrip('/')}_events"


def erased_path(path: str) -> str:
    """The log of erased customers, in the folder that holds the table at ``path``."""
    return f"{path.rstrip('/').rpartition('/')[0]}/erased_customers"


def read_erased(spark: SparkSession, path: str) -> DataFrame | None:
    """The customers erased from the table at ``path``; None if there were none."""
    log = erased_path(path)
    return sinks.read_log(spark, log, erasure.ERASED) if sinks.table_exists(spark, log) else None


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's row of every file merged into the dimension at ``path``."""
    return spark.read.schema(f"{scd.event_schema()}, run string").parquet(events_path(path))


def _of_files(rows: DataFrame, files: DataFrame, by: str | list[str] = FILE) -> DataFrame:
    """The rows that came in the given files.  The list of files, one row for
    each, goes to all tasks: dealt out by file, a whole file's rows would meet in
    one task."""
    return rows.join(F.broadcast(files), by, "left_semi")


def _keep_events(spark: SparkSession, raw_customers: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Store the events of ``files``, one folder for each, and return them.
    Storing a file again replaces its own folder."""
    run = F.concat_ws("-", F.unix_micros("file_time"), F.sha2("source_file", 256))
    events = scd.run_events(_of_files(raw_customers, files)).withColumn("run", run)
    events = erasure.mask(events, read_erased(spark, path))
    sinks.write_partitioned(events, events_path(path), ["run"], dynamic=True, rebalance=False)
    return _of_files(read_events(spark, path), files.select(run.alias("run")), "run")


def new_customer_files(spark: SparkSession, raw_customers: DataFrame, path: str) -> DataFrame:
    """The files of ``raw_customers`` that the dimension at ``path`` doesn't hold yet."""
    merged = sinks.read_log(spark, merged_files_path(path), MERGED_FILES)
    return raw_customers.select(*FILE).distinct().join(merged, FILE, "left_anti")


def merged_customer_dimension(spark: SparkSession, raw_customers: DataFrame,
                              path: str) -> DataFrame:
    """The next customer dimension from the stored one and the files in ``raw_customers``.

    First load only when no dimension exists; a half-written one is finished
    from its staged copy, and one that cannot be read raises.  Files that are
    all newer than the stored history are merged into its current versions.

    Any other new file, one that arrived late or shares its time with a merged
    one, can change versions anywhere in the history of the customers it names.
    They are told again from the events kept of every merged file, so files
    merged before may be gone from ``raw_customers``.  If the events of such a
    file were never kept, this raises and nothing changes.

    Erased customers keep the versions they have: files that name them change
    nothing.
    """
    sinks.recover_table(spark, path)
    stored = sinks.read_table(spark, path, scd.dimension_schema())
    merged = sinks.read_log(spark, merged_files_path(path), MERGED_FILES)
    files = raw_customers.select(*FILE).distinct()
    new = new_customer_files(spark, raw_customers, path).checkpoint()
    if stored is not None and new.isEmpty():
        return stored
    kept, erased = merged.where(F.coalesce("events", F.lit(False))), read_erased(spark, path)
    added = _keep_events(spark, raw_customers, files.join(kept, FILE, "left_anti").checkpoint(), path)
    first = new.agg(F.min("file_time")).first()[0]
    newest = max(filter(None, (stored is not None and scd.high_water_mark(stored),
                               merged.agg(F.max("file_time")).first()[0])), default=None)
    if stored is not None and newest is not None and first > newest:
        return scd.merge_runs(stored, erasure.without(_of_files(added, new), erased))
    events = read_events(spark, path)
    lost = merged.join(kept, FILE, "left_anti").join(files, FILE, "left_anti").select("file_time")
    if stored is not None:  # runs that opened a version but are in no log
        opened = stored.select(F.col("processed_timestamp").alias("file_time")).distinct()
        lost = lost.unionByName(opened.join(events, "file_time", "left_anti"))
    if times := [str(r[0]) for r in lost.distinct().orderBy("file_time").limit(5).collect()]:
        raise MissingHistoryError(f"{path}: no events are kept of the customer files of {', '.join(times)}")
    if stored is None:
        return scd.merge_runs(None, events)
    return scd.insert_runs(stored, events, erasure.without(added, erased))


def record_merged_files(spark: SparkSession, raw_customers: DataFrame, path: str) -> None:
    """Note which customer files the published dimension holds."""
    merged = sinks.read_log(spark, merged_files_path(path), MERGED_FILES).where("events")
    new = raw_customers.select(*FILE).distinct().join(merged, FILE, "left_anti")
    sinks.append_log(new.withColumn("events", F.lit(True)), merged_files_path(path))


def publish_customers(warehouse: Warehouse, path: str) -> DataFrame:
    """Merge the customer files into the dimension stored at ``path`` through
    its staged copy, which is returned."""
    dim = merged_customer_dimension(warehouse.spark, warehouse.raw("customers"), path)
    dim = sinks.write_staged(dim, path)
    record_merged_files(warehouse.spark, warehouse.raw("customers"), path)
    return dim


def run_warehouse(spark: SparkSession, warehouse: Warehouse, curated_root: str,
                  job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Run the whole load and return this run's reconciliation rows."""
    return load_tables(spark, warehouse, curated_root, job_name)[0]


def load_tables(spark: SparkSession, warehouse: Warehouse, curated_root: str,
                job_name: str = DEFAULT_JOB_NAME) -> tuple[DataFrame, DataFrame]:
    """Run the whole load; this run's reconciliation rows and audit rows."""
    paths = curated_paths(curated_root)
    run_ts = warehouse.resolved_clock()
    counts: dict[str, dict[str, int]] = {e: {} for e in FEEDS}

    # Quarantine: one pass per feed counts the source rows and appends rejects.
    # Erased customers' rows may lack data for that reason, so they are no rejects.
    erased = read_erased(spark, paths["dim_customer_scd2"])
    for feed, spec in FEEDS.items():
        raw, src_obs = _observed(warehouse.raw(feed), f"source_{feed}")
        rejects = quality.reject_rows(raw, spec, run_ts)
        if feed == "customers":
            sinks.recover_log(spark, f"{paths['rejects']}/{feed}")
            rejects = erasure.mask_unnamed(erasure.without(rejects, erased), erased)
        rejects, rej_obs = _observed(rejects, f"reject_{feed}")
        sinks.append_log(rejects, f"{paths['rejects']}/{feed}")
        counts[feed]["source"] = src_obs.get["n"]
        counts[feed]["reject"] = rej_obs.get["n"]

    # Customer dimension: merged, staged, published.
    dim = publish_customers(warehouse, paths["dim_customer_scd2"])
    n_dim = dim.count()
    counts["customers"]["target"] = n_dim
    counts["customers"]["valid"] = scd.latest_complete(
        read_events(spark, paths["dim_customer_scd2"])).count()
    current = scd.current_versions(dim)

    # Product dimension (Type 1): replaced whole.
    clean_products, prod_obs = _observed(warehouse.clean("products"), "valid_products")
    products = facts.product_dimension(clean_products, run_ts)
    sinks.write_snapshot(products, paths["dim_product_scd1"])
    counts["products"]["valid"] = counts["products"]["target"] = prod_obs.get["n"]
    products = spark.read.parquet(paths["dim_product_scd1"])

    # Order fact, partitioned by year and month.
    orders, n_orders = _staged(warehouse.clean("orders"), "orders")
    payments, n_payments = _staged(warehouse.clean("payments"), "payments")
    fact, fact_obs = _observed(facts.fact_orders(orders, current, products, payments, run_ts),
                               "fact_orders")
    write_fact_orders(fact, paths["fact_orders"])
    n_fact = fact_obs.get["n"]
    counts["orders"].update(valid=n_orders, target=n_fact)
    counts["payments"].update(valid=n_payments, target=n_fact)

    # Inventory fact.
    inventory, n_inventory = _staged(warehouse.clean("inventory"), "inventory")
    fi, fi_obs = _observed(facts.fact_inventory(inventory, products, run_ts), "fact_inventory")
    sinks.write_snapshot(fi, paths["fact_inventory"])
    counts["inventory"].update(valid=n_inventory, target=fi_obs.get["n"])

    recon = controls.reconciliation_rows(spark, counts, run_ts)
    sinks.append_log(recon, paths["reconciliation"])
    written = {
        "dim_customer_scd2": (paths["dim_customer_scd2"], n_dim),
        "dim_product_scd1": (paths["dim_product_scd1"], counts["products"]["target"]),
        "fact_orders": (paths["fact_orders"], n_fact),
        "fact_inventory": (paths["fact_inventory"], counts["inventory"]["target"]),
    }
    audit = controls.audit_rows(spark, written, job_name, run_ts)
    sinks.append_log(audit, paths["audit"])
    return recon, audit


def build_fact_orders(warehouse: Warehouse, orders_raw: DataFrame,
                      payments_raw: DataFrame, run_ts) -> DataFrame:
    """The order fact from given order and payment rows and the warehouse's
    (static) customer and product dimensions."""
    return facts.fact_orders(quality.clean_orders(orders_raw), warehouse.current_customers(),
                             warehouse.product_dimension(),
                             quality.clean_payments(payments_raw), run_ts)


def upsert_fact_orders(spark: SparkSession, warehouse: Warehouse, fact_path: str,
                       orders_raw: DataFrame, payments_raw: DataFrame,
                       new_orders: DataFrame, new_payments: DataFrame, run_ts) -> int:
    """Merge newly landed order and payment rows into a stored order fact.

    ``orders_raw`` / ``payments_raw`` hold every landed row (old and new);
    ``new_orders`` / ``new_payments`` only the newly landed ones.  The fact
    rows of every touched order are rebuilt from all rows, since a resent
    order or payment can change or remove earlier rows; only the year/month
    partitions holding touched orders, before or after, are rewritten.
    Returns the number of touched orders (0: nothing written).
    """
    stored = spark.read.schema(facts.fact_orders_schema()).parquet(fact_path)
    moved = (stored.join(new_payments.select("payment_id").distinct(), "payment_id",
                         "left_semi").select("order_id"))
    touched = (new_orders.select("order_id")
               .unionByName(new_payments.select("order_id"))
               .unionByName(moved)
               .where(F.col("order_id").isNotNull()).distinct())
    touched = touched.checkpoint(eager=True)
    n = touched.count()
    if n == 0:
        return 0
    # Every row of every payment that ever pointed at a touched order, or
    # that arrived now: its newest row decides which order it belongs to.
    pay_ids = (payments_raw.join(touched, "order_id", "left_semi").select("payment_id")
               .unionByName(new_payments.select("payment_id")).distinct())
    rebuilt = build_fact_orders(
        warehouse, orders_raw.join(touched, "order_id", "left_semi"),
        payments_raw.join(pay_ids, "payment_id", "left_semi"), run_ts)
    before = stored.join(touched, "order_id", "left_semi").select("year", "month")
    replace_fact_orders(spark, fact_path, touched, rebuilt, before)
    return n


def _in_months(months: list) -> Column:
    """Whether a fact row is in one of the months; read as partition folders."""
    return reduce(Column.__or__, [F.col("year").eqNullSafe(F.lit(m["year"]))
                                  & F.col("month").eqNullSafe(F.lit(m["month"])) for m in months], F.lit(False))


def replace_fact_orders(spark: SparkSession, fact_path: str, touched: DataFrame,
                        rebuilt: DataFrame, before: DataFrame) -> None:
    """Replace the stored fact rows of the ``touched`` orders by ``rebuilt``.

    ``before`` has the year and month of the rows replaced, where they differ
    from the new ones.  Only these months and those of ``rebuilt`` are read and
    written.
    """
    rebuilt = stage(erasure.mask(rebuilt, read_erased(spark, fact_path))
                    .select(*facts.FACT_ORDER_COLUMNS), "rebuilt-orders")
    # one row for each month
    months = before.unionByName(rebuilt.select("year", "month")).distinct().collect()
    kept = read_fact_orders(spark, fact_path).where(_in_months(months)).join(touched, "order_id", "left_anti")
    rows = stage(kept.unionByName(rebuilt), "fact-orders")
    write_fact_orders(rows, fact_path, dynamic=True)
    filled = set(map(tuple, rows.select("year", "month").distinct().collect()))
    _empty_partitions(spark, fact_path, [m for m in months if tuple(m) not in filled])


def _partition_dir(fact_path: str, year, month) -> str:
    def v(x):
        return "__HIVE_DEFAULT_PARTITION__" if x is None else str(x)
    return f"{fact_path.rstrip('/')}/year={v(year)}/month={v(month)}"


def _empty_partitions(spark: SparkSession, fact_path: str, months: list) -> None:
    """Replace partitions whose every order moved elsewhere with an empty
    file of the fact's data columns."""
    data_cols = [c for c in facts.FACT_ORDER_COLUMNS if c not in ("year", "month")]
    empty = (spark.read.schema(facts.fact_orders_schema()).parquet(fact_path)
             .select(*data_cols).limit(0))
    for r in months:
        empty.write.mode("overwrite").parquet(_partition_dir(fact_path, r["year"], r["month"]))


def incremental_fact_orders(warehouse: Warehouse, fact_path: str, cut: dt.datetime,
                            run_ts=None) -> DataFrame:
    """Merge the order and payment files that the fact stored at ``fact_path``
    does not hold yet; returns the stored result.

    Where no complete fact is stored, it is first built from the files landed
    up to ``cut``.  A log beside the table names the files it holds, so a
    rerun without new files writes nothing.
    """
    spark = warehouse.spark
    stamp = run_ts if run_ts is not None else warehouse.resolved_clock(
        ["customers", "products", "orders", "payments"])
    orders_raw, payments_raw = warehouse.raw("orders"), warehouse.raw("payments")
    file, log = ["source_file", "file_time"], merged_files_path(fact_path)
    files = orders_raw.select(file).unionByName(payments_raw.select(file)).distinct()
    if not sinks.is_complete(spark, fact_path):
        early = F.col("file_time") <= F.lit(cut).cast("timestamp")
        sinks.replace_log(files.where(early), log)
        first = build_fact_orders(warehouse, orders_raw.where(early), payments_raw.where(early), stamp)
        write_fact_orders(first, fact_path)
    new = files.join(sinks.read_log(spark, log, MERGED_FILES), file, "left_anti").checkpoint()
    if not new.isEmpty():
        upsert_fact_orders(spark, warehouse, fact_path, orders_raw, payments_raw,
                           _of_files(orders_raw, new), _of_files(payments_raw, new), stamp)
        sinks.append_log(new, log)
    return read_fact_orders(spark, fact_path)


CUSTOMER_FIELDS = ["customer_name", "email", "city", "state"]
PRODUCT_FIELDS = ["product_name", "category", "price"]


def _changed(before: DataFrame, after: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``(key, now)``: keys whose fields differ, with the fields as they are
    now, null for a key that is gone.  Nulls are equal, and so are NaNs."""
    old, new = (df.select(F.col(key), F.struct(*fields).alias(name))
                for df, name in ((before, "old"), (after, "now")))
    both = old.join(new, key, "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("now"))).select(key, "now")


def refresh_fact_dimensions(warehouse: Warehouse, curated_root: str, run_ts) -> int:
    """Carry new customer and product files through to the stored dimensions
    and the stored order fact; returns how many of its months were rewritten.

    Only months that hold an order of a changed customer or product are read
    whole and written.  ``processed_timestamp`` becomes ``run_ts`` in the rows
    that changed.  The dimensions are published last: after a stop, the next
    call finds the same changes again, and rows already rewritten stay as they are.
    """
    spark, paths = warehouse.spark, curated_paths(curated_root)
    fact_path, raw = paths["fact_orders"], warehouse.raw("customers")
    old_customers = sinks.read_table(spark, paths["dim_customer_scd2"], scd.dimension_schema())
    old_products = sinks.read_table(spark, paths["dim_product_scd1"])
    dim = stage(merged_customer_dimension(spark, raw, paths["dim_customer_scd2"]), "dim-customer")
    products = stage(facts.product_dimension(warehouse.clean("products"), run_ts), "dim-product")
    customers = _changed(scd.current_versions(old_customers), scd.current_versions(dim),
                         "customer_id", CUSTOMER_FIELDS).checkpoint()
    priced = _changed(old_products, products, "product_id", PRODUCT_FIELDS).checkpoint()

    stored = read_fact_orders(spark, fact_path)
    hit = [stored.join(c.select(key), key, "left_semi").select("year", "month")
           for c, key in ((customers, "customer_id"), (priced, "product_id"))]
    months = hit[0].unionByName(hit[1]).distinct().collect()  # one row for each month
    if months:
        rows = (stored.where(_in_months(months))
                .join(customers.select("customer_id", F.struct("now").alias("customer")), "customer_id", "left")
                .join(priced.select("product_id", F.struct("now").alias("product")), "product_id", "left"))
        now = {f: F.when(F.col(entry).isNotNull(), F.col(entry)["now"][f]).otherwise(F.col(f))
               for entry, fields in (("customer", CUSTOMER_FIELDS), ("product", PRODUCT_FIELDS)) for f in fields}
        same = F.struct(*now).eqNullSafe(F.struct(*[c.alias(f) for f, c in now.items()]))
        now["total_amount"] = F.when(F.col("product").isNull(), F.col("total_amount")).otherwise(
            F.col("quantity").cast("double") * now["price"])
        now["processed_timestamp"] = F.when(same, F.col("processed_timestamp")).otherwise(
            F.lit(run_ts).cast("timestamp"))
        rows = stage(rows.withColumns(now).select(*facts.FACT_ORDER_COLUMNS), "fact-orders")
        write_fact_orders(rows, fact_path, dynamic=True)

    if not new_customer_files(spark, raw, paths["dim_customer_scd2"]).isEmpty():
        sinks.write_staged(dim, paths["dim_customer_scd2"])
        record_merged_files(spark, raw, paths["dim_customer_scd2"])
    if not _changed(old_products, products, "product_id", [*PRODUCT_FIELDS, "brand"]).isEmpty():
        sinks.write_snapshot(products, paths["dim_product_scd1"])
    return len(months)


def write_fact_orders(fact: DataFrame, path: str, dynamic: bool = False) -> None:
    """Replace the stored order fact, or with ``dynamic`` only the months in
    ``fact``.  Months are few, so every task writes its own file to each: the
    widest table of the warehouse is not shuffled once more to be written."""
    sinks.write_partitioned(fact, path, ["year", "month"], dynamic=dynamic, rebalance=False)


def read_fact_orders(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored order fact in its column order (partition columns are
    otherwise read last)."""
    return (spark.read.schema(facts.fact_orders_schema()).parquet(fact_path)
            .select(*facts.FACT_ORDER_COLUMNS))
