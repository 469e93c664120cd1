"""The erasure job over the stored warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import erasure, scd
from martforge.plans import pipeline
from martforge.session import stage
from martforge.sources import sinks
from martforge.sources.feeds import CUSTOMERS

REJECTS = ", ".join(f"{c} string" for c in (*CUSTOMERS.columns, "source_file")) + (
    ", file_time timestamp, reject_reason string, rejected_timestamp timestamp")


def _erase_in_folders(table: DataFrame, path: str, folders: list[str], erased: DataFrame) -> None:
    """Write those partition folders of a table again that hold an erased customer."""
    hit = table.join(erased, "customer_id", "left_semi").select(*[F.col(c).alias(f"_{c}") for c in folders])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in folders])
    # one row for each folder, so the table needs no shuffle to find them
    rows = erasure.mask(table.join(F.broadcast(hit.distinct()), same, "left_semi"), erased)
    sinks.write_partitioned(stage(rows, "erased"), path, folders, dynamic=True)


def erase_customers(spark: SparkSession, ids: DataFrame, raw_customers: DataFrame, curated_root: str,
                    landing_root: str | None = None) -> DataFrame:
    """Erase the personal data of the customers in ``ids`` from the tables below
    ``curated_root`` and, if given, the landed customer rows; returns how many
    rows of each table they had.

    Rows, ids and all other columns stay, so no revenue changes.  The log of
    erased customers is written first: whatever a load brings from then on is
    erased too, and after a stop the next call finishes the work.  Null ids are
    ignored; an id that no table holds has counts of 0.

    ``raw_customers`` gives the addresses that each customer had.  Files outside
    the warehouse are not touched: the original feed files, and scratch tables
    of earlier runs in the session's checkpoint folder.
    """
    paths = pipeline.curated_paths(curated_root)
    dim_path, fact_path, reject_path = (paths["dim_customer_scd2"], paths["fact_orders"],
                                        f"{paths['rejects']}/customers")
    sinks.recover_table(spark, dim_path)
    sinks.recover_log(spark, reject_path)
    dim = sinks.read_table(spark, dim_path, scd.dimension_schema())
    fact, rejects = pipeline.read_fact_orders(spark, fact_path), sinks.read_log(spark, reject_path, REJECTS)
    asked = stage(erasure.erased_customers(ids, raw_customers), "erased-customers")
    report = stage(erasure.rows_held(asked, dim, fact, rejects), "erasure-report")
    sinks.append_log(asked, pipeline.erased_path(dim_path))
    erased = pipeline.read_erased(spark, dim_path)

    sinks.write_staged(erasure.mask(dim, erased), dim_path)
    if sinks.table_exists(spark, pipeline.events_path(dim_path)):
        _erase_in_folders(pipeline.read_events(spark, dim_path), pipeline.events_path(dim_path), ["run"], erased)
    _erase_in_folders(fact, fact_path, ["year", "month"], erased)
    sinks.rewrite_log(erasure.mask_unnamed(erasure.mask(rejects, erased), erased), reject_path)
    if landing_root is not None:
        path = f"{landing_root.rstrip('/')}/{CUSTOMERS.name}"
        schema = CUSTOMERS.landed_schema().add("batch", "long")
        landed = spark.read.schema(schema).parquet(path)
        rows = stage(erasure.mask_unnamed(erasure.mask(landed, erased), erased), "erased")
        sinks.write_partitioned(rows, path, ["batch"], dynamic=True)
    return report
