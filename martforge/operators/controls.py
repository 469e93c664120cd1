"""Reconciliation and audit records of a load.

Counts are gathered while the tables are written (``DataFrame.observe``),
so no feed is read a second time just to count it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ENTITIES = ("customers", "products", "orders", "payments", "inventory")

RECONCILIATION_SCHEMA = (
    "entity_name string, source_count bigint, valid_count bigint, reject_count bigint, "
    "target_count bigint, reconciliation_status string, reconciliation_timestamp timestamp")

AUDIT_SCHEMA = ("job_name string, entity_name string, target_path string, record_count bigint, "
                "job_status string, audit_timestamp timestamp")

AUDITED_TABLES = ("dim_customer_scd2", "dim_product_scd1", "fact_orders", "fact_inventory")


def reconciliation_status(entity: str, valid: int, target: int) -> str:
    """Customers always pass (their target holds history); payments are
    only a reference (the target is the order fact); the others pass when
    every valid row reached the target."""
    if entity == "customers":
        return "PASS"
    if entity == "payments":
        return "REFERENCE_ONLY"
    return "PASS" if valid == target else "FAIL"


def reconciliation_rows(spark: SparkSession, counts: Mapping[str, Mapping[str, int]],
                        run_ts: dt.datetime) -> DataFrame:
    """Five rows from per-entity source, valid, reject and target counts."""
    rows = []
    for e in ENTITIES:
        c = counts[e]
        rows.append((e, int(c["source"]), int(c["valid"]), int(c["reject"]), int(c["target"]),
                     reconciliation_status(e, c["valid"], c["target"]), run_ts))
    return spark.createDataFrame(rows, RECONCILIATION_SCHEMA)


def audit_rows(spark: SparkSession, written: Mapping[str, tuple[str, int]], job_name: str,
               run_ts: dt.datetime) -> DataFrame:
    """One SUCCESS row per published table: its path and rows written."""
    rows = [(job_name, name, written[name][0], int(written[name][1]), "SUCCESS", run_ts)
            for name in AUDITED_TABLES]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
