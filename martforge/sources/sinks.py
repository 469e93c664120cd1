"""Table writers and readers for the curated layer.

Tables are plain Parquet folders; logs are append-only JSON Lines folders.
Replacing a table uses Spark's own overwrite.  A table computed from its own
previous contents (the Type 2 dimension) is first written to a staged copy
beside it, so the overwrite never reads the files it replaces and an
interrupted one can be finished.

Tables are compressed with Zstandard: their ids and hashes, long texts of few
different characters, take about half the space that Spark's default gives them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


COMPRESSION = "zstd"


class IncompleteTableError(RuntimeError):
    """A stored table is half written or lacks declared columns."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (file metadata only, no scan)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (file metadata only)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def newest_file(spark: SparkSession, path: str) -> str | None:
    """The file last changed directly under a folder (file metadata only)."""
    p, fs = _fs_path(spark, path)
    found = [(st.getModificationTime(), st.getPath().toString())
             for st in (fs.listStatus(p) if fs.exists(p) else ())
             if st.isFile() and st.getPath().getName()[0] not in "._"]
    return max(found)[1] if found else None


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str],
                      dynamic: bool = False, rebalance: bool = True) -> None:
    """Replace a table laid out in folders by ``cols``.

    The rebalance hint lets AQE size output files per partition value and
    split a very large month across tasks instead of one.  ``dynamic``
    replaces only the partition folders present in ``df``.  Without ``rebalance``
    every task writes a file to each folder it has rows of, which saves a shuffle
    of the table where folders are few.
    """
    writer = (df.hint("rebalance", *cols) if rebalance else df).write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, compression=COMPRESSION)


def write_staged(df: DataFrame, path: str, cols: Sequence[str] = ()) -> DataFrame:
    """Replace a table that ``df`` itself reads.

    The new contents are first written to the staged copy beside the table,
    then published from there, so that :func:`recover_table` can finish a
    publish that was interrupted.  Returns the staged DataFrame, which later
    steps can reuse without reading the table back.
    """
    write_snapshot(df, staged_path(path))
    staged = df.sparkSession.read.schema(df.schema).parquet(staged_path(path))
    if cols:
        write_partitioned(staged, path, cols)
    else:
        write_snapshot(staged, path)
    return staged


def staged_path(path: str) -> str:
    return f"{path.rstrip('/')}_staged"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end."""
    return "_SUCCESS" in list_children(spark, path)


def recover_table(spark: SparkSession, path: str) -> None:
    """Finish an interrupted publish of :func:`write_staged`.

    A table without its success marker is written again from the staged copy;
    if that is incomplete too, this raises instead of losing rows.
    """
    if is_complete(spark, path):
        return
    if is_complete(spark, staged_path(path)):
        write_snapshot(spark.read.parquet(staged_path(path)), path)
    elif table_exists(spark, path):
        raise IncompleteTableError(f"{path} is incomplete and has no complete staged copy")


def append_log(df: DataFrame, path: str) -> None:
    """Append rows as JSON Lines; earlier rows are never touched."""
    df.write.mode("append").json(path)


def replace_log(df: DataFrame, path: str) -> None:
    """Start a log again, for a table that is built again."""
    df.write.mode("overwrite").json(path)


def rewrite_log(df: DataFrame, path: str) -> None:
    """Replace a log by ``df``, which reads it, through a staged copy beside it."""
    df.write.mode("overwrite").json(staged_path(path))
    replace_log(df.sparkSession.read.schema(df.schema).json(staged_path(path)), path)


def recover_log(spark: SparkSession, path: str) -> None:
    """Finish an interrupted :func:`rewrite_log`."""
    if not is_complete(spark, path) and is_complete(spark, staged_path(path)):
        replace_log(spark.read.json(staged_path(path), primitivesAsString=True), path)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a log; none before its first row is written."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a curated table; None when it does not exist.

    An existing table that cannot be read raises: it is never mistaken for
    a missing one.
    """
    if not table_exists(spark, path):
        return None
    df = spark.read.parquet(path)  # resolves the files now: an unreadable table fails here
    if schema is None:
        return df
    declared = spark.createDataFrame([], schema).schema
    missing = sorted(set(declared.names) - set(df.columns))
    if missing:
        raise IncompleteTableError(f"{path} lacks declared column(s) {missing}")
    return spark.read.schema(declared).parquet(path)


def register_tables(spark: SparkSession, curated_root: str,
                    names: Sequence[str] = ("dim_customer_scd2", "dim_product_scd1",
                                            "fact_orders", "fact_inventory")) -> list[str]:
    """Register curated tables as temporary views, for ``spark.sql`` reports.

    ``customers`` (also ``dim_customer_current``) is the current version of
    every customer, which is the one to join facts to, and ``products`` the
    product dimension.  The order fact also shows its ``payment_mode`` as
    ``payment_method``.
    """
    done = []
    for name in names:
        df = read_table(spark, f"{curated_root.rstrip('/')}/{name}")
        if df is None:
            continue
        if name == "fact_orders":
            df = df.withColumn("payment_method", F.col("payment_mode"))
        df.createOrReplaceTempView(name)
        done.append(name)
        if name == "dim_customer_scd2":
            for view in ("customers", "dim_customer_current"):
                df.where("current_flag = 'Y'").createOrReplaceTempView(view)
        if name == "dim_product_scd1":
            df.createOrReplaceTempView("products")
    return done
