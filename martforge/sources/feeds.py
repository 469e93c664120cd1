"""The five raw feeds: declared columns, keys and quarantine rules.

Every business column is nullable text, exactly as a header-only CSV read
hands it over.  Two landing columns travel with every row: ``source_file``
(the feed file's relative path) and ``file_time`` (when it landed).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LANDING_COLUMNS = ("source_file", "file_time")


@dataclass(frozen=True)
class Feed:
    """One raw feed: its table, business key, columns and required fields."""

    name: str
    key: str
    columns: tuple[str, ...]
    reject_columns: tuple[str, ...]
    noun: str
    optional: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def reject_reason(self) -> str:
        return f"Missing required {self.noun} fields"

    @property
    def tiebreak(self) -> tuple[str, ...]:
        """Columns that break ties between rows of one key in one file."""
        return tuple(c for c in self.columns if c != self.key)

    def schema(self) -> StructType:
        """Declared all-text business schema (no landing columns)."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    def landed_schema(self) -> StructType:
        return StructType(self.schema().fields + [
            StructField("source_file", StringType(), True),
            StructField("file_time", TimestampType(), True)])


CUSTOMERS = Feed("customers", "customer_id",
                 ("customer_id", "customer_name", "email", "city", "state", "gender"),
                 ("customer_id", "customer_name", "email"), "customer", optional=("gender",))
PRODUCTS = Feed("products", "product_id",
                ("product_id", "product_name", "category", "brand", "price"),
                ("product_id", "product_name", "category", "price"), "product", optional=("brand",))
ORDERS = Feed("orders", "order_id",
              ("order_id", "customer_id", "product_id", "quantity", "order_date"),
              ("order_id", "customer_id", "product_id", "quantity", "order_date"), "order")
PAYMENTS = Feed("payments", "payment_id",
                ("payment_id", "order_id", "payment_status", "payment_mode"),
                ("payment_id", "order_id", "payment_status", "payment_mode"), "payment")
INVENTORY = Feed("inventory", "inventory_id",
                 ("inventory_id", "product_id", "warehouse_id", "stock_quantity",
                  "reorder_level", "last_updated"),
                 ("inventory_id", "product_id", "warehouse_id", "stock_quantity",
                  "reorder_level", "last_updated"), "inventory")

FEEDS: dict[str, Feed] = {f.name: f for f in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, INVENTORY)}


class MissingColumnError(ValueError):
    """A feed lacks a declared column (missing or renamed in the source)."""


def conform(df: DataFrame, feed: Feed) -> DataFrame:
    """Check a landed table against the feed's declared columns.

    A missing required column raises.  A missing optional column is added as
    null text; reports that need it check :func:`has_column` first.
    """
    present = set(df.columns)
    needed = [c for c in feed.columns if c not in feed.optional] + list(LANDING_COLUMNS)
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnError(f"{feed.table} lacks declared column(s) {missing}")
    cols = [F.col(c).cast("string") if c in present else F.lit(None).cast("string").alias(c)
            for c in feed.columns]
    return df.select(*cols, F.col("source_file").cast("string"),
                     F.col("file_time").cast("timestamp"))


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, feed: Feed | str) -> DataFrame:
    """Read a landed raw feed (Parquet with landing columns) from a folder."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return conform(spark.read.parquet(table_path(source_dir, feed.table)), feed)


def has_column(spark: SparkSession, source_dir: str, feed: Feed | str, column: str) -> bool:
    """Whether the landed feed really carries ``column`` (schema only, no scan)."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return column in spark.read.parquet(table_path(source_dir, feed.table)).columns
