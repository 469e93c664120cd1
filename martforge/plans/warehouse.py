"""The warehouse as a lazily built set of DataFrames over the landed feeds.

One :class:`Warehouse` per query or job: each table is planned once and
reused by every report that needs it, so a job that asks for the order fact
twice plans its joins once.  Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import facts, quality, scd
from martforge.sources import feeds as fd


class Warehouse:
    """Clean tables, dimensions and facts derived from five raw feeds.

    ``raw`` maps feed name to a landed DataFrame; missing feeds are read from
    ``source_dir`` on first use.  ``run_ts`` stamps processed and quarantine
    times; when omitted it is the newest landing time of the feeds a table
    depends on, so repeated runs over the same files give identical tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 raw: dict[str, DataFrame] | None = None,
                 run_ts: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._run_ts = run_ts
        self._cache: dict[str, DataFrame] = {}
        self._clocks: dict[tuple[str, ...], Column] = {}
        self._columns: dict[str, set[str]] = {}
        self._raw: dict[str, DataFrame] = {}
        for feed, df in (raw or {}).items():
            self._columns[feed] = set(df.columns)
            self._raw[feed] = fd.conform(df, fd.FEEDS[feed])

    # -- inputs -----------------------------------------------------------
    def raw(self, feed: str) -> DataFrame:
        if feed not in self._raw:
            if self.source_dir is None:
                raise KeyError(f"no raw {feed} feed given")
            landed = self.spark.read.parquet(fd.table_path(self.source_dir, fd.FEEDS[feed].table))
            self._columns[feed] = set(landed.columns)
            self._raw[feed] = fd.conform(landed, fd.FEEDS[feed])
        return self._raw[feed]

    def has_column(self, feed: str, column: str) -> bool:
        """Whether the feed really carries ``column`` (optional ones are
        filled with nulls when absent)."""
        df = self.raw(feed)
        return column in self._columns.get(feed, set(df.columns))

    def clock(self, feeds: Iterable[str] = tuple(fd.FEEDS)) -> dt.datetime | Column:
        """The run stamp: explicit, or the newest file_time of ``feeds``.

        The default is a scalar subquery, evaluated once per plan and only
        when a stamp column is actually read; reports that never touch the
        stamp prune it away with the rest of the unused columns.
        """
        if self._run_ts is not None:
            return self._run_ts
        key = tuple(sorted(feeds))
        if key not in self._clocks:
            stamps = None
            for f in key:
                s = self.raw(f).select(F.max("file_time").alias("t"))
                stamps = s if stamps is None else stamps.unionByName(s)
            self._clocks[key] = stamps.agg(F.max("t")).scalar()
        return self._clocks[key]

    def resolved_clock(self, feeds: Iterable[str] = tuple(fd.FEEDS)) -> dt.datetime:
        """The run stamp as a value (runs the scalar subquery if needed)."""
        c = self.clock(feeds)
        if isinstance(c, Column):
            return self.spark.range(1).select(c.alias("t")).first()[0]
        return c

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # -- quality ----------------------------------------------------------
    def rejects(self, feed: str) -> DataFrame:
        return self._memo(f"rejects:{feed}", lambda: quality.reject_rows(
            self.raw(feed), fd.FEEDS[feed], self.clock([feed])))

    def clean(self, feed: str) -> DataFrame:
        return self._memo(f"clean:{feed}", lambda: quality.CLEANERS[feed](self.raw(feed)))

    # -- dimensions -------------------------------------------------------
    def customer_dimension(self) -> DataFrame:
        return self._memo("dim_customer", lambda: scd.build_dimension(self.raw("customers")))

    def current_customers(self) -> DataFrame:
        return self._memo("current_customers",
                          lambda: scd.current_versions(self.customer_dimension()))

    def product_dimension(self) -> DataFrame:
        return self._memo("dim_product", lambda: facts.product_dimension(
            self.clean("products"), self.clock(["products"])))

    # -- facts ------------------------------------------------------------
    def fact_orders(self, customers: bool = True, products: bool = True,
                    carry: tuple[str, ...] = ()) -> DataFrame:
        """The order fact; reports that read no customer or product column
        leave that dimension out of the plan, and ``carry`` names further
        product columns that a report needs."""
        return self._memo(f"fact_orders:{customers}:{products}:{carry}", lambda: facts.fact_orders(
            self.clean("orders"), self.current_customers() if customers else None,
            self.product_dimension() if products else None, self.clean("payments"),
            self.clock(["customers", "products", "orders", "payments"]), carry=carry))

    def fact_inventory(self) -> DataFrame:
        return self._memo("fact_inventory", lambda: facts.fact_inventory(
            self.clean("inventory"), self.product_dimension(),
            self.clock(["products", "inventory"])))
