"""Ordering keys for "keep the newest row" rules.

Deduplication picks one row per key by: latest ``file_time``, then the
greatest ``source_file``, then the smallest remaining columns with nulls
last.  Expressed as one ascending struct key, it runs as a combinable
``min_by`` aggregate: duplicates collapse map-side, so a hot key (including
the null key) never gathers all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def desc_text(c) -> Column:
    """A key whose ascending order is the descending code-point order of ``c``.

    The UTF-8 bytes are written as hex and every hex digit is complemented,
    which reverses byte order; the trailing 'Z' sorts above every digit so a
    prefix ranks after its extensions, as descending order requires.
    """
    hexed = F.hex(F.encode(_col(c), "UTF-8"))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def asc_nulls_last_key(c) -> list[Column]:
    """Struct fields that order ``c`` ascending with nulls last."""
    x = _col(c)
    return [x.isNull(), x]


def winner_order(tiebreak: Sequence[str], time_col: str = "file_time",
                 file_col: str = "source_file") -> Column:
    """Ascending struct key: newest file first, then smallest tie-break columns."""
    fields = [(-F.unix_micros(F.col(time_col))).alias("t"),
              desc_text(file_col).alias("f")]
    for i, c in enumerate(tiebreak):
        n, v = asc_nulls_last_key(c)
        fields += [n.alias(f"n{i}"), v.alias(f"v{i}")]
    return F.struct(*fields)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``; null keys are equal.

    Spark keeps only the first row of each key before the shuffle too, so a key
    with very many rows doesn't gather them in one task, and rows are shuffled
    with no columns but their own.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")
