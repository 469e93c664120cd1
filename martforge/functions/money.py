"""Exact money arithmetic for reports.

Amounts are stored as doubles, whose sums depend on row order.  Reports take
each amount as an exact decimal (NaN and infinities count as null), add
exactly, and round half away from zero to cents only at the end, so every
partitioning of the data gives the same figure.

A decimal of 38 digits can't hold both cents and the largest amounts, so a sum
has three fields: ``part`` for amounts below 2**53, ``whole`` for larger ones,
which are whole numbers, and ``huge``, a plain double, for those from 1e30 on.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide enough for any plausible revenue sum; scale keeps sub-cent detail.
MONEY, WHOLE = DecimalType(38, 12), DecimalType(38, 0)
LARGE, HUGE = 2.0 ** 53, 1e30
FIELDS = ("part", "whole", "huge")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """A double as an exact decimal; null for null, NaN or infinite values."""
    x = _col(c)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, x.try_cast(MONEY))


def money_sum(c) -> Column:
    """Exact sum of ``c`` (an amount double), for :func:`cents` and the others
    below; its fields are null when there is no finite value."""
    x = _col(c)
    size = F.abs(x)
    return F.struct(
        F.sum(F.when(size < LARGE, x.try_cast(MONEY))).alias("part"),
        F.sum(F.when((size >= LARGE) & (size < HUGE), x.try_cast(WHOLE))).alias("whole"),
        F.sum(F.when((size >= HUGE) & (size < float("inf")), x)).alias("huge"))


def money_total(sums, over: WindowSpec | None = None) -> Column:
    """Sum of exact sums, of a group or of a window."""
    added = [F.sum(_col(sums)[f]) for f in FIELDS]
    return F.struct(*[(s.over(over) if over else s).alias(f) for s, f in zip(added, FIELDS)])


def money_less(sums, other) -> Column:
    """Difference of two exact sums; null when either has no value."""
    a, b = _col(sums), _col(other)
    known = [F.coalesce(*[x[f].cast("double") for f in FIELDS]).isNotNull() for x in (a, b)]
    zero = F.lit(0)
    return F.when(known[0] & known[1], F.struct(*[
        F.when(a[f].isNotNull() | b[f].isNotNull(), F.coalesce(a[f], zero) - F.coalesce(b[f], zero))
        .cast(kind).alias(f) for f, kind in zip(FIELDS, (MONEY, WHOLE, "double"))]))


def _small(total: Column) -> Column:
    return total["whole"].isNull() & total["huge"].isNull()


def _double(total: Column) -> Column:
    return sum((F.coalesce(total[f].cast("double"), F.lit(0.0)) for f in FIELDS), F.lit(0.0))


def cents(sums, places: int = 2) -> Column:
    """An exact sum rounded half away from zero, as double.  Beyond 1e25 a
    double has no cents, so there it is the nearest one."""
    t = _col(sums)
    both = t["whole"].try_cast(MONEY) + F.coalesce(t["part"], F.lit(0))
    return (F.when(_small(t), F.round(t["part"], places).cast("double"))
            .when(t["huge"].isNull() & (F.abs(t["whole"]) < F.lit(1e25)),
                  F.round(both, places).cast("double"))
            .otherwise(_double(t)))


def rev(c) -> Column:
    """Revenue figure: exact sum, rounded to cents, as double."""
    return cents(money_sum(c))


def money_mean(c, places: int = 2) -> Column:
    """Mean of the finite values of ``c``, from their exact sum."""
    x, total = _col(c), money_sum(c)
    finite = F.count(F.when(F.abs(x) < float("inf"), 1))
    return (F.when(_small(total), F.round(F.try_divide(total["part"], finite), places).cast("double"))
            .otherwise(F.round(F.try_divide(_double(total), finite), places)))


def share_pct(part, total, places: int = 2) -> Column:
    """part * 100 / total from exact sums, rounded half away from zero; null
    when either is null or the total is zero.  Operands are narrowed to
    decimal(30, 10) first so the quotient keeps 8 decimals before rounding."""
    a, b = _col(part), _col(total)
    p = (a["part"] * F.lit(100)).try_cast(DecimalType(30, 10))
    t = b["part"].try_cast(DecimalType(30, 10))
    known = F.coalesce(*[a[f].cast("double") for f in FIELDS]).isNotNull()
    return (F.when(_small(a) & _small(b),
                   F.when(t != 0, F.round(F.try_divide(p, t), places)).cast("double"))
            .when(known & (_double(b) != 0),
                  F.round(F.try_divide(_double(a) * 100, _double(b)), places)))
