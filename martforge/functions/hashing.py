"""Change-detection hash of the Type 2 customer dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns whose change opens a new customer version, in hashing order.
TRACKED_CUSTOMER_COLUMNS = ("customer_name", "email", "city", "state")


def record_hash(tracked: Sequence[str] = TRACKED_CUSTOMER_COLUMNS, sep: str = "||",
                null_safe: bool = False) -> Column:
    """Lower-case hex SHA-256 of the non-null tracked values joined by ``sep``.

    Nulls are skipped, so moving a value from one tracked column to a
    neighbouring null column does not count as a change.  With
    ``null_safe`` every column keeps its place (a null is hashed as a
    marker that no text value can take), so such a move is a change.
    """
    if null_safe:
        parts = [F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(c)))
                 for c in tracked]
        return F.sha2(F.to_json(F.array(*parts)), 256)
    return F.sha2(F.concat_ws(sep, *[F.col(c) for c in tracked]), 256)
