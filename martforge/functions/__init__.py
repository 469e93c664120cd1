"""Column-level building blocks: text reading rules, exact money, ordering
keys and hashing.  Every function returns a JVM-side ``Column`` so plans stay
inside whole-stage code generation."""

from martforge.functions.parsing import (
    stripped, int_text, number_text, date_text, utc_date, days_between,
)
from martforge.functions.money import exact, money_sum, cents, rev
from martforge.functions.ordering import desc_text, asc_nulls_last_key, winner_order
from martforge.functions.hashing import record_hash

__all__ = ["stripped", "int_text", "number_text", "date_text", "utc_date", "days_between",
           "exact", "money_sum", "cents", "rev", "desc_text", "asc_nulls_last_key",
           "winner_order", "record_hash"]
