"""Currency conversion in exact decimal arithmetic.

Rates are units of currency per US dollar, so converting divides. Rounding is half
up (``round``, not banker's ``bround``) to cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.schemas import RATE_TYPE


def divisor(rate: Column) -> Column:
    """The rate to divide by: 1 when the rate is missing or zero."""
    return F.coalesce(F.nullif(rate.cast(RATE_TYPE), F.lit(0).cast(RATE_TYPE)), F.lit(1).cast(RATE_TYPE))


def reported_rate(rate: Column) -> Column:
    """The rate shown on a deal: the matched rate, 1 when there is none; a zero stays 0."""
    return F.coalesce(rate.cast(RATE_TYPE), F.lit(1).cast(RATE_TYPE))


def to_usd(amount: Column, div: Column, scale: int = 2) -> Column:
    """``amount`` (null as 0) divided by ``div``, rounded half up to ``scale`` places."""
    return F.round(F.coalesce(amount, F.lit(0)) / div, scale)


def native_total(columns: Sequence[str], precision: int = 20) -> Column:
    """Null-as-0 sum of native amount columns, kept at cents."""
    total = None
    for c in columns:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return total.cast(f"decimal({precision},2)")
