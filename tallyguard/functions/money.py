"""Exact decimal money expressions.

Totals keep two places in a decimal wide enough (20 digits) that sums never
have to be narrowed; Spark raises on overflow rather than hiding it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyguard.schemas import MONEY_TOTAL_TYPE


def to_money(col: Column | str) -> Column:
    """Cast to the total money type, rounding half away from zero to cents."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TOTAL_TYPE)


def money_zero() -> Column:
    return F.lit(0).cast(MONEY_TOTAL_TYPE)


def round_mean_to_cents(col: Column | str) -> Column:
    """Mean of a money column rounded to cents.

    Spark's average of a decimal(p, 2) is computed exactly and rounded half up
    to six places; casting that to two places rounds half up once more.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c).cast(MONEY_TOTAL_TYPE)
