"""Ratio columns rounded the way the marketplace reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-decimal layout of the report ratios (no grouping separator).
RATIO_PATTERN = "0.0000"


def round4(x: Column) -> Column:
    """Round a double half-even to four decimals by its exact binary value.

    ``format_number`` with a pattern formats the exact binary value, so
    1/32 gives 0.0312 and 1/160 gives 0.0063, where ``round`` and
    ``bround`` would not.  Adding 0.0 turns a negative zero into zero.
    """
    text = F.call_function("format_number", x.cast("double"), F.lit(RATIO_PATTERN))
    return text.cast("double") + F.lit(0.0)


def ratio4(num: Column, den: Column) -> Column:
    """``num / den`` as a double rounded by :func:`round4`; null when den is 0 or null."""
    return round4(F.try_divide(num.cast("double"), den.cast("double")))


def rate_or_zero(num: Column, den: Column) -> Column:
    """Click-rate rule: 0.0 when either side is 0, else :func:`ratio4`."""
    return F.when((num == 0) | (den == 0), F.lit(0.0)).otherwise(ratio4(num, den))
