"""Helpers for monetary amounts, which the source files store as doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null if not finite.

    Spark's ``round`` gives the same results but allocates a decimal for every value.
    """
    scaled = amount * 100
    truncated = scaled.cast("bigint")
    return when(
        is_finite(amount), truncated + ((scaled - truncated) * 2).cast("bigint")
    )


def sum_to_cent(amount: Column | str) -> Column:
    """Sum an amount column and round the total to the nearest cent."""
    return F.round(F.sum(amount), 2)
