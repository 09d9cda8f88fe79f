"""Exact half-up rounding of sums and means of two-place decimals.

Spark's ``avg`` on a decimal rounds to six places before any further rounding,
which can round twice on very large groups. These helpers divide integer
hundredths instead, so the two-place result is rounded once from the exact mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cents(sum_col: Column) -> Column:
    """A scale-2 decimal sum as its integer number of hundredths (decimal(38,0))."""
    return (sum_col * F.lit(100)).cast(T.DecimalType(38, 0))


def mean_half_up_2(sum_col: Column, count_col: Column) -> Column:
    """Mean of scale-2 decimals, rounded half away from zero to 2 places, as double.

    ``sum_col`` is the exact decimal sum and ``count_col`` the number of values.
    NULL when the count is 0.
    """
    u = cents(sum_col)
    n = count_col.cast(T.DecimalType(38, 0))
    a = F.abs(u) * 2 + n
    b = n * 2
    # floor(a / b) by exact integer arithmetic: a - (a mod b) divides evenly.
    whole = ((a - F.pmod(a, b)) / b).cast(T.DecimalType(38, 0))
    signed = F.when(u < 0, -whole).otherwise(whole)
    return F.when(count_col > 0, (signed / F.lit(100)).cast(T.DoubleType()))


def round2_double(decimal_col: Column) -> Column:
    """Round a decimal half up to 2 places and return it as double."""
    return F.round(decimal_col, 2).cast(T.DoubleType())


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))
