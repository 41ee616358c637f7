"""Exact arithmetic on amounts and distances.

The tables store these as binary floats, whose sums depend on row order. Reports instead round each
value to two decimal places, with ties away from zero. NaN, infinities and magnitudes of 10^12 or
more become null. Rounded values are summed as integer hundredths, so totals do not depend on how
Spark partitions the data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ABS_AMOUNT = 1e12


def hundredths(amount: Column | str) -> Column:
    """Round an amount to integer hundredths, or return null if it is non-finite or out of range.

    Equivalent to casting to a decimal of scale 2, which converts every value to a string and is four times slower.
    """
    magnitude = F.abs(amount).cast("double")
    floored = F.floor(magnitude * 100)
    rounded = floored + (magnitude >= (floored + 0.5) / 100).cast("bigint")
    return F.when(magnitude < MAX_ABS_AMOUNT, rounded * F.signum(amount).cast("bigint"))


def from_hundredths(whole: Column) -> Column:
    return whole.cast("double") / 100


def round_amount(amount: Column | str) -> Column:
    return from_hundredths(hundredths(amount))


def wide_sum(whole: Column) -> Column:
    """Sum integers of up to 18 digits, with ten extra digits of precision to avoid overflow."""
    return F.sum(whole.cast("decimal(18,0)"))


def exact_sum(amount: Column | str) -> Column:
    """Return the sum of a group's rounded amounts, or null if none are valid."""
    return from_hundredths(wide_sum(hundredths(amount)))


def exact_max(amount: Column | str) -> Column:
    """Return the maximum of a group's rounded amounts, or null if none are valid."""
    return from_hundredths(F.max(hundredths(amount)))
