"""Money, ratios and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 4
MONEY_TOTAL_TYPE = f"decimal(28,{MONEY_DECIMALS})"


def sum_or_zero(values: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def money_total(amounts: Column | str) -> Column:
    """Aggregate function: sum decimal amounts exactly, regardless of row order."""
    return sum_or_zero(amounts).cast(MONEY_TOTAL_TYPE)


def money_ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0.

    Both amounts are scaled to integers first, so that equal ratios give identical doubles and tie in a ranking.
    """
    part, whole = (
        (amount.cast(MONEY_TOTAL_TYPE) * 10**MONEY_DECIMALS).cast("double")
        for amount in (part, whole)
    )
    return F.try_divide(part, whole)


def has_multiple_values(values: Column | str) -> Column:
    """Aggregate function: check for at least two distinct values.

    Compares min and max because floating-point error can give a constant column a nonzero variance.
    """
    return F.min(values) < F.max(values)


def one_decimal(value: Column) -> Column:
    """Format with exactly one decimal place, rounded half to even, without digit grouping or negative zero."""
    return F.bround(value, 1).cast("decimal(38,1)").cast("string")
