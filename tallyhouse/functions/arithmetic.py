"""Exact monetary arithmetic and ratios that are safe against division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0 or either operand is null."""
    # Adding zero normalizes -0.0 (zero over a negative denominator) to 0.0.
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change relative to ``abs(previous)``, so an increase is always positive."""
    return ratio(current - previous, F.abs(previous))


def divide_and_round(numerator: Column, count: Column, places: int) -> Column:
    """Return ``numerator / count`` as a decimal rounded once, half away from zero, or null if ``count`` is 0.

    Uses integer division because doubles can round ties incorrectly (23/80 would give 28.7%) and decimal
    division already rounds before ``F.round`` is applied. The numerator may have up to two decimal places.
    """
    scaled_numerator = F.abs(numerator).cast("decimal(30,2)") * (2 * 10**places)
    units = F.call_function(
        "div", scaled_numerator + count, F.nullif(count, F.lit(0)) * 2
    )
    return F.when(numerator < 0, -units).otherwise(units) * F.lit(
        Decimal(1).scaleb(-places)
    )


def percent(part: Column, whole: Column) -> Column:
    """Return one count as a percentage of another, rounded to one decimal place."""
    return divide_and_round(part * 100, whole, places=1).cast("decimal(4,1)")


def percent_label(part: Column, whole: Column) -> Column:
    """Format one count as a percentage of another, rounded to a whole percent, e.g. ``29.00 %``."""
    rounded_percent = divide_and_round(part * 100, whole, places=0)
    return F.concat(rounded_percent.cast("decimal(5,2)").cast("string"), F.lit(" %"))
