"""Division, rounding and sum helpers with the edge-case handling that the reports rely on."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic to avoid floating-point error."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def rounded_ratio(
    numerator: Column, denominator: Column | int, decimals: int
) -> Column:
    """Divide and round half to even. Scaling before the division keeps ties exact."""
    scale = float(10**decimals)
    return F.rint(numerator * scale / denominator) / scale


def percent(part: Column, total: Column) -> Column:
    """Return the percentage to one decimal (6.25 gives 6.2), or 0 unless ``total`` is positive."""
    return F.when(total > 0, rounded_ratio(part * 100, total, 1)).otherwise(0.0)


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to hours, keeping four decimals so one second does not round to zero."""
    return rounded_ratio(seconds, 3600, 4)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(value))
