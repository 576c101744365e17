"""Rounding and ratios with NumPy-style half-to-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    """Scale by 10^places, round half to even, scale back.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    value; scaling then ``rint`` reproduces the float behaviour wanted here
    (1/128 to 6 places is 0.007812).
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column, places: int = 6, zero=0.0) -> Column:
    """num / den rounded half-to-even; ``zero`` when den is 0 or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if zero is None:
        return round_half_even(ratio, places)
    return round_half_even(F.coalesce(ratio, F.lit(float(zero))), places)
