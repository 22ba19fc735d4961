"""Numeric rules of the published metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_tenth(x: Column) -> Column:
    """Round a double to one decimal on its exact binary value, ties to even.

    This is what Python's ``round(x, 1)`` does; Spark's ``round`` (half up on the
    decimal text) and ``bround`` differ from it on values such as 1000.15, whereas
    ``format_number`` with a plain pattern rounds the exact value.
    """
    return F.call_function("format_number", x, F.lit("0.0")).cast("double")


def double_text(x: Column) -> Column:
    """Shortest decimal text reading back as the same double, with a fraction part.

    Spark's cast gives that for magnitudes below 1e7; above, it switches to
    exponent form, so those values go through a decimal with one fraction digit,
    which is exact for the tenth-rounded means and half-step medians written here.
    """
    return F.when(F.abs(x) < F.lit(1e7), x.cast("string")).otherwise(
        x.cast("decimal(38,1)").cast("string"))
