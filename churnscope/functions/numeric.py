"""Numeric column expressions: rounding, safe ratios and display text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled binary value.

    ``rint(x * 10^d) / 10^d`` gives the same digits as NumPy-style rounding;
    Spark's ``round`` rounds ties up and ``bround`` rounds the decimal form.
    """
    scale = float(10 ** digits)
    x = _col(c).cast("double")
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, with 0 where the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")),
                      F.lit(0.0))


def percent_text(c, decimals: int = 1) -> Column:
    """A ratio as percent text with a % sign: 0.16838 gives ``16.8%``.

    The ratio itself is rounded, from its exact binary value; multiplying it by
    100 first could move it across a tie.
    """
    rounded = fixed_text(c, decimals + 2).cast(f"decimal(38,{decimals + 2})")
    return F.concat((rounded * 100).cast(f"decimal(38,{decimals})").cast("string"), F.lit("%"))


def fixed_text(c, decimals: int) -> Column:
    """A number with exactly ``decimals`` decimals and no separators: ``2.96``."""
    return F.regexp_replace(F.format_number(_col(c).cast("double"), decimals), ",", "")


def thousands_text(c) -> Column:
    """A whole number with comma thousands separators: ``5,630``."""
    return F.format_number(_col(c).cast("double"), 0)
