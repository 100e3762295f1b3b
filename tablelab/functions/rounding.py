"""Rounding rules.

Thresholds use Python's ``round`` (nearest, halves to even) on the float
product, computed on the driver from small counts. Displayed percentages use
``rint(x * 10^d) / 10^d``, the array rounding of the original analysis, which
``bround`` does not reproduce on binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold(proportion: float, total: int) -> int:
    """Required count for a proportion of a total: nearest, halves to even."""
    return int(round(proportion * total))


def round_even(c: Column, digits: int) -> Column:
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
