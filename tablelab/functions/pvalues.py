"""Tail probabilities of the normal, chi-square and Student t distributions.

Spark SQL has no special functions, but ``reflect`` reaches the Commons Math
library that ships with Spark. These are applied only to aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special"


def _call(cls: str, method: str, *args: Column) -> Column:
    """The method's value; null where an argument is null, which the method itself cannot take."""
    value = F.reflect(F.lit(f"{_SPECIAL}.{cls}"), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    return F.when(reduce(Column.__and__, (a.isNotNull() for a in args)), value)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z: erfc(z / sqrt 2) / 2."""
    return _call("Erf", "erfc", z / F.lit(2.0**0.5)) / F.lit(2.0)


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X > stat) for X chi-square with dof degrees of freedom: Q(dof/2, stat/2)."""
    return _call("Gamma", "regularizedGammaQ", dof / F.lit(2.0), stat / F.lit(2.0))


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """2 P(T > |t|) for Student t: the regularised beta I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    x = dof / (dof + t * t)
    return _call("Beta", "regularizedBeta", x, dof / F.lit(2.0), F.lit(0.5))
