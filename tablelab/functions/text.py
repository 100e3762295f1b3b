"""Values as text, for long profiles that put columns of all types in one column.

Integers print in plain decimal and strings as stored. Doubles print as the
shortest decimal that reads back to the same value, without an exponent and
with at least one digit after the point (``34144442.0``, ``0.0001``).
Spark's own cast gives the shortest digits but switches to ``1.0E-4`` style
outside [1e-3, 1e7); the exponent form is rewritten with string functions so
the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_double(c: Column) -> Column:
    s = c.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.when(neg, F.substring(s, 2, 1 << 30)).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    int_part = F.substring_index(mant, ".", 1)
    frac_part = F.regexp_replace(F.substring_index(mant, ".", -1), "0+$", "")
    digits = F.concat(int_part, frac_part)
    n_int = F.length(int_part) + exp  # digits before the point after shifting
    pos = F.concat(
        F.substring(digits, 1, n_int),
        F.repeat(F.lit("0"), F.greatest(n_int - F.length(digits), F.lit(0))),
        F.lit("."),
        F.when(F.length(digits) > n_int, F.substring(digits, n_int + 1, 1 << 30)).otherwise(F.lit("0")),
    )
    negexp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_int), F.regexp_replace(digits, "^0+", ""))
    shifted = F.when(exp >= 0, pos).otherwise(F.when(n_int <= 0, negexp).otherwise(pos))
    out = F.when(F.contains(body, F.lit("E")), shifted).otherwise(body)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.when(neg, F.concat(F.lit("-"), out)).otherwise(out)
    )


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a value of the given type, following the rules above."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_double(c.cast("double"))
    return c.cast("string")
