"""Missing values: SQL NULL and floating NaN are one concept.

Spark orders NaN above every number and ``count`` includes it, so NaN is
turned into NULL wherever a table enters an operator that treats it as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True where the column is NULL, or NaN for floating columns."""
    c = F.col(quote(name))
    if is_float_type(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def nan_to_null_col(df: DataFrame, name: str) -> Column:
    c = F.col(quote(name))
    if is_float_type(field_type(df, name)):
        return F.when(F.isnan(c), F.lit(None).cast(field_type(df, name))).otherwise(c)
    return c


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them by default)."""
    names = columns if columns is not None else df.columns
    targets = {n: nan_to_null_col(df, n) for n in names if is_float_type(field_type(df, n))}
    return df.withColumns(targets) if targets else df


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))
