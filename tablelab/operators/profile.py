"""Table profiles: shape, types, missing values, zeros, summaries, counts.

Each per-column profile is one wide aggregate over a single scan, exploded
into one row per column afterwards (the result is bounded by the number of
columns). Exact quantiles come from the distributed ranks of
:mod:`tablelab.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.missing import col, missing, nan_to_null, present
from tablelab.functions.rounding import round_even
from tablelab.functions.text import value_text
from tablelab.operators.ranking import _join_on, exact_quantiles
from tablelab.operators.relational import numeric_columns, sort_by


def _per_column(df: DataFrame, fields: dict[str, Column], columns: Sequence[str] | None = None,
                extra: dict[str, Column] | None = None) -> DataFrame:
    """One aggregate pass; returns one row per column with the named per-column
    aggregates. ``fields`` maps output name -> function(column name) -> aggregate."""
    names = list(columns) if columns is not None else df.columns
    aggs = []
    for i, n in enumerate(names):
        for f, fn in fields.items():
            aggs.append(fn(n).alias(f"_{i}_{f}"))
    for k, e in (extra or {}).items():
        aggs.append(e.alias(f"_x_{k}"))
    row = df.agg(*aggs)
    structs = []
    for i, n in enumerate(names):
        structs.append(F.struct(
            F.lit(n).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(df.schema[n].dataType.simpleString()).alias("data_type"),
            *[F.col(f"_{i}_{f}").alias(f) for f in fields],
        ))
    return row.select(*[F.col(f"_x_{k}").alias(k) for k in (extra or {})],
                      F.explode(F.array(*structs)).alias("_c")).select("_c.*", *(extra or {}).keys())


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, type name and present count, with the table's shape."""
    out = _per_column(df, {"non_null": lambda n: F.count_if(present(df, n))},
                      extra={"n_rows": F.count(F.lit(1))})
    return out.select("column_name", F.col("position").cast("int"), "data_type",
                      F.col("non_null").cast("long"), F.col("n_rows").cast("long"),
                      F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    out = _per_column(df, {"n_null": lambda n: F.count_if(missing(df, n))})
    return out.select("column_name", F.col("n_null").cast("long"))


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Missing count and missing fraction (0 to 1) per column."""
    out = _per_column(df, {"m": lambda n: F.count_if(missing(df, n))}, extra={"rows": F.count(F.lit(1))})
    return out.select("column_name", F.col("m").cast("long").alias("number_missing_rows"),
                      F.try_divide(F.col("m").cast("double"), F.col("rows")).alias("percent_rows_missing"))


def nulls_by_row(df: DataFrame) -> DataFrame:
    """How many rows miss each number of columns; fraction of the columns."""
    n_missing = sum((missing(df, c).cast("int") for c in df.columns), F.lit(0))
    return (df.select(n_missing.alias("num_cols_missing")).groupBy("num_cols_missing")
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .select(F.col("num_cols_missing").cast("int"), "num_rows",
                    (F.col("num_cols_missing") / F.lit(float(len(df.columns)))).alias("pct_cols_missing")))


def _is_zero(df: DataFrame, n: str) -> Column:
    t = df.schema[n].dataType
    if isinstance(t, T.BooleanType):
        return col(n) == F.lit(False)
    if isinstance(t, T.NumericType):
        return col(n) == F.lit(0)
    return F.lit(False)


def missing_zero_table(df: DataFrame) -> DataFrame:
    """Zeros and missing values per column with 0-100 percentages (1 decimal,
    halves to even), sorted by missing share; every row carries the table's shape
    and how many columns have missing values."""
    names = df.columns
    per = _per_column(df, {"z": lambda n: F.count_if(_is_zero(df, n)),
                           "m": lambda n: F.count_if(missing(df, n))},
                      extra={"rows": F.count(F.lit(1)),
                             "with_nulls": sum((F.when(F.count_if(missing(df, n)) > 0, 1).otherwise(0)
                                                for n in names), F.lit(0))})
    pct = lambda c: round_even(F.try_divide(F.lit(100.0) * c, F.col("rows")), 1)
    table = per.select(
        "column_name", F.col("z").cast("long").alias("zero_values"),
        F.col("m").cast("long").alias("null_count"), pct(F.col("m")).alias("pct_null"),
        (F.col("z") + F.col("m")).cast("long").alias("total_zero_null"),
        pct(F.col("z") + F.col("m")).alias("pct_zero_null"), "data_type",
        F.col("rows").cast("long").alias("n_rows"), F.lit(len(names)).cast("int").alias("n_columns"),
        F.col("with_nulls").cast("int").alias("columns_with_nulls"),
    )
    return sort_by(table, "pct_null", ["column_name"])


def top_missing_columns(df: DataFrame, k: int = 40) -> DataFrame:
    """The k columns with the most missing values (ties by name)."""
    counts = null_counts(df)
    w = Window.orderBy(F.desc("n_null"), F.asc("column_name"))  # one row per column: tiny
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("column_name", F.col("n_null").alias("n_missing"), "rank"))


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., column_name, value)`` with numeric values as doubles, NaN as null."""
    clean = nan_to_null(df.select(*[col(c) for c in keep], *[col(c).cast("double").alias(c) for c in columns]))
    return clean.unpivot(list(keep), list(columns), "column_name", "value")


_QUARTILES = [0.25, 0.5, 0.75]


def _quartile_columns(q: DataFrame, groups: Sequence[str]) -> DataFrame:
    return q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("q") == F.lit(p), F.col("value"))).alias(name)
          for p, name in zip(_QUARTILES, ["q25", "q50", "q75"])])


def _moments(value: Column) -> list[Column]:
    return [F.count(value).alias("count"), F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max")]


def summaries(longf: DataFrame, groups: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of ``value`` in every group."""
    moments = longf.groupBy(*groups).agg(*_moments(F.col("value")))
    quart = _quartile_columns(exact_quantiles(longf, "value", _QUARTILES, groups), groups)
    return _join_on(moments, quart, groups, how="left").select(
        *groups, F.col("count").cast("long"), "mean", "std", F.col("min").cast("double"),
        "q25", "q50", "q75", F.col("max").cast("double"))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The :func:`summaries` of numeric columns over present values; one row per column."""
    return summaries(long_values(df, list(columns) if columns is not None else numeric_columns(df)), ["column_name"])


def describe_by(df: DataFrame, measure: str, by: str) -> DataFrame:
    """The :func:`summaries` of one measure within each present class."""
    base = nan_to_null(df.select(col(by), col(measure).cast("double").alias("value")))
    return summaries(base.where(col(by).isNotNull()), [by])


def value_counts(df: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """Rows per value, most frequent first, ties by value."""
    base = df.where(present(df, column)) if dropna else df
    return sort_by(base.groupBy(col(column)).agg(F.count(F.lit(1)).alias("n")), "n", [column])


def _typed_long(df: DataFrame, names: Sequence[str]) -> list[tuple[DataFrame, T.DataType]]:
    """Present values in long form ``(column_name, value)``, one frame per column type,
    so values keep their own type (and their own equality) until after grouping."""
    by_type: dict[str, list[str]] = {}
    types: dict[str, T.DataType] = {}
    for n in names:
        t = df.schema[n].dataType
        by_type.setdefault(t.simpleString(), []).append(n)
        types[t.simpleString()] = t
    out = []
    for key, cols in by_type.items():
        sel = df.select(*[F.when(missing(df, n), F.lit(None)).otherwise(col(n)).alias(n) for n in cols])
        longf = sel.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
        out.append((longf, types[key]))
    return out


def value_counts_all(df: DataFrame, exclude: Sequence[str] = ("id",)) -> DataFrame:
    """``(column_name, value as text, n)`` for every column but ``exclude``.

    Values are counted in their own type (one long frame per type, map-side
    combined) and turned into text only afterwards, on the distinct values.
    """
    names = [c for c in df.columns if c not in set(exclude)]
    parts = []
    for longf, t in _typed_long(df, names):
        counted = longf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.select("column_name", value_text(F.col("value"), t).alias("value"), "n"))
    return reduce(DataFrame.unionByName, parts)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct stored values, null included as one value."""
    return df.select(col(column)).distinct()


def freq_table(df: DataFrame, column: str) -> DataFrame:
    """Each present class with its count and percent of present values (2 decimals)."""
    base = df.where(present(df, column))
    total = base.count()
    return (base.groupBy(col(column)).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("percent", round_even(F.try_divide(F.lit(100.0) * F.col("n"), F.lit(total)), 2)))


def quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles: ``(q, value)``."""
    return exact_quantiles(df, column, probs).select("q", "value")


def quantiles_approx(df: DataFrame, column: str, probs: Sequence[float],
                     relative_error: float = 1e-4) -> DataFrame:
    """Approximate quantiles with rank error at most ``relative_error`` x n; each
    result is one of the values. Memory per task is O(1 / relative_error)."""
    accuracy = int(round(1.0 / relative_error))
    v = nan_to_null(df.select(col(column).cast("double").alias("v")))
    arr = v.agg(F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("a"))
    return arr.select(F.posexplode("a").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("q"), "value")


def distinct_count_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of present values per column: one sketch per
    column, grouped over the long form (one frame per column type)."""
    parts = []
    for longf, t in _typed_long(df, df.columns):
        v = F.col("value") + F.lit(0.0) if isinstance(t, (T.DoubleType, T.FloatType)) else F.col("value")
        parts.append(longf.groupBy("column_name").agg(
            F.approx_count_distinct(v, rsd).cast("double").alias("approx_distinct")))
    counted = reduce(DataFrame.unionByName, parts)
    return _join_on(df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string"),
                    counted, ["column_name"], how="left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0.0)).alias("approx_distinct"))


def crosstab(df: DataFrame, rows: str, cols: str, margins: bool = True, total_label: str = "All") -> DataFrame:
    """Two-way counts of present pairs with zero cells filled, plus margins.

    Every row class is paired with every column class, as the result asks for, and
    the counted pairs are joined to that; no class passes through the driver.
    """
    counts = (df.where(present(df, rows) & present(df, cols))
              .groupBy(col(rows).cast("string").alias("row_value"), col(cols).cast("string").alias("col_value"))
              .agg(F.count(F.lit(1)).alias("n")))
    pairs = counts.select("row_value").distinct().crossJoin(counts.select("col_value").distinct())
    cells = pairs.join(counts, ["row_value", "col_value"], "left").select(
        "row_value", "col_value", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    if not margins:
        return cells
    margin = counts.rollup("row_value", "col_value").agg(F.sum("n").alias("n"), F.grouping_id().alias("g"))
    by_row = margin.where(F.col("g") == 1).select("row_value", F.lit(total_label).alias("col_value"), "n")
    grand = margin.where(F.col("g") == 3).select(F.lit(total_label).alias("row_value"),
                                               F.lit(total_label).alias("col_value"), "n")
    by_col = counts.groupBy("col_value").agg(F.sum("n").alias("n")).select(
        F.lit(total_label).alias("row_value"), "col_value", "n")
    return cells.unionByName(by_row).unionByName(by_col).unionByName(grand).select(
        "row_value", "col_value", F.col("n").cast("long"))


def group_means(df: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """Means per present class (``is_total`` false) and over all rows (``is_total``
    true, class null), in one rollup pass."""
    clean = nan_to_null(df.select(col(by), *[col(m).cast("double").alias(m) for m in measures]))
    agg = clean.rollup(col(by)).agg(*[F.avg(col(m)).alias(f"mean_{m}") for m in measures],
                                    F.grouping_id().alias("_g"))
    agg = agg.where((F.col("_g") == 1) | col(by).isNotNull())
    return agg.select(col(by), (F.col("_g") == 1).alias("is_total"), *[f"mean_{m}" for m in measures])
