"""Cleaning: sparse columns and rows, fills, complete cases and IQR outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.missing import col, missing, nan_to_null, present, quote
from tablelab.functions.rounding import threshold
from tablelab.operators.profile import long_values
from tablelab.operators.ranking import exact_quantiles
from tablelab.operators.relational import all_of


def present_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Rows and present values per column, in one aggregate (one row to the driver)."""
    names = list(columns) if columns is not None else df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(present(df, n)).alias(f"_{i}") for i, n in enumerate(names)]).first()
    return int(row["_rows"]), {n: int(row[f"_{i}"]) for i, n in enumerate(names)}


def sparse_column_plan(df: DataFrame, prop_required: float) -> list[str]:
    """Columns holding at least round(prop x rows) present values (halves to even)."""
    rows, counts = present_counts(df)
    need = threshold(prop_required, rows)
    return [n for n in df.columns if counts[n] >= need]


def drop_sparse_columns(df: DataFrame, prop_required: float) -> DataFrame:
    return df.select(*[col(c) for c in sparse_column_plan(df, prop_required)])


def drop_sparse_rows(df: DataFrame, prop_required: float, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows holding at least round(prop x columns) present values among ``columns``."""
    names = list(columns) if columns is not None else df.columns
    return df.dropna(thresh=threshold(prop_required, len(names)), subset=list(map(quote, names)))


def handle_missing(df: DataFrame, prop_required_column: float = 0.5,
                   prop_required_row: float = 0.7) -> DataFrame:
    """Drop sparse columns, then sparse rows over the surviving columns."""
    kept = drop_sparse_columns(df, prop_required_column)
    return drop_sparse_rows(kept, prop_required_row)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace missing values by a constant per column, keeping the column's type."""
    unknown = [c for c in values if c not in df.columns]
    if unknown:
        raise KeyError(f"cannot fill missing columns: {', '.join(unknown)}")
    return df.withColumns({
        c: F.when(missing(df, c), F.lit(v).cast(df.schema[c].dataType)).otherwise(col(c))
        for c, v in values.items()})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with every column present."""
    return df.dropna(subset=list(map(quote, df.columns)))


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of present values per column (one row per column to the driver)."""
    q = exact_quantiles(long_values(df, columns), "value", [0.5], ["column_name"]).collect()
    got = {r["column_name"]: r["value"] for r in q}
    return {c: got.get(c) for c in columns}


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    medians = fit_medians(df, columns)
    return fill_constants(nan_to_null(df, list(columns)),
                          {c: m for c, m in medians.items() if m is not None})


@dataclass(frozen=True)
class Fences:
    column: str
    q1: float | None
    q3: float | None
    k: float

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.k * self.iqr


def iqr_table(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """``(column_name, q1, median, q3, iqr, lower_fence, upper_fence)`` over present values."""
    q = exact_quantiles(long_values(df, columns), "value", [0.25, 0.5, 0.75], ["column_name"])
    wide = q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("q") == p, F.col("value"))).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    iqr = F.col("q3") - F.col("q1")
    return wide.select("column_name", "q1", "median", "q3", iqr.alias("iqr"),
                       (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                       (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def fit_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, Fences]:
    rows = {r["column_name"]: r for r in iqr_table(df, columns, k).collect()}
    return {c: Fences(c, rows[c]["q1"] if c in rows else None, rows[c]["q3"] if c in rows else None, k)
            for c in columns}


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                    fences: Mapping[str, Fences] | None = None) -> DataFrame:
    """Keep rows strictly inside every listed column's own fences; missing fails.

    Fences are fitted once on ``df`` (or passed in, e.g. from another column)."""
    fit = dict(fences) if fences is not None else fit_fences(df, columns, k)
    conds = []
    for c in columns:
        f = fit[c]
        if f.lower is None:
            conds.append(F.lit(False))
        else:
            conds.append(present(df, c) & (col(c) > F.lit(f.lower)) & (col(c) < F.lit(f.upper)))
    return df.where(all_of(conds))
