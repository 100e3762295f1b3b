"""Linear least squares from sums over all rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.missing import col
from tablelab.operators.features import fit_standard


@dataclass(frozen=True)
class LinearFit:
    """intercept + the sum of coefficient x value over the features."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        out = F.lit(self.intercept)
        for name, factor in self.coefficients.items():
            out = out + F.lit(factor) * col(name)
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept), *self.coefficients.items()]
        return spark.createDataFrame(rows, "term string, coefficient double")


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """The fit with the least sum of squared errors over the rows with every value present, without any penalty.

    One pass finds each column's mean and deviation, and a second the sums of
    products of standardised columns, so columns of very different units keep their
    precision. Constant or dependent features share their effect in the smallest
    coefficients. Without rows everything is 0.
    """
    names = [*features, target]
    rows = df.select(*[F.nanvl(col(c).cast("double"), F.lit(None)).alias(c) for c in names]).dropna()
    scaler = fit_standard(rows, names)
    scaled = scaler.transform(rows)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = scaled.agg(*[F.sum(col(names[i]) * col(names[j])) for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    slopes = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0]
    factors = {c: float(b * scaler.scale[target] / scaler.scale[c]) for c, b in zip(features, slopes)}
    return LinearFit(scaler.offset[target] - sum(b * scaler.offset[c] for c, b in factors.items()), factors)
