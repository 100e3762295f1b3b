"""The numbers behind exploratory charts, as bounded tables.

Each chart table is bounded by columns x classes x bins (or levels, grid points,
clusters), whatever the input size. Ranges and fences are fitted with one small
aggregate and enter the main pass as literals, so binning and counting happen
in a single scan with map-side combined aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.missing import col, nan_to_null, present
from tablelab.operators.cleaning import iqr_table
from tablelab.operators.ranking import _join_on, broadcast_few, exact_quantiles


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    """(lo, hi) of present values per column, widened by 0.5 each side when equal."""
    clean = nan_to_null(df.select(*[col(c).cast("double").alias(c) for c in columns]))
    row = clean.agg(*[F.min(col(c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                    *[F.max(col(c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            out[c] = None
        elif lo == hi:
            out[c] = (lo - 0.5, hi + 0.5)
        else:
            out[c] = (lo, hi)
    return out


def bin_of(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin: min(bins - 1, floor((x - lo) / w)); the last bin holds hi."""
    w = (hi - lo) / bins
    # least() skips nulls, so a missing value must stay null explicitly
    return F.when(value.isNotNull(), F.least(F.lit(bins - 1), F.floor((value - F.lit(lo)) / F.lit(w)))).cast("int")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """``(column_name, bin, lower, upper, n)`` for every column and bin, empty bins
    included; one scan for all columns."""
    ranges = fit_ranges(df, columns)
    clean = nan_to_null(df.select(*[col(c).cast("double").alias(c) for c in columns]))
    usable = [c for c in columns if ranges[c] is not None]
    if not usable:
        return df.sparkSession.createDataFrame([], "column_name string, bin int, lower double, upper double, n bigint")
    counts = (clean.select(*[bin_of(col(c), *ranges[c], bins).alias(c) for c in usable])
              .unpivot([], usable, "column_name", "bin").where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    edges = []
    for c in usable:
        lo, hi = ranges[c]
        w = (hi - lo) / bins
        edges += [F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("bin"), F.lit(lo + b * w).alias("lower"),
                           F.lit(lo + (b + 1) * w).alias("upper")) for b in range(bins)]
    table = df.sparkSession.range(1).select(F.explode(F.array(*edges)).alias("r")).select("r.*")
    return table.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    return histograms(df, [column], bins).drop("column_name")


def box_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends (last values inside the closed fences) and outlier
    counts per column."""
    fences = {r["column_name"]: r for r in iqr_table(df, columns, k).collect()}
    clean = nan_to_null(df.select(*[col(c).cast("double").alias(c) for c in columns]))
    aggs = []
    for i, c in enumerate(columns):
        f = fences.get(c)
        lo = F.lit(f["lower_fence"] if f else None).cast("double")
        hi = F.lit(f["upper_fence"] if f else None).cast("double")
        aggs += [F.count(col(c)).alias(f"n{i}"), F.min(F.when(col(c) >= lo, col(c))).alias(f"wl{i}"),
                 F.max(F.when(col(c) <= hi, col(c))).alias(f"wh{i}"),
                 F.count_if((col(c) < lo) | (col(c) > hi)).alias(f"o{i}")]
    row = clean.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        f = fences.get(c)
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n"),
            F.lit(f["q1"] if f else None).cast("double").alias("q1"),
            F.lit(f["median"] if f else None).cast("double").alias("median"),
            F.lit(f["q3"] if f else None).cast("double").alias("q3"),
            F.lit(f["iqr"] if f else None).cast("double").alias("iqr"),
            F.col(f"wl{i}").alias("whisker_low"), F.col(f"wh{i}").alias("whisker_high"),
            F.col(f"o{i}").cast("long").alias("n_outliers")))
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _letter_probs(n: Column) -> Column:
    """Median, then 2^-(i+1) and 1 - 2^-(i+1) for i = 1..K, K = max(1, floor(log2 n) - 3)."""
    depth = F.greatest(F.lit(1), F.length(F.bin(n)) - F.lit(1) - F.lit(3))
    tails = F.transform(F.sequence(F.lit(1), depth),
                        lambda i: F.array(F.pow(F.lit(2.0), -(i + 1)), F.lit(1.0) - F.pow(F.lit(2.0), -(i + 1))))
    return F.concat(F.array(F.lit(0.5)), F.flatten(tails))


def letter_values(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """``(groups..., level, lower, upper, n)``: level 0 is the median; level i the
    quantiles 2^-(i+1) and 1 - 2^-(i+1), linearly interpolated."""
    q = exact_quantiles(df, value, _letter_probs(F.col("n")), groups)
    tail = F.least(F.col("q"), F.lit(1.0) - F.col("q"))
    level = F.when(F.col("q") == 0.5, F.lit(0)).otherwise(F.round(-F.log2(tail)).cast("int") - 1)
    q = q.withColumn("level", level)
    return q.groupBy(*groups, "level").agg(
        F.min("value").alias("lower"), F.max("value").alias("upper"), F.first("n").alias("n"),
    ).select(*groups, "level",
             # lower is the low-tail quantile, upper the high-tail one (equal at level 0)
             "lower", "upper", F.col("n").cast("long"))


def letter_values_long(df: DataFrame, measures: Sequence[str], by: str) -> DataFrame:
    from tablelab.operators.profile import long_values

    longf = long_values(df.where(col(by).isNotNull()), measures, keep=[by]).withColumnRenamed(
        "column_name", "measurement")
    return letter_values(longf, "value", ["measurement", by])


def _names(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def density_by_group(df: DataFrame, measures: Sequence[str], by: str | Sequence[str], points: int = 100,
                     reach: float = 2.0) -> DataFrame:
    """Gaussian kernel density on a grid per measure and class; ``by`` names one or more class columns.

    Bandwidth s n^(-1/5) (sample std); the grid spans ``reach`` bandwidths beyond
    the data. Every task adds up a whole curve for each class as it reads the rows,
    and only these partial curves move. Classes with fewer than two values, or equal
    ones only, have no curve.
    """
    from tablelab.operators.profile import long_values

    groups = ["measurement", *_names(by)]
    longf = long_values(df.dropna(subset=_names(by)), measures, keep=_names(by)).withColumnRenamed(
        "column_name", "measurement").where(F.col("value").isNotNull())
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    fitted = (longf.groupBy(*groups)
              .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"), F.min("value").alias("lo"), F.max("value").alias("hi"))
              .where((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
              .select(*groups, "n", h.alias("h"), (F.col("lo") - reach * h).alias("start"),
                      ((F.col("hi") - F.col("lo") + 2 * reach * h) / (points - 1)).alias("step")))
    # One row for each measure and class.
    rows = fitted.collect()
    schema = T.StructType([T.StructField("curve", T.IntegerType()), *fitted.schema.fields])
    curves = df.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    placed = longf.join(F.broadcast(curves.select("curve", *groups)), groups).select("curve", "value")
    sums = placed.mapInArrow(_partial_curves([(r.start, r.step, r.h) for r in rows], points), "curve int, heights array<double>")
    total = sums.select("curve", F.posexplode("heights").alias("point", "height")).groupBy("curve", "point").agg(F.sum("height").alias("height"))
    return total.join(F.broadcast(curves), "curve").select(
        *groups, "point", (F.col("start") + F.col("point") * F.col("step")).alias("x"),
        (F.col("height") / F.lit(math.sqrt(2 * math.pi)) / (F.col("n") * F.col("h"))).alias("density"),
        F.col("h").alias("bandwidth"), "n")


def _partial_curves(grids: Sequence[tuple[float, float, float]], points: int):
    """A task's share of every curve; ``grids`` has each curve's start, step and bandwidth."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heights = np.zeros((len(grids), points))
        for batch in batches:
            curve, value = (batch.column(c).to_numpy() for c in ("curve", "value"))
            for i in np.unique(curve):
                start, step, width = grids[i]
                values, counts = np.unique(value[curve == i], return_counts=True)
                away = (start + step * np.arange(points)[:, None] - values) / width
                heights[i] += np.exp(-0.5 * away * away) @ counts
        used = np.flatnonzero(heights.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(heights[used]), pa.list_(pa.float64()))], names=["curve", "heights"])

    return run


def swarm_points(df: DataFrame, value: str, by: str | Sequence[str], key: str, per_group: int = 200,
                 seed: int = 0) -> DataFrame:
    """Up to ``per_group`` rows per class, chosen by a seeded hash of the key; ``by`` names one or more class columns.

    Hashes fall into levels, each half as wide as the next. A first pass counts every
    class's rows per level, and only the lowest levels that hold enough rows are
    sorted, so neither a class nor a task's share of the rows is ever sorted whole.
    """
    groups = _names(by)
    base = nan_to_null(df.select(col(key), *map(col, groups), col(value))).dropna(subset=[*groups, value])
    order = F.xxhash64(F.lit(seed), col(key))
    hashed = base.withColumn("_level", F.floor(F.log2(order.cast("double") + F.lit(2.0 ** 63 + 1))).cast("int"))
    lower = Window.partitionBy(*map(col, groups)).orderBy("_level").rowsBetween(Window.unboundedPreceding, -1)
    last = (hashed.groupBy(*map(col, groups), "_level").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_lower", F.coalesce(F.sum("_n").over(lower), F.lit(0))).where(F.col("_lower") < per_group)
            .groupBy(*map(col, groups)).agg(F.max("_level").alias("_last")))
    low = _join_on(hashed, broadcast_few(last), groups, extra=F.col("_level") <= F.col("_last")).select(*map(col, base.columns))
    w = Window.partitionBy(*map(col, groups)).orderBy(order, col(key))
    return low.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_group).drop("_rn")


def scatter_grid(df: DataFrame, x: str, y: str, by: str, bins: int = 20) -> DataFrame:
    """Counts per class and (x bin, y bin) cell holding at least one row."""
    ranges = fit_ranges(df, [x, y])
    base = nan_to_null(df.select(col(by), col(x).cast("double").alias(x), col(y).cast("double").alias(y)))
    base = base.where(col(by).isNotNull() & col(x).isNotNull() & col(y).isNotNull())
    if ranges[x] is None or ranges[y] is None:
        return base.select(col(by), F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"),
                           F.lit(0).cast("long").alias("n")).limit(0)
    return base.groupBy(col(by), bin_of(col(x), *ranges[x], bins).alias("x_bin"),
                        bin_of(col(y), *ranges[y], bins).alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))


def pair_grid(df: DataFrame, measures: Sequence[str], by: str, bins: int = 10, against: str | None = None) -> DataFrame:
    """:func:`scatter_grid` for every ordered pair (x before y), or for each measure with ``against``, in one scan.

    Tasks count the cells of each batch they read, so no row is copied for each pair.
    """
    chosen = [(m, against) for m in measures] if against else list(combinations(measures, 2))
    measures = [*measures, against] if against else measures
    ranges = fit_ranges(df, measures)
    usable = [m for m in measures if ranges[m]]
    pairs = [(a, b) for a, b in chosen if ranges[a] and ranges[b]]
    clean = nan_to_null(df.select(col(by), *[col(m).cast("double").alias(m) for m in usable])).where(col(by).isNotNull())
    binned = clean.select(col(by), *[bin_of(col(m), *ranges[m], bins).alias(f"_bin{i}") for i, m in enumerate(usable)])
    schema = T.StructType([T.StructField(by, df.schema[by].dataType), *[T.StructField(c, T.IntegerType()) for c in ("_pair", "x_bin", "y_bin")],
                           T.StructField("_n", T.LongType())])
    cells = binned.mapInArrow(_pair_cells([(usable.index(a), usable.index(b)) for a, b in pairs], bins), schema)
    name = lambda side: F.get(F.array(*[F.lit(p[side]) for p in pairs]).cast("array<string>"), F.col("_pair"))
    return cells.groupBy("_pair", col(by), "x_bin", "y_bin").agg(F.sum("_n").alias("n")).select(
        name(0).alias("x_measure"), name(1).alias("y_measure"), col(by), "x_bin", "y_bin", "n")


def _pair_cells(pairs: Sequence[tuple[int, int]], bins: int):
    """Counts each batch's rows per class and cell of every pair; a batch has the class and then the bins of each measure."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column(0).dictionary_encode()
            kind = classes.indices.to_numpy().astype(np.int64)
            places = [c.fill_null(-1).to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
            for i, (a, b) in enumerate(pairs):
                x, y = places[a], places[b]
                both = (x >= 0) & (y >= 0)
                cells, counts = np.unique((kind[both] * bins + x[both]) * bins + y[both], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [classes.dictionary.take(pa.array(cells // bins ** 2)), pa.array(np.full(len(cells), i, np.int32)),
                     pa.array((cells // bins % bins).astype(np.int32)), pa.array((cells % bins).astype(np.int32)), pa.array(counts)],
                    names=[batch.schema.names[0], "_pair", "x_bin", "y_bin", "_n"])

    return run


def rate_by_class(df: DataFrame, flag: Column, by: Column, by_name: str, z: float = 1.96) -> DataFrame:
    """Mean of a 0/1 flag per class with a normal 95% interval, plus the overall rate.

    One rollup pass gives the class rows and the total; the total is spread to
    the class rows with a window over that small result.
    """
    base = df.select(by.alias(by_name), flag.cast("double").alias("_f"))
    agg = base.rollup(by_name).agg(F.count(F.lit(1)).alias("n"), F.avg("_f").alias("rate"),
                                  F.stddev_samp("_f").alias("_s"), F.grouping_id().alias("_g"))
    overall = F.max(F.when(F.col("_g") == 1, F.col("rate"))).over(Window.partitionBy(F.lit(0)))
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    out = agg.withColumn("overall_rate", overall).where(F.col("_g") == 0)
    return out.select(by_name, F.col("n").cast("long"), "rate",
                      F.when(F.col("n") >= 2, F.col("rate") - half).alias("ci_low"),
                      F.when(F.col("n") >= 2, F.col("rate") + half).alias("ci_high"), "overall_rate")
