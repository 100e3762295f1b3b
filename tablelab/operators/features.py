"""Encoding, reproducible splits and scaling."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.missing import col, nan_to_null, present
from tablelab.operators.relational import numeric_columns

# Largest number of categories one_hot turns into columns.
MAX_CATEGORIES = 1_000


def one_hot(df: DataFrame, column: str, drop_first: bool = True, prefix: str | None = None,
            names: dict | None = None, drop_source: bool = True,
            max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """One 0/1 column per sorted present category (the first dropped by default).

    Null and unseen values give all zeros. The distinct categories are collected
    (bounded by ``max_categories``) because they decide the output columns.
    """
    cats = [r[0] for r in df.where(present(df, column)).select(col(column)).distinct()
            .orderBy(col(column)).limit(max_categories + 1).collect()]
    if len(cats) > max_categories:
        raise ValueError(f"{column} has more than {max_categories} categories")
    chosen = cats[1:] if drop_first else cats
    pre = prefix if prefix is not None else column
    out = df.withColumns({
        (names or {}).get(v, f"{pre}_{v}"): F.coalesce((col(column) == F.lit(v)).cast("int"), F.lit(0))
        for v in chosen})
    return out.drop(column) if drop_source else out


def indicator(column: Column, value) -> Column:
    """1 where ``column`` equals ``value`` exactly, else 0 (null included)."""
    return F.coalesce((column == F.lit(value)).cast("int"), F.lit(0))


# --- splits ------------------------------------------------------------------

def holdout_sizes(n: int, test: float = 0.2, validate: float = 0.3) -> list[tuple[str, int]]:
    """test = ceil(test n); validate = ceil(validate m) of the remaining m; train the rest."""
    n_test = math.ceil(test * n)
    m = n - n_test
    n_val = math.ceil(validate * m)
    return [("test", n_test), ("validate", n_val), ("train", m - n_val)]


def train_sizes(n: int, keep: float = 0.8, train: float = 0.75) -> list[tuple[str, int]]:
    """train part first kept as floor(keep n); of that m, train floor(train m)."""
    m = math.floor(keep * n)
    n_train = math.floor(train * m)
    return [("test", n - m), ("train", n_train), ("validate", m - n_train)]


ROWS_PER_BUCKET = 200_000
MAX_BUCKET_BITS = 20
COPIES_PER_CHUNK = 100_000


def class_sizes(counts: Sequence[int], parts: Sequence[tuple[str, int]]) -> list[list[int]]:
    """For each part, how many rows it takes of each class, so that parts and classes both come out exactly.

    Every part takes its share of what earlier parts have left of a class, rounded up
    or down; the classes with the largest remainders are rounded up.
    """
    left, taken = list(counts), []
    for _, size in parts:
        rest = max(1, sum(left))
        own = [n * size // rest for n in left]
        spare = sorted(range(len(left)), key=lambda i: (-(left[i] * size % rest), i))
        for i in spare[:size - sum(own)]:
            own[i] += 1
        left = [n - m for n, m in zip(left, own)]
        taken.append(own)
    return taken


@dataclass
class _Cuts:
    """Where the parts of one class begin and end, counted in rows, and the hash buckets they hold or share."""

    edges: list[tuple[int, int]]
    whole: list[tuple[int, int] | None]
    shared: list[tuple[int, int]]


def _cuts(counts: Sequence[tuple[int, int]], sizes: Sequence[int]) -> _Cuts:
    """Lay parts of ``sizes`` rows over buckets of (number, rows). A bucket that a border cuts is shared, and given with the rows before it."""
    ends = list(accumulate(sizes))
    edges = [(end - size, end) for end, size in zip(ends, sizes)]
    whole: list[tuple[int, int] | None] = [None] * len(sizes)
    shared, start = [], 0
    for bucket, n in counts:
        if any(start < end < start + n for end in ends):
            shared.append((bucket, start))
        else:
            part = next(i for i, (low, high) in enumerate(edges) if low <= start < high)
            whole[part] = (whole[part][0] if whole[part] else bucket, bucket)
        start += n
    return _Cuts(edges, whole, shared)


def hash_split(df: DataFrame, sizes, seed: int, split_column: str = "split",
               rows_per_bucket: int = ROWS_PER_BUCKET, stratify: str | None = None) -> DataFrame:
    """Assign every row to a part of an exact size, reproducibly.

    Rows are ordered by a seeded hash of their values, and consecutive ranks form
    the parts in the order given. ``sizes`` is a list of ``(name, size)`` or a
    function of the row count returning one. With ``stratify``, every class of that
    column, null being one too, is cut by itself, so each part has the class mix of
    the whole, to the row (see :func:`class_sizes`).

    The hash range is cut into buckets whose counts (at most 2^20 a class) reach the
    driver; buckets lying wholly inside one part are labelled without any shuffle.
    Only the buckets a cut passes through are ranked: their equal rows are first
    counted (map-side combined, so a hot group of copies is one row), ranked inside
    the bucket, and re-expanded in bounded chunks. The result does not depend on
    partitioning.
    """
    names = df.columns
    h = F.xxhash64(F.lit(int(seed)), *[col(c) for c in names])
    # First pass: counts per class and coarse bucket (also gives n).
    n_rows = df.count()
    bits = max(1, min(MAX_BUCKET_BITS, math.ceil(math.log2(max(2, n_rows / max(1, rows_per_bucket))))))
    value = col(stratify) if stratify else F.lit(0)
    found: dict = {}
    for kind, bucket, count in df.groupBy(value.alias("c"), F.shiftright(h, 64 - bits).alias("b")).agg(F.count(F.lit(1))).collect():
        found.setdefault(kind, []).append((bucket, count))
    if len(found) > MAX_CATEGORIES:
        raise ValueError(f"{stratify} has more than {MAX_CATEGORIES} classes")
    classes = sorted(found, key=lambda c: (c is not None, c))
    totals = [sum(n for _, n in found[c]) for c in classes]
    n = sum(totals)
    parts = sizes(n) if callable(sizes) else list(sizes)
    if sum(size for _, size in parts) != n:
        raise ValueError(f"part sizes {parts} do not add up to {n} rows")
    taken = class_sizes(totals, parts)
    cuts = [_cuts(sorted(found[c]), [own[i] for own in taken]) for i, c in enumerate(classes)]

    known = [c for c in classes if c is not None]
    place = F.coalesce(F.array_position(F.array(*map(F.lit, known)), value), F.lit(0)) if known else F.lit(0)
    shift = 0 if None in classes else 1  # array_position counts from 1, and null is the first class

    def by_class(pick: Callable[[_Cuts], int | None]) -> Column:
        return F.get(F.array(*[F.lit(pick(c)).cast("long") for c in cuts]), F.col("_c"))

    hashed = df.withColumns({"_h": h, "_c": (place - shift).cast("int")}).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    if not cuts:
        return df.withColumn(split_column, F.lit(None).cast("string"))
    # The buckets of one part lie side by side, so its first and last one tell them all.
    label = F.lit(None).cast("string")
    for i, (name, _) in enumerate(parts):
        end = lambda k: by_class(lambda c: c.whole[i][k] if c.whole[i] else None)
        label = F.when(F.col("_b").between(end(0), end(1)), F.lit(name)).otherwise(label)
    whole = hashed.withColumn(split_column, label).where(F.col(split_column).isNotNull()).select(*[col(c) for c in names], split_column)
    most = max(len(c.shared) for c in cuts)
    if not most:
        return whole

    before = F.coalesce(*[F.when(F.col("_b") == by_class(lambda c: c.shared[j][0] if j < len(c.shared) else None),
                                 by_class(lambda c: c.shared[j][1] if j < len(c.shared) else None)) for j in range(most)])
    edge = hashed.withColumn("_o", before).where(F.col("_o").isNotNull())
    distinct = edge.groupBy("_c", "_b", "_o", "_h", *[col(c) for c in names]).agg(F.count(F.lit(1)).alias("_t"))
    w = Window.partitionBy("_c", "_b").orderBy("_h", *[F.asc_nulls_first(col(c)) for c in names]).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = distinct.withColumn("_s", F.col("_o") + F.coalesce(F.sum("_t").over(w), F.lit(0)))
    ranked = ranked.withColumn("_e", F.col("_s") + F.col("_t"))
    inside = lambda i: F.least(F.col("_e"), by_class(lambda c: c.edges[i][1])) - F.greatest(F.col("_s"), by_class(lambda c: c.edges[i][0]))
    shares = F.array(*[F.struct(F.lit(name).alias("p"), inside(i).alias("m")) for i, (name, _) in enumerate(parts)])
    per_part = ranked.select(*[col(c) for c in names], F.explode(shares).alias("_x")).where(F.col("_x.m") > 0)
    chunks = per_part.select(
        *[col(c) for c in names], F.col("_x.p").alias(split_column), F.col("_x.m").alias("_m"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_x.m") - 1) / F.lit(COPIES_PER_CHUNK)).cast("int")))
        .alias("_k"))
    copies = F.least(F.lit(COPIES_PER_CHUNK), F.col("_m") - F.col("_k") * F.lit(COPIES_PER_CHUNK)).cast("int")
    expanded = chunks.select(*[col(c) for c in names], split_column,
                             F.explode(F.array_repeat(F.lit(0), copies)).alias("_r"))
    return whole.unionByName(expanded.select(*[col(c) for c in names], split_column))


def part_sizes(df: DataFrame, split_column: str = "split", *classes: str) -> DataFrame:
    """Rows per part, or per part and class."""
    return df.groupBy(split_column, *classes).agg(F.count(F.lit(1)).alias("n_rows"))


# --- scaling -----------------------------------------------------------------

@dataclass(frozen=True)
class AffineScaler:
    """x -> (x - offset) / scale per column, and back."""

    offset: dict[str, float]
    scale: dict[str, float]
    kind: str = "affine"
    columns: list[str] = field(default_factory=list)

    def transform(self, df: DataFrame, suffix: str | None = None) -> DataFrame:
        return df.withColumns({
            (c + suffix if suffix else c): (F.nanvl(col(c).cast("double"), F.lit(None).cast("double")) - F.lit(self.offset[c])) / F.lit(self.scale[c])
            for c in self.columns})

    def inverse(self, df: DataFrame, suffix: str | None = None) -> DataFrame:
        return df.withColumns({
            c: col(c + suffix if suffix else c) * F.lit(self.scale[c]) + F.lit(self.offset[c])
            for c in self.columns})

    def to_frame(self, spark: SparkSession, offset: str = "offset", scale: str = "scale") -> DataFrame:
        """The fitted parameters, under the names given: one row per column."""
        rows = [(c, float(self.offset[c]), float(self.scale[c])) for c in self.columns]
        return spark.createDataFrame(rows, f"column_name string, {offset} double, {scale} double")


def read_scaler(fitted: DataFrame) -> AffineScaler:
    """The scaler that :meth:`AffineScaler.to_frame` wrote; its columns may have other names but the same order."""
    rows = [tuple(r) for r in fitted.collect()]
    return AffineScaler({c: o for c, o, _ in rows}, {c: s for c, _, s in rows}, "affine", [c for c, _, _ in rows])


def _fit(df: DataFrame, columns: Sequence[str], offset_fn, spread_fn, kind: str) -> AffineScaler:
    clean = nan_to_null(df.select(*[col(c).cast("double").alias(c) for c in columns]))
    row = clean.agg(*[offset_fn(col(c)).alias(f"o{i}") for i, c in enumerate(columns)],
                    *[spread_fn(col(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    offset, scale = {}, {}
    for i, c in enumerate(columns):
        o, s = row[f"o{i}"], row[f"s{i}"]
        offset[c] = float(o) if o is not None else 0.0
        scale[c] = float(s) if s not in (None, 0.0) and not math.isnan(s) else 1.0
    return AffineScaler(offset, scale, kind, list(columns))


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> AffineScaler:
    """Offset = min, scale = max - min (1 when the range is 0); unclipped."""
    return _fit(df, columns, F.min, lambda c: F.max(c) - F.min(c), "minmax")


def fit_standard(df: DataFrame, columns: Sequence[str]) -> AffineScaler:
    """Offset = mean, scale = population standard deviation (1 when 0)."""
    return _fit(df, columns, F.avg, F.stddev_pop, "standard")


def minmax_scale(train: DataFrame, *others: DataFrame, columns: Sequence[str] | None = None,
                 exclude: Sequence[str] = ()) -> tuple[AffineScaler, list[DataFrame]]:
    """Fit min-max on train's numeric columns; apply to train and the other parts."""
    names = list(columns) if columns is not None else numeric_columns(train, exclude)
    scaler = fit_minmax(train, names)
    return scaler, [scaler.transform(p) for p in (train, *others)]


def numeric_double_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]
