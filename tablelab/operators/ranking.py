"""Global ranks and exact quantiles without a single-task window.

An unpartitioned window sorts every row in one task. Instead:

1. reduce the values to ``(group, value, count)`` - a map-side combined
   aggregate, so a value held by a third of all rows is one row;
2. cut the distinct values into range buckets at approximate quantile
   boundaries (balanced by construction; ``Bucketizer`` finds the bucket by
   binary search in the JVM);
3. add up each (group, bucket) total - a table of at most groups x buckets rows -
   and turn the totals into offsets with a window over that small table;
4. take a running sum only inside each (group, bucket).

The value-count table is written once to the shared folder and read back, so
counting its distinct values and every branch of the plan start from that
short scan instead of re-reading and re-aggregating the source.

The ranks of all values get their bucket offsets by a broadcast join if there are
few of them, so the values do not move again. The small tables of exact quantiles
are joined without hints: adaptive execution measures their shuffled size at
runtime and switches those joins to broadcast joins when they are under the
broadcast threshold, falling back to shuffled joins otherwise.

``rows_below = bucket offset + running sum before the value``, and the
mid-rank is ``rows_below + (count + 1) / 2``.

Exact quantiles rank only a few values. A first pass finds approximate quantiles,
which bracket each requested rank. A second pass counts the values inside the
brackets one by one, and all others as lumps between them, so neither the
shuffle nor the written table follows the number of different values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.missing import col, present
from tablelab.sources.storage import write_new_table

# Distinct values one window task sorts at most (on average).
VALUES_PER_BUCKET = 2_000_000
# Approximate quantiles lie at every GRID-th of a group's rows, and are off by one part in ACCURACY at most.
GRID, ACCURACY = 1_000, 10_000
# Groups whose brackets are sent to every task; with more of them, each is small and all its values are counted.
MAX_GROUPS = 1_000


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
             extra: Column | None = None) -> DataFrame:
    """Equi-join on ``keys`` (null-safe) keeping one copy of each key."""
    r = right.select(*[col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = col(k).eqNullSafe(col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    if extra is not None:
        cond = extra if cond is None else extra & cond
    if cond is None:
        cond = F.lit(True)
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def broadcast_few(df: DataFrame, rows: int = 10 * MAX_GROUPS) -> DataFrame:
    """``df`` computed now and sent to every task if it has at most so many ``rows``; else as it is.

    A large table joined to it then stays where it is, instead of moving to as many
    tasks as there are groups.
    """
    found = df.limit(rows + 1).collect()
    return F.broadcast(df.sparkSession.createDataFrame(found, df.schema)) if len(found) <= rows else df


def value_counts_by_group(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """``(groups..., value, cnt)`` over present values, as doubles."""
    return (df.where(present(df, value))
            .select(*[col(g) for g in groups], col(value).cast("double").alias("value"))
            .groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("cnt")))


def _bucketed(vc: DataFrame, values_per_bucket: int) -> DataFrame:
    """Attach a range bucket to each distinct value, balanced over the distinct values.

    The number of distinct values decides the bucket count; when more than one
    bucket is needed, approximate quantiles of the distinct values give the
    boundaries (bounded by the bucket count).
    """
    n_distinct = vc.count()
    n_buckets = max(1, math.ceil(n_distinct / max(1, values_per_bucket)))
    if n_buckets == 1:
        return vc.withColumn("bucket", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = vc.agg(F.percentile_approx("value", probs, max(10_000, 4 * n_buckets))).first()[0]
    splits = [-math.inf] + sorted(set(b for b in bounds if math.isfinite(b))) + [math.inf]
    if len(splits) <= 2:
        return vc.withColumn("bucket", F.lit(0))
    b = Bucketizer(splits=splits, inputCol="value", outputCol="_bucket")
    return b.transform(vc).withColumn("bucket", F.col("_bucket").cast("int")).drop("_bucket")


def _offsets(bucketed: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per (group, bucket): total rows and rows in lower buckets of the group."""
    totals = bucketed.groupBy(*groups, "bucket").agg(F.sum("cnt").alias("btotal"))
    w = Window.partitionBy(*[F.col(g) for g in groups]).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    return totals.withColumn("boff", F.coalesce(F.sum("btotal").over(w), F.lit(0)))


def _within(bucketed: DataFrame, groups: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*[F.col(g) for g in groups], F.col("bucket")).orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    return bucketed.withColumn("_within", F.coalesce(F.sum("cnt").over(w), F.lit(0)))


def cumulative_ranks(vc: DataFrame, groups: Sequence[str] = (),
                     values_per_bucket: int = VALUES_PER_BUCKET) -> DataFrame:
    """``(groups..., value, cnt, below, midrank)`` for every distinct value.

    ``below`` is the number of rows of the group with a smaller value.
    """
    vc = write_new_table(vc, "value_counts")
    bucketed = _bucketed(vc, values_per_bucket)
    offsets = broadcast_few(_offsets(bucketed, groups).select(*groups, "bucket", "boff"))
    ranked = _join_on(_within(bucketed, groups), offsets, [*groups, "bucket"])
    return ranked.select(
        *vc.columns,
        (F.col("boff") + F.col("_within")).alias("below"),
        (F.col("boff") + F.col("_within") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)).alias("midrank"),
    )


def _brackets(n: int, probs: Sequence[float], grid: Sequence[float]) -> list[tuple[float, float]]:
    """Ranges of values that hold every requested quantile of ``n`` values, apart and in order.

    ``grid`` has the approximate quantiles. A range reaches a grid step beyond the
    quantile on either side, ten times as far as these can be off, and at least two ranks.
    """
    found: list[tuple[float, float]] = []
    for q in sorted(probs):
        low, high = math.floor((q - 2 / n) * GRID) - 1, math.ceil((q + 2 / n) * GRID) + 1
        start = grid[low] if low > 0 else -math.inf
        end = grid[high] if high < GRID else math.inf
        if found and start <= found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


def _moved_counts(brackets: Sequence[Sequence[tuple[float, float]]]):
    """Counts each batch's values, moved into the ``brackets`` of their group; ``place`` is the group's number there."""
    ends = [np.array(b).T for b in brackets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, value = (batch.column(c).to_numpy() for c in ("place", "value"))
            for i in np.unique(place):
                low, high = ends[i]
                own = value[place == i]
                last = np.searchsorted(low, own, "right") - 1
                values, counts = np.unique(np.where(last < 0, -np.inf, np.minimum(own, high[last])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i, np.int32)), pa.array(values), pa.array(counts)], names=["place", "value", "cnt"])

    return run


def _lumped(rows: DataFrame, probs: Column, groups: Sequence[str]) -> DataFrame:
    """``(groups..., value, cnt)``, with every value outside the brackets moved down to the nearest one below, or to minus infinity.

    That changes neither the order of the rows nor the values at the requested ranks.
    """
    steps = ", ".join(f"{i / GRID}D" for i in range(GRID + 1))
    grid = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.expr(f"percentile_approx(value, array({steps}), {ACCURACY})").alias("grid"))
    found = grid.withColumn("q", probs).limit(MAX_GROUPS + 1).collect()
    if len(found) > MAX_GROUPS:
        return value_counts_by_group(rows, "value", groups)
    schema = T.StructType([*(rows.schema[g] for g in groups), T.StructField("place", T.IntegerType())])
    known = F.broadcast(rows.sparkSession.createDataFrame([(*(r[g] for g in groups), i) for i, r in enumerate(found)], schema))
    moved = _join_on(rows, known, groups).select("place", "value").mapInArrow(
        _moved_counts([_brackets(r.n, r.q, r.grid) for r in found]), "place int, value double, cnt long")
    return moved.groupBy("place", "value").agg(F.sum("cnt").alias("cnt")).join(known, "place").select(*groups, "value", "cnt")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float] | Column, groups: Sequence[str] = (),
                    values_per_bucket: int = VALUES_PER_BUCKET) -> DataFrame:
    """Exact, linearly interpolated quantiles per group: ``(groups..., q, n, value)``.

    With the n present values sorted as x0..x(n-1), h = q (n - 1) and the value is
    x[floor h] + (h - floor h)(x[ceil h] - x[floor h]). Groups with no present value
    give no rows. ``probs`` is a list of probabilities, or an array Column evaluated
    per group over the group's ``n`` (for depths that depend on the group's size).
    """
    rows = df.where(present(df, value)).select(*[col(g) for g in groups], col(value).cast("double").alias("value"))
    wanted = probs if isinstance(probs, Column) else F.array(*[F.lit(float(p)) for p in probs])
    return exact_quantiles_of_counts(_lumped(rows, wanted, groups), wanted, groups, values_per_bucket)


def exact_quantiles_of_counts(vc: DataFrame, probs: Column,
                              groups: Sequence[str] = (),
                              values_per_bucket: int = VALUES_PER_BUCKET) -> DataFrame:
    """As :func:`exact_quantiles`, from ``(groups..., value, cnt)``."""
    vc = write_new_table(vc, "value_counts")
    bucketed = _bucketed(vc, values_per_bucket)
    offsets = _offsets(bucketed, groups)
    sizes = offsets.groupBy(*groups).agg(F.sum("btotal").alias("n"))
    h = (F.col("q") * (F.col("n") - F.lit(1)))
    requests = (sizes.select(*groups, "n", F.explode(probs).alias("q"))
                .withColumn("lo", F.floor(h).cast("long"))
                .withColumn("hi", F.ceil(h).cast("long"))
                .withColumn("frac", h - F.floor(h)))
    ranks = requests.select(*groups, F.col("lo").alias("r")).unionByName(
        requests.select(*groups, F.col("hi").alias("r"))).distinct()
    # Which bucket holds each requested rank: a join of two small tables.
    located = _join_on(ranks, offsets, groups,
                       extra=(F.col("r") >= F.col("boff")) & (F.col("r") < F.col("boff") + F.col("btotal")))
    located = located.select(*groups, "bucket", "r")
    wanted = located.select(*groups, "bucket").distinct()
    # Running sums only inside the buckets that hold a requested rank.
    needed = _join_on(bucketed, wanted, [*groups, "bucket"], how="left_semi")
    inside = _join_on(_within(needed, groups),
                      offsets.select(*groups, "bucket", "boff"), [*groups, "bucket"])
    inside = inside.withColumn("below", F.col("boff") + F.col("_within"))
    at_rank = _join_on(inside, located, [*groups, "bucket"],
                       extra=(F.col("r") >= F.col("below")) & (F.col("r") < F.col("below") + F.col("cnt")))
    at_rank = at_rank.select(*groups, "r", F.col("value").alias("v"))
    lo = at_rank.select(*groups, F.col("r").alias("lo"), F.col("v").alias("v_lo"))
    hi = at_rank.select(*groups, F.col("r").alias("hi"), F.col("v").alias("v_hi"))
    out = _join_on(_join_on(requests, lo, [*groups, "lo"]), hi, [*groups, "hi"])
    return out.select(
        *groups, "q", "n",
        (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
    )
