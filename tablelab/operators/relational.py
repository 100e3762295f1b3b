"""Projections, filters, reshaping, joins, sorts and samples."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.missing import col, is_numeric_type, missing, nan_to_null, present

# Largest lookup (rows) that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Rename by position (a list of all new names) or by a mapping old -> new."""
    if isinstance(names, Mapping):
        unknown = [c for c in names if c not in df.columns]
        if unknown:
            raise KeyError(f"unknown columns: {unknown}")
        return df.withColumnsRenamed(dict(names))
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def remove_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns; repeated names are fine, unknown names raise (Spark ignores them)."""
    wanted = list(dict.fromkeys(columns))
    unknown = [c for c in wanted if c not in df.columns]
    if unknown:
        raise KeyError(f"cannot drop missing columns: {', '.join(unknown)}")
    return df.select(*[col(c) for c in df.columns if c not in set(wanted)])


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.where(col(column).isin(list(values)))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def filter_not_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is present (not null, not NaN)."""
    return df.where(all_of(present(df, c) for c in columns))


def filter_caps(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Keep rows strictly below each cap; missing values fail."""
    return df.where(all_of(col(c) < F.lit(v) for c, v in caps.items()))


def recode(column: Column, mapping: Mapping, default) -> Column:
    """Map codes to labels; any other code, or null, gets ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(column == F.lit(code), F.lit(label)) if expr is None
                else expr.when(column == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def prefix_label(column: Column, prefix: str) -> Column:
    return F.concat(F.lit(prefix), column.cast("string"))


def melt(df: DataFrame, id_columns: Sequence[str], measures: Sequence[str],
         var_name: str = "measurement", value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and measure, nulls kept."""
    common = T.DoubleType() if all(is_numeric_type(df.schema[m].dataType) for m in measures) else T.StringType()
    cast = df.select(*[col(c) for c in id_columns], *[col(m).cast(common).alias(m) for m in measures])
    return cast.unpivot(list(id_columns), list(measures), var_name, value_name)


def attach_columns(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Place two tables side by side, aligned on a key (full outer join)."""
    return left.join(right, list(key), "full")


def unique_lookup(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key, so a lookup join can never multiply rows."""
    return lookup.where(col(key).isNotNull()).groupBy(col(key)).agg(F.min(col(value)).alias(value))


def sized_broadcasts(tables: Sequence[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """Broadcast hints for the tables proven to hold at most ``max_rows`` rows, by one
    counting job; the others are left to shuffled joins."""
    if not tables:
        return []
    tagged = [t.limit(max_rows + 1).select(F.lit(i).alias("_t")) for i, t in enumerate(tables)]
    counts = {r["_t"]: r["n"] for r in reduce(DataFrame.unionByName, tagged)
              .groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(t) if counts.get(i, 0) <= max_rows else t for i, t in enumerate(tables)]


def join_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join a description per code lookup; null or unknown ids give null.

    Lookups are deduplicated on their key and broadcast when their size is proven
    small (one counting job for all of them), so the wide side is never shuffled
    for them; a lookup over the bound falls back to a shuffled join.
    """
    dims = sized_broadcasts([unique_lookup(t, k, v) for t, k, v in lookups])
    out = df
    for small, (_, key, _) in zip(dims, lookups):
        out = out.join(small, on=key, how="left")
    return out


def latest_per_key(txns: DataFrame, keys: Sequence[str] = ("parcelid", "logerror"),
                   date_column: str = "transactiondate") -> DataFrame:
    """Latest date per key; null (and NaN) key values form their own group.

    A grouped ``max`` is combined map-side, so a hot key costs one partial row per
    task, and replayed rows cannot add rows.
    """
    clean = nan_to_null(txns, [k for k in keys if k in txns.columns])
    return clean.groupBy(*[col(k) for k in keys]).agg(F.max(col(date_column)).alias(date_column))


def latest_txn_per_parcel(txns: DataFrame, key: str = "parcelid", id_column: str = "id",
                          date_column: str = "transactiondate",
                          value_column: str = "logerror") -> DataFrame:
    """One row per parcel: latest date, distinct transaction count and a value dated then.

    The value comes from ``max_by`` over (date, value present), so a present value on
    the latest date wins over a null one. Distinct ids are counted by first
    deduplicating (key, id) - a map-side combinable aggregate - rather than by
    ``countDistinct`` on a single key.
    """
    clean = nan_to_null(txns, [value_column])
    per_id = clean.groupBy(col(key), col(id_column)).agg(
        F.max_by(F.struct(col(date_column).alias("d"), col(value_column).isNotNull().alias("p"),
                          col(value_column).alias("v")),
                 F.struct(col(date_column), col(value_column).isNotNull())).alias("best")
    )
    return per_id.groupBy(col(key)).agg(
        F.max(F.col("best.d")).alias(date_column),
        F.count(F.lit(1)).alias("n_txns"),
        F.max_by(F.col("best.v"), F.struct(F.col("best.d"), F.col("best.p"))).alias(value_column),
    ).select(key, date_column, "n_txns", value_column)


def sort_by(df: DataFrame, column: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """By ``column``, largest first, and then by the ``tie_break`` columns, smallest first; nulls come last."""
    return df.orderBy(F.desc_nulls_last(col(column)), *[F.asc_nulls_last(col(c)) for c in tie_break])


def head_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """First and last n rows in key order, tagged 'head' / 'tail'."""
    head = df.orderBy(F.asc(col(key))).limit(n).select(F.lit("head").alias("position"), "*")
    tail = df.orderBy(F.desc(col(key))).limit(n).select(F.lit("tail").alias("position"), "*")
    return head.unionByName(tail)


# Rows that every task is told to look for.
MAX_SENT = 1_000_000


def sample_n(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly n rows (all if fewer) without replacement, reproducibly.

    Rows are drawn by hashes alone: equal rows are counted and numbered, so each copy
    is a candidate of its own, and the n copies with the smallest seeded hashes win.
    Only then are the winning rows fetched. The result depends on the rows alone, not
    on files or partitions.
    """
    names, chunk = [col(c) for c in df.columns], 100_000
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(int(seed)), *names))

    def first(rows: DataFrame, *keys: Column) -> DataFrame:
        """The n copies that come first, of rows told apart by ``keys``."""
        counted = rows.groupBy("_hash", *keys).agg(F.count(F.lit(1)).alias("_n"))
        chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk))))
        last = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk) - 1
        copies = chunks.withColumn("_copy", F.explode(F.sequence(F.col("_chunk") * chunk, last)))
        return copies.orderBy(F.xxhash64("_hash", "_copy"), "_hash", *keys, "_copy").limit(n)

    winners = first(hashed.select("_hash")).select("_hash").distinct()
    # Different rows may share a hash, so the winners are drawn once more from the rows fetched.
    fetched = hashed.join(F.broadcast(winners) if n <= MAX_SENT else winners, "_hash", "left_semi")
    return first(fetched, *names).select(*names)
