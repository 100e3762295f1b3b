"""Exploration reports over the property train part.

Each report returns a dict of named builders of bounded DataFrames (frequency
tables, summaries, histogram and box numbers, tests, chart tables). :func:`stack`
builds and writes the tables concurrently - they are independent jobs, so a
cluster runs many at once instead of idling through one small job at a time -
and reads them back as one long table, ``(table, key, measure, value)``, so a
whole report can be written or compared as one result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.missing import col
from tablelab.operators import distributions, profile, stats
from tablelab.operators.relational import rename_columns
from tablelab.plans.properties import split_properties
from tablelab.sources.storage import new_table_path, write_new_table

# Report tables built and written at the same time.
CONCURRENT_TABLES = 8

Builder = Callable[[], DataFrame]

CLASS = "county"
TARGET = "logerror"
QUANT_VARS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt",
              "lotsizesquarefeet", "yearbuilt"]
CAT_VARS = ["county", "heatingorsystemdesc"]
# Binary flags of the train part, as SQL conditions.
FLAGS = {"many_baths": "bathroomcnt > 4", "many_beds": "bedroomcnt > 3"}


def with_flags(df: DataFrame, flags: Mapping[str, str] = FLAGS) -> DataFrame:
    return df.withColumns({name: F.expr(cond).cast("int") for name, cond in flags.items()})


def univariate(train: DataFrame, cat_vars: Sequence[str], quant_vars: Sequence[str]) -> dict[str, Builder]:
    """Frequencies of each categorical variable; summary, histogram and box numbers of all quantitative ones."""
    out: dict[str, Builder] = {f"freq:{c}": lambda c=c: profile.freq_table(train, c) for c in cat_vars}
    out["summary"] = lambda: profile.describe(train, list(quant_vars))
    out["histogram"] = lambda: distributions.histograms(train, list(quant_vars), bins=20)
    out["box"] = lambda: distributions.box_stats(train, list(quant_vars))
    return out


def _by_flag(train: DataFrame, flags: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` once for each flag, with the flag's name and its value there."""
    named = F.array(*[F.struct(F.lit(f).alias("flag"), col(f).alias("value")) for f in flags])
    return train.select(*map(col, keep), F.explode(named).alias("f")).select(*map(col, keep), "f.*")


def _by_measure(train: DataFrame, quant_vars: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row for each row and measure, with ``_row``, a hash of the whole row, by which rows are drawn at random."""
    keyed = train.withColumn("_row", F.xxhash64(*map(col, train.columns)))
    return rename_columns(profile.long_values(keyed, quant_vars, keep=["_row", *keep]), {"column_name": "measurement"})


def bivariate(train: DataFrame, cls: str, target: str, flags: Sequence[str],
              quant_vars: Sequence[str]) -> dict[str, Builder]:
    """All flags, and all measures, against the class and the target.

    Each table covers every flag or measure in one pass, however many there are.
    """
    flagged = _by_flag(train, flags, [cls, target])
    measured = _by_measure(train, quant_vars, [cls, target])
    present_class = measured.where(col(cls).isNotNull())
    cells = lambda: stats.contingency_cells(flagged, "value", cls, ["flag"])

    def rates() -> DataFrame:
        """Mean of each flag per class with a 95% interval, and over all classes."""
        of = lambda *by: flagged.where(col(cls).isNotNull()).groupBy("flag", *by).agg(
            F.count("value").alias("n"), F.avg("value").alias("rate"), F.stddev_samp("value").alias("s"))
        half = 1.96 * F.col("s") / F.sqrt(F.col("n").cast("double"))
        overall = of().select("flag", F.col("rate").alias("overall_rate"))
        return of(cls).join(overall, "flag").select("flag", cls, "n", "rate", (F.col("rate") - half).alias("ci_low"), (F.col("rate") + half).alias("ci_high"), "overall_rate")

    return {
        "flag_cells": lambda: cells().select("flag", F.col("value").cast("string").alias("value"), cls, "observed", "expected"),
        "flag_chi2": lambda: stats.chi2_from_cells(cells(), "value", cls, ["flag"]),
        "flag_mann_whitney": lambda: stats.u_tests(flagged, target, "value", ["flag"]),
        "flag_rates": rates,
        "means": lambda: profile.group_means(train, cls, [*quant_vars, target]),
        "summaries": lambda: profile.summaries(present_class.select("measurement", cls, "value"), ["measurement", cls]),
        "spearman": lambda: stats.spearman(measured, "value", target, ["measurement"]),
        "letter_values": lambda: distributions.letter_values(present_class, "value", ["measurement", cls]),
        "swarm": lambda: distributions.swarm_points(measured, "value", ["measurement", cls], "_row"),
        "scatter": lambda: distributions.pair_grid(train, quant_vars, cls, bins=20, against=target),
    }


def multivariate(train: DataFrame, cls: str, flag: str, quant_vars: Sequence[str]) -> dict[str, Builder]:
    """Distributions of all measures by class, and by class and flag together."""
    return {
        "swarm": lambda: distributions.swarm_points(_by_measure(train, quant_vars, [cls, flag]), "value", ["measurement", cls, flag], "_row"),
        "density": lambda: distributions.density_by_group(train, list(quant_vars), cls),
        "density_by_flag": lambda: distributions.density_by_group(train, list(quant_vars), [cls, flag]),
        "pairs": lambda: distributions.pair_grid(train, list(quant_vars), cls, bins=10),
        "letter_values_long": lambda: distributions.letter_values_long(train, list(quant_vars), cls),
    }


def stack_one(name: str, df: DataFrame) -> DataFrame:
    """One table as ``(table, key, measure, value)``: text and integer columns form the
    key (``name=value`` joined by ``|``); floating and count columns become measures."""
    measures = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.LongType)) and not f.name.startswith("_")]
    keys = [c for c in df.columns if c not in measures and not c.startswith("_")]
    key = (F.concat_ws("|", *[F.concat(F.lit(f"{k}="), F.coalesce(col(k).cast("string"), F.lit("null")))
                              for k in keys]) if keys else F.lit(""))
    if not measures:
        return df.select(F.lit(name).alias("table"), key.alias("key"), F.lit("rows").alias("measure"),
                         F.lit(1.0).alias("value"))
    wide = df.select(key.alias("key"), *[col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(["key"], measures, "measure", "value").select(
        F.lit(name).alias("table"), "key", "measure", "value")


def stack(tables: Mapping[str, Builder], spark: SparkSession,
          concurrency: int = CONCURRENT_TABLES) -> DataFrame:
    """All tables of a report as one long table. Each table is built and written to
    its own folder under one report folder, several at a time, so every plan stays
    short; the report is the folder read back."""
    root = new_table_path(spark, "report")

    def write(i: int, name: str, build: Builder) -> None:
        stack_one(name, build()).write.mode("errorifexists").parquet(f"{root}/part={i:04d}")

    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(tables)))) as pool:
        done = [pool.submit(write, i, name, build) for i, (name, build) in enumerate(tables.items())]
        for d in done:
            d.result()
    return spark.read.parquet(root).drop("part")


def property_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train part with its flags, written once so every report table starts
    from a short scan."""
    split = split_properties(spark, data_dir)
    train = with_flags(split.where(F.col("split") == "train").drop("split"))
    return write_new_table(train, "property_train")


def univariate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack(univariate(property_train(spark, data_dir), CAT_VARS, [*QUANT_VARS, TARGET]), spark)


def bivariate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack(bivariate(property_train(spark, data_dir), CLASS, TARGET, list(FLAGS), QUANT_VARS), spark)


def multivariate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack(multivariate(property_train(spark, data_dir), CLASS, "many_baths", QUANT_VARS), spark)


def explore_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split, and run all three reports on the train part."""
    train = property_train(spark, data_dir)
    tables: dict[str, Builder] = {}
    for prefix, part in (("univariate", univariate(train, CAT_VARS, [*QUANT_VARS, TARGET])),
                         ("bivariate", bivariate(train, CLASS, TARGET, list(FLAGS), QUANT_VARS)),
                         ("multivariate", multivariate(train, CLASS, "many_baths", QUANT_VARS))):
        tables.update({f"{prefix}/{k}": v for k, v in part.items()})
    return stack(tables, spark)
