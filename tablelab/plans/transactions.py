"""Jobs over delivered transaction records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.missing import missing
from tablelab.operators import distributions, profile, relational
from tablelab.sources.storage import write_new_table
from tablelab.sources.tables import read_table

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
PERCENTILES = [round(i / 100, 2) for i in range(1, 100)]


def txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_txns")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.latest_per_key(txns(spark, data_dir), ("parcelid", "logerror"))


def latest_txn_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.latest_txn_per_parcel(txns(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(txns(spark, data_dir), "logerror", 10)


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quantiles(txns(spark, data_dir), "logerror", QUANTILES)


def quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quantiles_approx(txns(spark, data_dir), "logerror", PERCENTILES, 1e-4)


def checked(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every record once, with the ``reason`` why it cannot be used, null if it can.

    Replays are identical rows, so one ``dropDuplicates`` on id keeps one copy;
    the parcel check is a left join against the distinct parcel ids (map-side
    combined before the shuffle) - no record can match twice.
    """
    once = records.dropDuplicates(["id"])
    known = parcels.select("parcelid").distinct().withColumn("_known", F.lit(True))
    reason = (F.when(missing(once, "logerror"), F.lit("missing_logerror"))
              .when(F.col("_known").isNull(), F.lit("unknown_parcel")))
    return once.join(known, on="parcelid", how="left").select("id", "parcelid", "logerror", "transactiondate", reason.alias("reason"))


def validate_txns_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The valid records, and the others with a reason each, read back from one table
    with a folder for each outcome. Either may be empty."""
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    records = checked(txns(spark, data_dir), read_table(spark, data_dir, "parcels")).withColumn("outcome", outcome)
    written = write_new_table(records, "validated_txns", "outcome")
    return (written.where("outcome = 'valid'").drop("outcome", "reason"),
            written.where("outcome = 'quarantine'").drop("outcome"))


def validate_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid, deduplicated transaction records (the quarantine is written beside them)."""
    return validate_txns_tables(spark, data_dir)[0]


# Reference SQL (DuckDB) over the tables registered as views under their names.
_LOGERROR = "CASE WHEN isnan(logerror) THEN NULL ELSE logerror END"

LATEST_PER_KEY_SQL = f"""
SELECT parcelid, {_LOGERROR} AS logerror, max(transactiondate) AS transactiondate
FROM parcel_txns GROUP BY ALL
"""

TXN_STREAM_LATEST_SQL = f"""
SELECT parcelid, {_LOGERROR} AS logerror, max(transactiondate) AS transactiondate,
       count(DISTINCT id) AS n_txns
FROM parcel_txns GROUP BY ALL
"""

HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_LOGERROR} AS x FROM parcel_txns),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(9, floor((x - lo) / ((hi - lo) / 10)))::INT AS bin FROM v, r WHERE x IS NOT NULL)
SELECT g.bin::INT AS bin, lo + g.bin * (hi - lo) / 10 AS lower, lo + (g.bin + 1) * (hi - lo) / 10 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM range(10) g(bin), r
"""

QUANTILES_SQL = f"""
SELECT unnest([0.01, 0.25, 0.5, 0.75, 0.99]) AS q,
       unnest(quantile_cont(x, [0.01, 0.25, 0.5, 0.75, 0.99])) AS value
FROM (SELECT {_LOGERROR} AS x FROM parcel_txns WHERE {_LOGERROR} IS NOT NULL)
"""

VALIDATE_TXNS_SQL = f"""
SELECT DISTINCT t.id, t.parcelid, t.logerror, t.transactiondate
FROM parcel_txns t
WHERE t.logerror IS NOT NULL AND NOT isnan(t.logerror)
  AND t.parcelid IN (SELECT parcelid FROM parcels)
"""
