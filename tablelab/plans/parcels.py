"""Jobs over the raw parcel records: profiles, cleaning steps, tests and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.missing import col, nan_to_null
from tablelab.operators import cleaning, distributions, features, profile, relational, stats
from tablelab.plans.properties import county
from tablelab.sources.csvio import read_csv, write_csv
from tablelab.sources.schemas import PARCEL_COLUMNS, SCHEMAS
from tablelab.sources.storage import new_table_path
from tablelab.sources.tables import read_table

OUTLIER_COLUMNS = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet"]
MEDIAN_COLUMNS = ["lotsizesquarefeet", "buildingqualitytypeid"]


def parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcels")


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel record beside its parcel's latest transaction; rows without a partner stay."""
    records = parcels(spark, data_dir)
    latest = relational.latest_txn_per_parcel(read_table(spark, data_dir, "parcel_txns"))
    return relational.attach_columns(records, latest, ["parcelid"]).select(*records.columns, "transactiondate", "n_txns", "logerror")


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(parcels(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(parcels(spark, data_dir))


def describe_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_by(parcels(spark, data_dir), "taxvaluedollarcnt", "fips")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(parcels(spark, data_dir), "propertylandusetypeid")


def value_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts_all(parcels(spark, data_dir), exclude=("id", "parcelid"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(parcels(spark, data_dir))


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_column(parcels(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_row(parcels(spark, data_dir))


def missing_zero_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_zero_table(parcels(spark, data_dir))


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_missing_columns(parcels(spark, data_dir), 40)


def distinct_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_count_approx(parcels(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.crosstab(parcels(spark, data_dir), "fips", "propertylandusetypeid")


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.handle_missing(nan_to_null(parcels(spark, data_dir)), 0.5, 0.7)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parcels(spark, data_dir).select("id", *MEDIAN_COLUMNS)
    return cleaning.fill_median(df, MEDIAN_COLUMNS)


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_outliers(parcels(spark, data_dir), OUTLIER_COLUMNS, 1.5)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parcels(spark, data_dir).select("id", "fips")
    return features.one_hot(df, "fips")


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.head_tail(parcels(spark, data_dir), "id", 5)


def with_county(df: DataFrame) -> DataFrame:
    return df.withColumn("county", county("fips"))


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = nan_to_null(with_county(parcels(spark, data_dir)).select("county", "taxvaluedollarcnt"))
    lv = distributions.letter_values(df, "taxvaluedollarcnt", ["county"])
    mean = df.agg(F.avg("taxvaluedollarcnt")).first()[0]
    return lv.withColumn("overall_mean", F.lit(mean).cast("double"))


def bath_flag(df: DataFrame) -> DataFrame:
    """Rows with bathroomcnt present; flag = bathroomcnt > 4."""
    clean = nan_to_null(df, ["bathroomcnt"]).where(col("bathroomcnt").isNotNull())
    return with_county(clean).withColumn("flag", (col("bathroomcnt") > 4).cast("int"))


def chi2_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = stats.contingency_cells(bath_flag(parcels(spark, data_dir)), "flag", "county")
    return cells.select("flag", "county", "observed", "expected")


def chi2_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chi2_test(bath_flag(parcels(spark, data_dir)), "flag", "county")


def spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.spearman(parcels(spark, data_dir), "taxvaluedollarcnt", "calculatedfinishedsquarefeet")


def rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    flag = F.coalesce((col("taxdelinquencyflag") == F.lit("Y")).cast("int"), F.lit(0))
    return distributions.rate_by_class(parcels(spark, data_dir), flag, county("fips"), "county")


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parcels as a CSV folder and read it back with the declared schema."""
    path = new_table_path(spark, "csv_round_trip")
    write_csv(parcels(spark, data_dir), path)
    return read_csv(spark, path, SCHEMAS["parcels"])



# Reference SQL (DuckDB) over the tables registered as views under their names.
def _parcel_missing(name: str, dtype: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if dtype == "double" else f"({name} IS NULL)"


def _per_column_sql(select_for) -> str:
    return "\nUNION ALL\n".join(select_for(i + 1, n, t.simpleString()) for i, (n, t) in enumerate(PARCEL_COLUMNS))


TABLE_INFO_SQL = _per_column_sql(lambda i, n, t: (
    f"SELECT '{n}' AS column_name, {i} AS position, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_parcel_missing(n, t)}) AS non_null, count(*) AS n_rows, "
    f"{len(PARCEL_COLUMNS)} AS n_columns FROM parcels"))

NULL_COUNTS_SQL = _per_column_sql(lambda i, n, t: (
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_parcel_missing(n, t)}) AS n_null FROM parcels"))

NULLS_BY_COLUMN_SQL = _per_column_sql(lambda i, n, t: (
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_parcel_missing(n, t)}) AS number_missing_rows, "
    f"count(*) FILTER (WHERE {_parcel_missing(n, t)}) / count(*) AS percent_rows_missing FROM parcels"))

NULLS_BY_ROW_SQL = f"""
SELECT m AS num_cols_missing, count(*) AS num_rows, m / {len(PARCEL_COLUMNS)} AS pct_cols_missing
FROM (SELECT ({" + ".join(f"CASE WHEN {_parcel_missing(n, t.simpleString())} THEN 1 ELSE 0 END" for n, t in PARCEL_COLUMNS)})::INT AS m
      FROM parcels) GROUP BY m
"""

_ZERO = {"double": "{n} = 0", "int": "{n} = 0", "bigint": "{n} = 0"}
_MZ = _per_column_sql(lambda i, n, t: (
    f"SELECT '{n}' AS column_name, "
    f"count(*) FILTER (WHERE {_ZERO[t].format(n=n) if t in _ZERO else 'false'}) AS zero_values, "
    f"count(*) FILTER (WHERE {_parcel_missing(n, t)}) AS null_count, count(*) AS n_rows, '{t}' AS data_type "
    f"FROM parcels"))
MISSING_ZERO_TABLE_SQL = f"""
WITH c AS ({_MZ})
SELECT column_name, zero_values, null_count, round_even(100.0 * null_count / n_rows, 1) AS pct_null,
       zero_values + null_count AS total_zero_null,
       round_even(100.0 * (zero_values + null_count) / n_rows, 1) AS pct_zero_null, data_type, n_rows,
       {len(PARCEL_COLUMNS)} AS n_columns,
       (SELECT count(*) FROM c WHERE null_count > 0)::INT AS columns_with_nulls
FROM c
"""

TOP_MISSING_COLUMNS_SQL = f"""
SELECT column_name, n_null AS n_missing, rank::INT AS rank FROM (
  SELECT column_name, n_null, row_number() OVER (ORDER BY n_null DESC, column_name) AS rank
  FROM ({NULL_COUNTS_SQL})) WHERE rank <= 40
"""

_NUMERIC = [(n, t.simpleString()) for n, t in PARCEL_COLUMNS if t.simpleString() in ("bigint", "int", "double")]


def _clean(n: str, t: str) -> str:
    return f"CASE WHEN isnan({n}) THEN NULL ELSE {n} END" if t == "double" else f"{n}::DOUBLE"


DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, "
    f"max(v) AS max FROM (SELECT {_clean(n, t)} AS v FROM parcels)" for n, t in _NUMERIC)

DESCRIBE_BY_SQL = """
SELECT fips, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT fips, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS v
      FROM parcels WHERE fips IS NOT NULL)
GROUP BY fips
"""

VALUE_COUNTS_SQL = """
SELECT propertylandusetypeid, count(*) AS n FROM parcels WHERE propertylandusetypeid IS NOT NULL
GROUP BY 1 ORDER BY n DESC, propertylandusetypeid
"""

DISTINCT_COUNT_EXACT_SQL = _per_column_sql(lambda i, n, t: (
    f"SELECT '{n}' AS column_name, count(DISTINCT {n}) FILTER (WHERE NOT {_parcel_missing(n, t)})::DOUBLE "
    f"AS approx_distinct FROM parcels"))

CROSSTAB_SQL = """
WITH b AS (SELECT fips::VARCHAR AS r, propertylandusetypeid::VARCHAR AS c FROM parcels
           WHERE fips IS NOT NULL AND propertylandusetypeid IS NOT NULL),
cells AS (SELECT r.r AS row_value, c.c AS col_value,
                 (SELECT count(*) FROM b WHERE b.r = r.r AND b.c = c.c) AS n
          FROM (SELECT DISTINCT r FROM b) r, (SELECT DISTINCT c FROM b) c)
SELECT * FROM cells
UNION ALL SELECT row_value, 'All', sum(n)::BIGINT FROM cells GROUP BY row_value
UNION ALL SELECT 'All', col_value, sum(n)::BIGINT FROM cells GROUP BY col_value
UNION ALL SELECT 'All', 'All', count(*) FROM b
"""

_HM_COLUMNS = ["id", "parcelid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedbathnbr",
               "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fullbathcnt",
               "heatingorsystemtypeid", "latitude", "longitude", "lotsizesquarefeet",
               "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc",
               "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidzip", "roomcnt", "unitcnt",
               "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear",
               "landtaxvaluedollarcnt", "taxamount", "censustractandblock"]
_TYPES = {n: t.simpleString() for n, t in PARCEL_COLUMNS}
# The columns kept at proportion 0.5 on the shipped tables (SQL cannot choose them).
HANDLE_MISSING_SQL = f"""
SELECT {", ".join(_clean(c, _TYPES[c]) + f" AS {c}" if _TYPES[c] == "double" else c for c in _HM_COLUMNS)}
FROM parcels
WHERE ({" + ".join(f"CASE WHEN {_parcel_missing(c, _TYPES[c])} THEN 0 ELSE 1 END" for c in _HM_COLUMNS)})
      >= {round(0.7 * len(_HM_COLUMNS))}
"""

FILL_MEDIAN_SQL = """
WITH p AS (SELECT id, CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS l,
                  CASE WHEN isnan(buildingqualitytypeid) THEN NULL ELSE buildingqualitytypeid END AS b FROM parcels)
SELECT id, coalesce(l, (SELECT median(l) FROM p)) AS lotsizesquarefeet,
       coalesce(b, (SELECT median(b) FROM p)) AS buildingqualitytypeid FROM p
"""


REMOVE_OUTLIERS_SQL = "SELECT * FROM parcels WHERE " + " AND ".join(
    f"(NOT isnan({c}) AND {c} > (SELECT q1 - 1.5 * (q3 - q1) FROM (SELECT quantile_cont(v, 0.25) AS q1, "
    f"quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM parcels))) "
    f"AND {c} < (SELECT q3 + 1.5 * (q3 - q1) FROM (SELECT quantile_cont(v, 0.25) AS q1, "
    f"quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM parcels))))"
    for c in OUTLIER_COLUMNS)

ONE_HOT_SQL = """
SELECT id, coalesce((fips = 6059)::INT, 0) AS fips_6059, coalesce((fips = 6111)::INT, 0) AS fips_6111 FROM parcels
"""

HEAD_TAIL_SQL = """
(SELECT 'head' AS position, * FROM parcels ORDER BY id LIMIT 5)
UNION ALL (SELECT 'tail' AS position, * FROM parcels ORDER BY id DESC LIMIT 5)
"""

_COUNTY = "CASE fips WHEN 6037 THEN 'Los_Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END"

CHI2_CELLS_SQL = f"""
WITH b AS (SELECT (bathroomcnt > 4)::INT AS flag, {_COUNTY} AS county FROM parcels
           WHERE bathroomcnt IS NOT NULL AND NOT isnan(bathroomcnt)),
cells AS (SELECT f.flag, c.county, (SELECT count(*) FROM b WHERE b.flag = f.flag AND b.county = c.county) AS observed
          FROM (SELECT DISTINCT flag FROM b) f, (SELECT DISTINCT county FROM b) c)
SELECT flag, county, observed,
       (sum(observed) OVER (PARTITION BY flag)) * (sum(observed) OVER (PARTITION BY county))
       / (sum(observed) OVER ())::DOUBLE AS expected
FROM cells
"""

RATE_BY_CLASS_SQL = f"""
SELECT county, count(*) AS n, avg(f) AS rate,
       CASE WHEN count(*) >= 2 THEN avg(f) - 1.96 * stddev_samp(f) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) >= 2 THEN avg(f) + 1.96 * stddev_samp(f) / sqrt(count(*)) END AS ci_high,
       (SELECT avg(coalesce((taxdelinquencyflag = 'Y')::INT, 0)) FROM parcels) AS overall_rate
FROM (SELECT {_COUNTY} AS county, coalesce((taxdelinquencyflag = 'Y')::INT, 0)::DOUBLE AS f FROM parcels)
GROUP BY county
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM parcels"


def letter_values_sql(source: str, value: str, groups: list[str]) -> str:
    """Reference SQL for letter values of ``value`` per ``groups`` over ``source``."""
    g = ", ".join(groups)
    on = " AND ".join(f"a.{x} IS NOT DISTINCT FROM b.{x}" for x in groups)
    return f"""
WITH v AS (SELECT {g}, {value} AS x FROM {source} WHERE {value} IS NOT NULL AND NOT isnan({value})),
r AS (SELECT {g}, x, row_number() OVER (PARTITION BY {g} ORDER BY x) - 1 AS rk,
             count(*) OVER (PARTITION BY {g}) AS n FROM v),
sizes AS (SELECT DISTINCT {g}, n FROM r),
levels AS (SELECT {g}, n, l.l AS level FROM sizes, range(0, 64) l(l)
           WHERE l.l <= greatest(1, floor(log2(n))::INT - 3)),
probs AS (SELECT {g}, n, level, side,
                 CASE WHEN level = 0 THEN 0.5 WHEN side = 0 THEN pow(2, -(level + 1))
                      ELSE 1 - pow(2, -(level + 1)) END AS q
          FROM levels, (SELECT unnest([0, 1]) AS side)),
h AS (SELECT *, q * (n - 1) AS hh FROM probs),
qv AS (SELECT a.*, (SELECT x FROM r b WHERE {on} AND b.rk = floor(a.hh)) AS xlo,
              (SELECT x FROM r b WHERE {on} AND b.rk = ceil(a.hh)) AS xhi FROM h a)
SELECT {g}, level::INT AS level,
       min(xlo + (hh - floor(hh)) * (xhi - xlo)) AS lower, max(xlo + (hh - floor(hh)) * (xhi - xlo)) AS upper,
       any_value(n) AS n
FROM qv GROUP BY {g}, level
"""


LETTER_VALUES_SQL = f"""
SELECT l.*, (SELECT avg(x) FROM (SELECT CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS x
                                 FROM parcels)) AS overall_mean
FROM ({letter_values_sql(f"(SELECT {_COUNTY} AS county, taxvaluedollarcnt FROM parcels)", "taxvaluedollarcnt", ["county"])}) l
"""
