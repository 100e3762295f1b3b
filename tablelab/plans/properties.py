"""Property records: acquisition, cleaning, splitting and scaling.

Acquisition builds the denormalised table - located parcels joined to the
latest date of each (parcel, logerror) group of their transactions and to the
descriptions of seven code lookups - as one plan: transactions are aggregated
(map-side combined) before the shuffle join on ``parcelid``, and each lookup is
broadcast once its size is proven small.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.missing import col, nan_to_null, nan_to_null_col
from tablelab.operators.cleaning import drop_incomplete, fill_constants, handle_missing, present_counts
from tablelab.operators.features import AffineScaler, fit_minmax, hash_split, holdout_sizes, numeric_double_columns, part_sizes
from tablelab.operators.relational import (
    filter_caps, filter_in, filter_not_missing, join_lookups, latest_per_key, recode,
    remove_columns,
)
from tablelab.sources.schemas import LOOKUPS, PARCEL_COLUMNS
from tablelab.sources.sql_query import read_query
from tablelab.sources.storage import write_new_table, write_with
from tablelab.sources.tables import read_lookups, read_table

# Land-use codes kept as single-unit residential.
SINGLE_UNIT_LAND_USE = [261, 262, 263, 264, 266, 268, 273, 276, 279]
# County names by FIPS code; any other or missing code is labelled Ventura.
COUNTY_BY_FIPS = {6037: "Los_Angeles", 6059: "Orange"}
DEFAULT_COUNTY = "Ventura"
# Columns the cleaning drops after labelling the county.
CLEANING_DROPS = [
    "id", "calculatedbathnbr", "finishedsquarefeet12", "fullbathcnt", "heatingorsystemtypeid",
    "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc",
    "censustractandblock", "propertylandusedesc",
]
# Fill values for the remaining gaps (medians and defaults of the original analysis).
CLEANING_FILLS = {"unitcnt": 1, "heatingorsystemdesc": "None", "lotsizesquarefeet": 7313,
                  "buildingqualitytypeid": 6.0}
VALUE_CAP = {"taxvaluedollarcnt": 5_000_000}
AREA_CAP = {"calculatedfinishedsquarefeet": 8000}

PARCEL_NAMES = [n for n, _ in PARCEL_COLUMNS]
ACQUIRED_COLUMNS = PARCEL_NAMES + ["logerror", "transactiondate"] + [d for _, _, d in LOOKUPS]


def county(fips_column: str = "fips") -> F.Column:
    return recode(col(fips_column), COUNTY_BY_FIPS, DEFAULT_COUNTY)


def build_properties(parcels: DataFrame, txns: DataFrame, lookups: Mapping[str, DataFrame],
                     keys: Sequence[str] = ("parcelid", "logerror")) -> DataFrame:
    """The denormalised property table (lazy).

    Located parcels (latitude and longitude present) inner-join the latest date of
    each ``keys`` group of their transactions, so a parcel listed twice appears
    twice and transactions of unknown parcels vanish; each lookup adds its
    description by id without multiplying rows. NaN becomes null throughout.
    """
    located = filter_not_missing(nan_to_null(parcels), ["latitude", "longitude"])
    latest = latest_per_key(txns, keys)
    joined = located.join(latest, on="parcelid", how="inner")
    described = join_lookups(joined, [(lookups[t], k, d) for t, k, d in LOOKUPS])
    return described.select(*[col(c) for c in ACQUIRED_COLUMNS])


def read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    return (read_table(spark, data_dir, "parcels"), read_table(spark, data_dir, "parcel_txns"),
            read_lookups(spark, data_dir))


def acquire_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalised property table and write it as a table."""
    return write_new_table(build_properties(*read_sources(spark, data_dir)), "acquire_properties")


def single_unit(properties: DataFrame) -> DataFrame:
    return filter_in(properties, "propertylandusetypeid", SINGLE_UNIT_LAND_USE)


def with_rooms(homes: DataFrame) -> DataFrame:
    beds, baths, units, area = (nan_to_null_col(homes, c) for c in ("bedroomcnt", "bathroomcnt", "unitcnt", "calculatedfinishedsquarefeet"))
    return homes.where((beds > 0) & (baths > 0) & ((units <= 1) | units.isNull()) & (area > 350))


def residential(properties: DataFrame) -> DataFrame:
    """Single-unit homes: the land-use allow-list and the room, unit and area rules.

    They only concern the parcel, so on a lazy :func:`build_properties` they run
    before its joins."""
    return with_rooms(single_unit(nan_to_null(properties)))


def finishing_steps(homes: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.7,
                    area_cap: bool = False) -> Iterator[DataFrame]:
    """The table after each step that follows :func:`residential`.

    Drop sparse columns then sparse rows (thresholds measured on these rows - the one
    early action); county label; drops; fills; value cap (and the optional area
    cap); complete rows only.
    """
    df = handle_missing(homes, prop_required_column, prop_required_row)
    needed = ["fips", *CLEANING_DROPS, *CLEANING_FILLS, *VALUE_CAP] + (list(AREA_CAP) if area_cap else [])
    lost = [c for c in dict.fromkeys(needed) if c not in df.columns]
    if lost:
        raise ValueError(f"the sparsity step dropped columns later steps need: {', '.join(lost)}")
    yield df
    yield (df := df.withColumn("county", county("fips")))
    yield (df := remove_columns(df, CLEANING_DROPS))
    yield (df := fill_constants(df, CLEANING_FILLS))
    yield (df := filter_caps(df, VALUE_CAP | (AREA_CAP if area_cap else {})))
    yield drop_incomplete(df)


def finished(homes: DataFrame, *options: float | bool) -> DataFrame:
    """Complete rows of what :func:`residential` returned, after all :func:`finishing_steps`."""
    *_, cleaned = finishing_steps(homes, *options)
    return cleaned


def wrangle(properties: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.7,
            area_cap: bool = False) -> DataFrame:
    """Clean the denormalised table into complete single-unit residential rows."""
    return finished(residential(properties), prop_required_column, prop_required_row, area_cap)


def missing_by_step(properties: DataFrame) -> DataFrame:
    """``(step, n_rows, column_name, n_missing)`` for every column left after each cleaning step; step 0 is the input.

    Every step counts NaN as missing itself. Turning it into null first would repeat
    that test wherever a later step reads the column, in code too long to be compiled."""
    homes = single_unit(properties)
    rooms = with_rooms(homes)
    found = []
    for step, df in enumerate([properties, homes, rooms, *finishing_steps(rooms)]):
        rows, present = present_counts(df)
        found += [(step, rows, name, rows - n) for name, n in present.items()]
    return properties.sparkSession.createDataFrame(found, "step int, n_rows long, column_name string, n_missing long")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of the cleaning costs: rows, columns and missing values left after it.

    Missing values per column after each step are written beside the rows."""
    columns = write_new_table(missing_by_step(acquire_properties(spark, data_dir)), "missing_by_step")
    steps = columns.groupBy("step").agg(
        F.first("n_rows").alias("n_rows"), F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.count_if(F.col("n_missing") > 0).cast("int").alias("columns_with_missing"), F.sum("n_missing").alias("missing_values"))
    return write_with(steps, "cleaning_audit", columns=lambda _: columns)


def wrangle_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquire and clean the property table; the cleaned table is written.

    Only the joined rows of single-unit homes are written in between, for the
    sparsity step reads them twice. The rules for homes only concern the parcel and
    come first: after the joins, they would make the joins' code too long to be compiled."""
    parcels, txns, lookups = read_sources(spark, data_dir)
    homes = write_new_table(build_properties(with_rooms(single_unit(parcels)), txns, lookups), "single_unit_homes")
    return write_new_table(finished(homes), "wrangle_properties")


def jdbc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acquisition as one SQL query over the folder's tables, its result written
    as a table. The same query text runs in a database through
    :func:`tablelab.sources.sql_query.read_query` with a JDBC URL."""
    parcels, txns, lookups = read_sources(spark, data_dir)
    return write_new_table(read_query(spark, ACQUIRE_PROPERTIES_SQL, {"parcels": parcels, "parcel_txns": txns, **lookups}), "jdbc_query")


def county_summary(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("county").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.avg("logerror").alias("mean_logerror"))


def county_logerror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean logerror per county of the cleaned property table."""
    return county_summary(wrangle_properties(spark, data_dir))


def _nan_free(name: str, dtype_name: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}" if dtype_name == "double" else name


_PARCEL_SELECT = ", ".join(_nan_free(n, t.simpleString()) for n, t in PARCEL_COLUMNS)
_LOOKUP_JOINS = "\n".join(f"LEFT JOIN {t} USING ({k})" for t, k, _ in LOOKUPS)

# Reference SQL (DuckDB) for the denormalised property table.
ACQUIRE_PROPERTIES_SQL = f"""
WITH located AS (
  SELECT {_PARCEL_SELECT} FROM parcels
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
), latest AS (
  SELECT parcelid, CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS logerror,
         max(transactiondate) AS transactiondate
  FROM parcel_txns GROUP BY ALL
)
SELECT {", ".join("p." + n for n in PARCEL_NAMES)}, t.logerror, t.transactiondate,
       {", ".join(d for _, _, d in LOOKUPS)}
FROM located p JOIN latest t ON p.parcelid = t.parcelid
{_LOOKUP_JOINS}
"""

# The columns the sparsity step keeps on the shipped tables; SQL cannot choose
# columns from the data, so the reference SQL names them.
WRANGLE_KEPT_COLUMNS = [
    "id", "parcelid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fullbathcnt",
    "heatingorsystemtypeid", "latitude", "longitude", "lotsizesquarefeet", "propertycountylandusecode",
    "propertylandusetypeid", "propertyzoningdesc", "rawcensustractandblock", "regionidcity",
    "regionidcounty", "regionidzip", "roomcnt", "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt", "assessmentyear", "landtaxvaluedollarcnt", "taxamount", "censustractandblock",
    "logerror", "transactiondate", "heatingorsystemdesc", "propertylandusedesc",
]
WRANGLE_OUTPUT_COLUMNS = [c for c in WRANGLE_KEPT_COLUMNS if c not in CLEANING_DROPS] + ["county"]
_ROW_NEED = round(0.7 * len(WRANGLE_KEPT_COLUMNS))
_FILLED = {"unitcnt": "1.0", "heatingorsystemdesc": "'None'", "lotsizesquarefeet": "7313.0",
           "buildingqualitytypeid": "6.0"}

# Reference SQL (DuckDB) for the cleaned property table.
WRANGLE_PROPERTIES_SQL = f"""
WITH acquired AS ({ACQUIRE_PROPERTIES_SQL}),
ruled AS (
  SELECT * FROM acquired
  WHERE propertylandusetypeid IN ({", ".join(map(str, SINGLE_UNIT_LAND_USE))})
    AND bedroomcnt > 0 AND bathroomcnt > 0 AND (unitcnt <= 1 OR unitcnt IS NULL)
    AND calculatedfinishedsquarefeet > 350
), dense AS (
  SELECT {", ".join(WRANGLE_KEPT_COLUMNS)} FROM ruled
  WHERE ({" + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in WRANGLE_KEPT_COLUMNS)}) >= {_ROW_NEED}
), labelled AS (
  SELECT *, CASE fips WHEN 6037 THEN 'Los_Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END AS county
  FROM dense
), filled AS (
  SELECT {", ".join(f"coalesce({c}, {_FILLED[c]}) AS {c}" if c in _FILLED else c for c in WRANGLE_OUTPUT_COLUMNS)}
  FROM labelled
)
SELECT * FROM filled
WHERE taxvaluedollarcnt < 5000000
  AND {" AND ".join(f"{c} IS NOT NULL" for c in WRANGLE_OUTPUT_COLUMNS)}
"""

# Reference SQL (DuckDB) for rows and mean logerror per county.
COUNTY_LOGERROR_SQL = f"""
SELECT county, count(*) AS n_rows, avg(logerror) AS mean_logerror
FROM ({WRANGLE_PROPERTIES_SQL}) GROUP BY county
"""


def split_cleaned(cleaned: DataFrame, seed: int = 123, stratify: str | None = None) -> DataFrame:
    """test = ceil(0.2 n), validate = ceil(0.3 m) of the rest, train the remainder."""
    return hash_split(cleaned, lambda n: holdout_sizes(n, 0.2, 0.3), seed, stratify=stratify)


def split_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_cleaned(wrangle_properties(spark, data_dir))


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split so that every part has the county mix of the whole; the rows of each part and county are written beside the rows."""
    rows = split_cleaned(wrangle_properties(spark, data_dir), stratify="county")
    return write_with(rows, "split_stratified", sizes=lambda written: part_sizes(written, "split", "county"))


def scale_split(split: DataFrame) -> tuple[DataFrame, AffineScaler]:
    """Min-max scale every numeric column but parcelid, fitted on train; returns the
    scaled rows and the fitted scaler (minimum and range per column)."""
    names = numeric_double_columns(split, exclude=("parcelid",))
    scaler = fit_minmax(split.where(F.col("split") == "train"), names)
    return scaler.transform(split), scaler


def scale_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled rows of all parts; the fitted minimum and range of each column are written beside them."""
    rows, scaler = scale_split(split_properties(spark, data_dir))
    return write_with(rows, "scale_properties", scaler=lambda _: scaler.to_frame(spark, "minimum", "range"))
