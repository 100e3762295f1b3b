"""Shopper jobs: outlier removal, encoding, splits, scaling and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.missing import col
from tablelab.operators import cleaning, distributions, features, profile, segmentation, stats
from tablelab.operators.clustering import centres_frame, kmeans_fit, nearest_centre, read_centres
from tablelab.operators.features import AffineScaler, holdout_sizes, indicator, train_sizes
from tablelab.operators.relational import sample_n as sample_rows
from tablelab.sources.keyed import by_key_ranges
from tablelab.sources.storage import new_table_path, write_new_table, write_table, write_with
from tablelab.sources.tables import read_table

MEASURES = ["age", "annual_income", "spending_score"]
OUTLIER_COLUMNS = ["age", "spending_score", "annual_income"]
SEGMENT_FEATURES = ["age", "annual_income"]


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def with_is_male(df: DataFrame) -> DataFrame:
    """is_male = 1 where gender is exactly 'Male' (case and spaces count), else 0."""
    return df.withColumn("is_male", indicator(col("gender"), "Male")).drop("gender")


def prepare_customers(df: DataFrame, seed: int = 123, k: float = 1.5) -> tuple[DataFrame, AffineScaler]:
    """Outliers out (each column its own fences), is_male, 60/20/20 split, min-max
    scaling fitted on train. Returns the rows and the fitted scaler."""
    kept = cleaning.remove_outliers(df, OUTLIER_COLUMNS, k)
    encoded = with_is_male(kept)
    split = features.hash_split(encoded, lambda n: train_sizes(n, 0.8, 0.75), seed)
    scaled_cols = [*MEASURES, "is_male"]
    scaler = features.fit_minmax(split.where(F.col("split") == "train"), scaled_cols)
    out = scaler.transform(split, suffix="_scaled")
    return out.select("customer_id", "split", *scaled_cols, *[f"{c}_scaled" for c in scaled_cols]), scaler


def wrangle_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared shoppers; the fitted minimum and range of each column are written beside them."""
    rows, scaler = prepare_customers(shoppers(spark, data_dir))
    return write_with(rows, "wrangle_customers", scaler=lambda _: scaler.to_frame(spark, "minimum", "range"))


def split_features_target(df: DataFrame, target: str = "spending_score", seed: int = 13) -> DataFrame:
    """The rows with is_male encoded and the part each belongs to."""
    encoded = with_is_male(df)
    split = features.hash_split(encoded, lambda n: holdout_sizes(n, 0.2, 0.3), seed)
    return split.select("customer_id", "split", "age", "annual_income", "is_male", target)


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers of all parts; the number of rows of each part is written beside them."""
    return write_with(split_features_target(shoppers(spark, data_dir)), "split_customers", sizes=features.part_sizes)


def scaled_customers(df: DataFrame) -> tuple[DataFrame, AffineScaler]:
    """The split shoppers min-max scaled by their train part, and the fitted scaler."""
    rows = split_features_target(df)
    columns = ["age", "annual_income", "is_male", "spending_score"]
    scaler = features.fit_minmax(rows.where(F.col("split") == "train"), columns)
    return scaler.transform(rows, suffix="_scaled"), scaler


def scale_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled shoppers of all parts; the fitted minimum and range of each column are written beside them."""
    rows, scaler = scaled_customers(shoppers(spark, data_dir))
    return write_with(rows, "scale_customers", scaler=lambda _: scaler.to_frame(spark, "minimum", "range"))


def segment_shoppers(df: DataFrame, k: int = 3, seed: int = 0) -> segmentation.Segmentation:
    return segmentation.segment(df, SEGMENT_FEATURES, k=k, standardise=True, seed=seed)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper's segment; the segments' centres and inertia are written beside the rows."""
    seg = segment_shoppers(shoppers(spark, data_dir))
    rows = seg.rows.select("customer_id", "age", "annual_income", "age_scaled", "annual_income_scaled",
                           "cluster", "cluster_label")
    return write_with(rows, "segment_customers", centres=lambda _: seg.centres())


def place_new_customers(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """The nearest of the written ``centres``, by age and income, for prepared shoppers."""
    names = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    return rows.withColumn("cluster", nearest_centre(names, read_centres(centres, names)))


def segment_new_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find segments among the shoppers of the train part, and place those of all parts in them.

    The fitted scaler and centres are written first; new shoppers are scaled and
    placed with these tables alone, so they can arrive later.
    """
    prepared, scaler = prepare_customers(shoppers(spark, data_dir))
    names = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    rows = write_new_table(prepared, "prepared_customers")
    fit = kmeans_fit(rows.where("split = 'train'"), names, k)
    folder = new_table_path(spark, "segment_new_customers")
    fitted = write_table(scaler.to_frame(spark, "minimum", "range"), f"{folder}/scaler")
    centres = write_table(centres_frame(fit, spark), f"{folder}/centres")
    scaled = features.read_scaler(fitted).transform(rows.select("customer_id", "split", *MEASURES, "is_male"), suffix="_scaled")
    return write_table(place_new_customers(scaled, centres).select("customer_id", "split", *SEGMENT_FEATURES, *names, "cluster"), f"{folder}/rows")


def compare_scaling(df: DataFrame, k: int = 3) -> DataFrame:
    """Rows and raw means of every pair of a cluster found on raw values and one found on standardised values."""
    scaled = segment_shoppers(df, k)
    raw = kmeans_fit(scaled.rows, SEGMENT_FEATURES, k)
    found = (scaled.rows.select(raw.assign().alias("raw_cluster"), F.col("cluster").alias("scaled_cluster"), *SEGMENT_FEATURES)
             .groupBy("raw_cluster", "scaled_cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in SEGMENT_FEATURES]))
    pairs = df.sparkSession.createDataFrame([(i, j) for i in range(k) for j in range(k)], "raw_cluster int, scaled_cluster int")
    return pairs.join(found, ["raw_cluster", "scaled_cluster"], "left").fillna(0, ["n"])


def scaling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far standardising age and income changes which shoppers are grouped together."""
    return compare_scaling(shoppers(spark, data_dir))


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segment_shoppers(shoppers(spark, data_dir))
    return seg.profile().select("cluster", "n", "age_scaled", "annual_income_scaled", "age", "annual_income")


def elbow_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.elbow_table(shoppers(spark, data_dir), SEGMENT_FEATURES, standardise=True)


def assign_multi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.assignments_by_k(shoppers(spark, data_dir), "customer_id", SEGMENT_FEATURES)


def histogram_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histograms(shoppers(spark, data_dir), MEASURES, bins=20)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(shoppers(spark, data_dir), MEASURES)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.iqr_table(shoppers(spark, data_dir), MEASURES, 1.5).drop("median")


def letter_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.letter_values_long(shoppers(spark, data_dir), MEASURES, "gender").select(
        "measurement", "gender", "level", "lower", "upper", "n")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(shoppers(spark, data_dir), "gender")


def freq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.freq_table(shoppers(spark, data_dir), "gender")


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_means(shoppers(spark, data_dir), "gender", MEASURES)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    df = shoppers(spark, data_dir).withColumn("is_male", indicator(col("gender"), "Male"))
    return stats.mann_whitney(df, "annual_income", "is_male")


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 raw shopper records; repeated records are separate candidates."""
    return sample_rows(shoppers(spark, data_dir), 15, seed=0)


def keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shoppers, in ranges of customer_id."""
    return by_key_ranges(read_table(spark, data_dir, "shoppers"), "customer_id")


# Reference SQL (DuckDB) over the tables registered as views under their names.
KEYED_TABLE_SQL = "SELECT * FROM shoppers"


def _hist_sql(table: str, column: str, bins: int) -> str:
    return f"""
SELECT '{column}' AS column_name, g.bin::INT AS bin, lo + g.bin * (hi - lo) / {bins} AS lower,
       lo + (g.bin + 1) * (hi - lo) / {bins} AS upper,
       (SELECT count(*) FROM {table} t WHERE t.{column} IS NOT NULL
          AND least({bins - 1}, floor((t.{column} - lo) / ((hi - lo) / {bins}))) = g.bin) AS n
FROM range({bins}) g(bin),
     (SELECT CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END::DOUBLE AS lo,
             CASE WHEN min({column}) = max({column}) THEN max({column}) + 0.5 ELSE max({column}) END::DOUBLE AS hi
      FROM {table})
"""


HISTOGRAM_ALL_SQL = "\nUNION ALL\n".join(_hist_sql("shoppers", c, 20) for c in MEASURES)

IQR_BOUNDS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM shoppers)""" for c in MEASURES)

BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c}) AS n, q1, med AS median, q3, q3 - q1 AS iqr,
       min({c}) FILTER (WHERE {c} >= q1 - 1.5 * (q3 - q1))::DOUBLE AS whisker_low,
       max({c}) FILTER (WHERE {c} <= q3 + 1.5 * (q3 - q1))::DOUBLE AS whisker_high,
       count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM shoppers, (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med,
                       quantile_cont({c}, 0.75) AS q3 FROM shoppers)
GROUP BY q1, med, q3""" for c in MEASURES)

DISTINCT_VALUES_SQL = "SELECT DISTINCT gender FROM shoppers"

FREQ_TABLE_SQL = """
SELECT gender, count(*) AS n,
       round_even(100.0 * count(*) / (SELECT count(gender) FROM shoppers), 2) AS percent
FROM shoppers WHERE gender IS NOT NULL GROUP BY gender
"""

GROUP_MEANS_SQL = """
SELECT gender, false AS is_total, avg(age) AS mean_age, avg(annual_income) AS mean_annual_income,
       avg(spending_score) AS mean_spending_score
FROM shoppers WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT NULL, true, avg(age), avg(annual_income), avg(spending_score) FROM shoppers
"""


def _letter_values_long_sql() -> str:
    from tablelab.plans.parcels import letter_values_sql

    longf = " UNION ALL ".join(f"SELECT '{c}' AS measurement, gender, {c}::DOUBLE AS value FROM shoppers "
                               f"WHERE gender IS NOT NULL" for c in MEASURES)
    return letter_values_sql(f"({longf})", "value", ["measurement", "gender"])


LETTER_VALUES_LONG_SQL = _letter_values_long_sql()
