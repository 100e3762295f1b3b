"""Jobs on tables of unusual shape: sorted rows, several files, no bad records, copies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.operators import features, relational, stats
from tablelab.plans import customers, exploration, parcels, transactions
from tablelab.sources.storage import new_table_path
from tablelab.sources.tables import read_table
from tablelab.streaming import txn_latest
from tests.compare import canon
from tests.conftest import data_root


@pytest.fixture
def split_tables(spark):
    """The small tables with the transactions as a folder of part files and only usable records."""
    folder = f"{data_root()}/sf0.001"
    root = new_table_path(spark, "split_tables")
    known = read_table(spark, folder, "parcels")
    txns = read_table(spark, folder, "parcel_txns").where("logerror IS NOT NULL AND NOT isnan(logerror)")
    txns.join(known.select("parcelid").distinct(), "parcelid", "left_semi").select("id", "parcelid", "logerror", "transactiondate").repartition(3).write.parquet(f"{root}/parcel_txns.parquet")
    known.write.parquet(f"{root}/parcels.parquet")
    return root


def test_validation_without_invalid_or_valid_records(spark, split_tables):
    good, bad = transactions.validate_txns_tables(spark, split_tables)
    assert good.count() == read_table(spark, split_tables, "parcel_txns").select("id").distinct().count()
    assert bad.count() == 0
    nothing = read_table(spark, split_tables, "parcel_txns").withColumn("logerror", F.lit(None).cast("double"))
    checked = transactions.checked(nothing, read_table(spark, split_tables, "parcels"))
    assert {r.reason for r in checked.collect()} == {"missing_logerror"}


def test_stream_reads_a_folder_of_part_files(spark, split_tables):
    got = txn_latest.txn_stream_latest(spark, split_tables)
    want = read_table(spark, split_tables, "parcel_txns").groupBy("parcelid", "logerror").agg(F.max("transactiondate"), F.countDistinct("id"))
    assert canon(got.collect()) == canon(want.collect())


def test_sample_depends_on_rows_alone(spark):
    rows = [(i % 40, "a") for i in range(100)]
    one = relational.sample_n(spark.createDataFrame(rows, "k int, t string").repartition(1), 30, seed=4)
    other = relational.sample_n(spark.createDataFrame(rows[::-1], "k int, t string").repartition(7), 30, seed=4)
    assert canon(one.collect()) == canon(other.collect()) and one.count() == 30


def test_split_labels_have_bounded_size(spark):
    df = spark.range(3000)
    made = features.hash_split(df, [("a", 1000), ("b", 1500), ("c", 500)], seed=1, rows_per_bucket=2)
    assert {r["split"]: r["count"] for r in made.groupBy("split").count().collect()} == {"a": 1000, "b": 1500, "c": 500}
    assert made._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") < 10


def test_one_sided_u_test(spark):
    df = spark.createDataFrame([(float(i), int(i > 6)) for i in range(14)], "v double, f int")
    p = {side: stats.mann_whitney(df, "v", "f", side).first().p_value for side in ("two-sided", "greater", "less")}
    assert p["less"] < 0.01 < 0.99 < p["greater"] and p["two-sided"] == pytest.approx(2 * p["less"])


def test_scaled_nan_is_missing(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "x double")
    assert [r.x for r in features.fit_standard(df, ["x"]).transform(df).collect()] == [-1.0, 1.0, None, None]


def test_parcels_beside_their_transactions(spark):
    folder = f"{data_root()}/odd"
    rows = parcels.attach_columns(spark, folder).toPandas()
    left = read_table(spark, folder, "parcels").toPandas()
    right = set(read_table(spark, folder, "parcel_txns").toPandas().parcelid)
    assert sorted(rows.id.dropna()) == sorted(left.id)
    assert set(rows.parcelid) == set(left.parcelid) | right
    assert rows.id.isna().sum() == len(right - set(left.parcelid))
    assert set(rows[rows.n_txns.notna()].parcelid) == right


def test_scaled_shoppers(spark):
    rows, scaler = customers.scaled_customers(read_table(spark, f"{data_root()}/sf0.01", "shoppers"))
    train = rows.where("split = 'train'").toPandas()
    for c in ("age", "annual_income", "is_male", "spending_score"):
        assert (train[f"{c}_scaled"].min(), train[f"{c}_scaled"].max()) == (0, 1)
        assert np.allclose(train[f"{c}_scaled"] * scaler.scale[c] + scaler.offset[c], train[c].astype(float), equal_nan=True)


def test_multivariate_tables_keep_class_and_flag(spark):
    rows = [(c, f, float(i)) for c in ("p", "q") for f in (0, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "county string, many int, m double")
    made = exploration.multivariate(df, "county", "many", ["m"])
    for name in ("swarm", "density_by_flag"):
        keys = [r.key.split("|") for r in exploration.stack_one(name, made[name]()).select("key").distinct().collect()]
        found = {tuple(part for part in key if part.startswith(("county=", "many="))) for key in keys}
        assert found == {(f"county={c}", f"many={f}") for c in ("p", "q") for f in (0, 1)}
