"""Jobs whose results SQL cannot state exactly: checked by their laws, by brute
force over the same tables, or by exact round trips."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablelab.plans import customers, incremental, parcels, properties, transactions
from tablelab.sources.cache import cached_table, complete_versions
from tablelab.sources.keyed import by_key_ranges
from tablelab.sources.schemas import SCHEMAS
from tablelab.sources.sql_query import read_query
from tablelab.sources.storage import new_table_path
from tablelab.streaming import txn_latest
from tests.compare import beside, canon
from tests.conftest import data_root, duck_for


def pdf(folder, sql):
    return duck_for(folder).sql(sql).df()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_latest_txn_per_parcel(spark, folder):
    got = transactions.latest_txn_per_parcel(spark, folder).toPandas().set_index("parcelid")
    t = pdf(folder, "SELECT DISTINCT * FROM parcel_txns")
    t["logerror"] = t["logerror"].where(~t["logerror"].isna(), None)
    assert set(got.index) == set(t.parcelid)
    for pid, part in t.groupby("parcelid"):
        last = part.transactiondate.max()
        row = got.loc[pid]
        assert pd.Timestamp(row.transactiondate) == pd.Timestamp(last)
        assert row.n_txns == part.id.nunique()
        candidates = part[part.transactiondate == last].logerror.dropna().tolist()
        if candidates:
            assert row.logerror in candidates
        else:
            assert row.logerror is None or math.isnan(row.logerror)


def test_validate_txns_partitions_ids(spark, folder):
    valid, quarantine = transactions.validate_txns_tables(spark, folder)
    v = {r.id for r in valid.collect()}
    q = {r.id: r.reason for r in quarantine.collect()}
    all_ids = set(pdf(folder, "SELECT DISTINCT id FROM parcel_txns").id)
    assert not (v & set(q)) and (v | set(q)) == all_ids
    assert valid.count() == len(v) and quarantine.count() == len(q)
    t = pdf(folder, "SELECT DISTINCT ON (id) id, logerror, parcelid IN (SELECT parcelid FROM parcels) AS known FROM parcel_txns")
    reasons = np.where(t.logerror.isna(), "missing_logerror", np.where(t.known, "", "unknown_parcel"))
    assert q == {i: reason for i, reason in zip(t.id, reasons) if reason}


def test_tables_come_in_the_stated_order(spark, folder):
    counts = [(-r.n, r.propertylandusetypeid) for r in parcels.value_counts(spark, folder).collect()]
    assert counts == sorted(counts)
    columns = [(-r.pct_null, r.column_name) for r in parcels.missing_zero_table(spark, folder).collect()]
    assert columns == sorted(columns)


def test_split_properties_exact_and_complete(spark, folder):
    cleaned = properties.wrangle_properties(spark, folder)
    split = properties.split_cleaned(cleaned)
    n = cleaned.count()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    test = math.ceil(0.2 * n)
    val = math.ceil(0.3 * (n - test))
    assert counts == {"test": test, "validate": val, "train": n - test - val}
    assert canon(split.drop("split").collect()) == canon(cleaned.collect())
    again = properties.split_cleaned(cleaned.repartition(3))
    assert canon(split.collect()) == canon(again.collect())


def test_scale_properties_laws(spark):
    folder = f"{data_root()}/sf0.01"
    scaled, scaler = properties.scale_split(properties.split_properties(spark, folder))
    train = scaled.where(F.col("split") == "train")
    for c in scaler.columns:
        lo, hi = train.agg(F.min(c), F.max(c)).first()
        assert lo == pytest.approx(0.0, abs=1e-12) and hi in (pytest.approx(1.0), pytest.approx(0.0))
    assert "parcelid" not in scaler.columns and dict(scaled.dtypes)["fips"] == "double"


def test_wrangle_customers(spark, folder):
    df, scaler = customers.prepare_customers(customers.shoppers(spark, folder))
    n = df.count()
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    m = math.floor(0.8 * n)
    assert counts == {"test": n - m, "train": math.floor(0.75 * m), "validate": m - math.floor(0.75 * m)}
    train = df.where(F.col("split") == "train")
    for c in ["age", "annual_income", "spending_score", "is_male"]:
        lo, hi = train.agg(F.min(f"{c}_scaled"), F.max(f"{c}_scaled")).first()
        assert lo == 0.0 and hi in (1.0, 0.0)
    assert df.where(F.col("age").isNull() | F.col("annual_income").isNull()).count() == 0


def test_split_customers_sizes(spark, folder):
    rows = customers.split_customers(spark, folder)
    n = customers.shoppers(spark, folder).count()
    got = {r["split"]: r["n_rows"] for r in beside(rows, "sizes").collect()}
    test = math.ceil(0.2 * n)
    assert got == {"test": test, "validate": math.ceil(0.3 * (n - test)),
                   "train": n - test - math.ceil(0.3 * (n - test))}
    assert rows.count() == n


def _best_numpy_inertia(x: np.ndarray, k: int, restarts: int = 30) -> float:
    rng = np.random.default_rng(7)
    best = math.inf
    for _ in range(restarts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(300):
            a = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
            new = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x[:, None] - c[None]) ** 2).sum(2).min(1).sum())
    return best


def _check_fixed_point(rows: pd.DataFrame, feats: list[str], k: int) -> float:
    x = rows[feats].to_numpy()
    centres = np.array([x[rows.cluster == j].mean(0) for j in range(k)])
    assert all((rows.cluster == j).any() for j in range(k))
    d = ((x[:, None] - centres[None]) ** 2).sum(2)
    assert (d.argmin(1) == rows.cluster.to_numpy()).all()
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    return float(d.min(1).sum())


def test_segment_customers_fixed_point_and_near_optimal(spark):
    folder = f"{data_root()}/sf0.01"
    rows = customers.segment_customers(spark, folder).toPandas()
    feats = ["age_scaled", "annual_income_scaled"]
    inertia = _check_fixed_point(rows, feats, 3)
    assert inertia <= 1.01 * _best_numpy_inertia(rows[feats].to_numpy(), 3)
    assert (rows.cluster_label == "cluster_" + rows.cluster.astype(str)).all()


def test_cluster_centroids_law(spark):
    folder = f"{data_root()}/sf0.01"
    seg = customers.segment_shoppers(customers.shoppers(spark, folder))
    prof = seg.profile().toPandas()
    for f in ["age", "annual_income"]:
        back = prof[f"{f}_scaled"] * seg.scaler.scale[f] + seg.scaler.offset[f]
        assert np.allclose(back, prof[f])
    assert prof.n.sum() == seg.rows.count()


@pytest.mark.parametrize("job,feats,scaled", [
    (customers.elbow_customers, ["age", "annual_income"], True),
])
def test_elbow_near_optimal(spark, job, feats, scaled):
    folder = f"{data_root()}/sf0.01"
    table = "shoppers" if "age" in feats else "flowers"
    x = pdf(folder, f"SELECT {', '.join(feats)} FROM {table}").astype(float).dropna().to_numpy()
    if scaled:
        x = (x - x.mean(0)) / x.std(0)
    got = {r.k: r.inertia for r in job(spark, folder).collect()}
    assert sorted(got) == list(range(2, 12))
    for k in (2, 3, 5, 8):
        assert got[k] <= 1.01 * _best_numpy_inertia(x, k, restarts=20)


def test_assignments_for_every_k_are_near_optimal(spark, folder):
    p = customers.shoppers(spark, folder).toPandas().dropna(subset=["age", "annual_income"])
    feats = ["age", "annual_income"]
    p[feats] = (p[feats] - p[feats].mean()) / p[feats].std(ddof=0)
    out = customers.assign_multi_k(spark, folder).toPandas()
    assert sorted(out.k.unique()) == [2, 3, 4, 5]
    for k, found in out.groupby("k"):
        assert sorted(found.customer_id) == sorted(p.customer_id)
        rows = p.merge(found.drop_duplicates(), on="customer_id")  # copies of a shopper share their cluster
        assert len(rows) == len(p)
        assert _check_fixed_point(rows, feats, k) <= 1.01 * _best_numpy_inertia(rows[feats].to_numpy(), k)


def test_sample_n(spark, folder):
    rows = customers.sample_n(spark, folder).collect()
    again = customers.sample_n(spark, folder).collect()
    n = customers.shoppers(spark, folder).count()
    assert len(rows) == min(15, n) and canon(rows) == canon(again)
    source = customers.shoppers(spark, folder).collect()
    for r in rows:
        assert rows.count(r) <= source.count(r)


def test_quantiles_approx_rank_error(spark, folder):
    x = np.sort(pdf(folder, "SELECT logerror FROM parcel_txns WHERE logerror IS NOT NULL AND NOT isnan(logerror)")
                .logerror.to_numpy())
    n = len(x)
    prev = -math.inf
    for r in transactions.quantiles_approx(spark, folder).orderBy("q").collect():
        below, at_or_below = np.searchsorted(x, r.value, "left"), np.searchsorted(x, r.value, "right")
        assert below < r.q * n + 0.001 * n and at_or_below >= r.q * n - 0.001 * n
        assert r.value in x and r.value >= prev
        prev = r.value


def test_distinct_count_approx_within_five_percent(spark, folder):
    got = {r.column_name: r.approx_distinct for r in parcels.distinct_count_approx(spark, folder).collect()}
    exact = {r[0]: r[1] for r in duck_for(folder).sql(parcels.DISTINCT_COUNT_EXACT_SQL).fetchall()}
    for c, e in exact.items():
        assert abs(got[c] - e) <= 0.05 * e + 1e-9, c


def test_value_counts_all_text(spark, folder):
    from decimal import Decimal

    got = {(r.column_name, r.value): r.n for r in parcels.value_counts_all(spark, folder).collect()}
    p = pdf(folder, "SELECT * FROM parcels")
    want = {}
    for c in p.columns:
        if c in ("id", "parcelid"):
            continue
        for v, n in p[c].dropna().value_counts().items():
            if isinstance(v, float):
                s = format(Decimal(repr(float(v))), "f")
                v = s if "." in s else s + ".0"
            else:
                v = str(v)
            want[(c, v)] = int(n)
    assert got == want


def test_spearman_and_mann_whitney_brute_force(spark, folder):
    p = pdf(folder, "SELECT taxvaluedollarcnt AS a, calculatedfinishedsquarefeet AS b FROM parcels").dropna()
    rho = p.a.rank().corr(p.b.rank())
    r = parcels.spearman(spark, folder).first()
    assert r.rho == pytest.approx(rho, abs=1e-9) and r.n == len(p)
    s = pdf(folder, "SELECT annual_income AS v, coalesce((gender = 'Male')::INT, 0) AS f FROM shoppers "
                    "WHERE annual_income IS NOT NULL")
    ranks = s.v.rank()
    n1 = int((s.f == 0).sum())
    u = ranks[s.f == 0].sum() - n1 * (n1 + 1) / 2
    m = customers.mann_whitney(spark, folder).first()
    assert m.u == pytest.approx(u) and m.n_x == n1 and 0.0 <= m.p_value <= 1.0


def test_chi2_test_from_cells(spark, folder):
    cells = parcels.chi2_cells(spark, folder).toPandas()
    o, e = cells.observed.to_numpy(float), cells.expected.to_numpy()
    dof = (cells.flag.nunique() - 1) * (cells.county.nunique() - 1)
    corr = np.minimum(0.5, np.abs(o - e)) if dof == 1 else 0.0
    r = parcels.chi2_test(spark, folder).first()
    assert r.dof == dof and r.chi2 == pytest.approx(((np.abs(o - e) - corr) ** 2 / e).sum())


def test_cache_reuse_and_incomplete_cache(spark, tmp_path):
    folder = f"{data_root()}/sf0.001"
    location = str(tmp_path / "cache")
    (tmp_path / "cache" / "v0-partial").mkdir(parents=True)  # a stopped write: no marker
    def build():
        return properties.build_properties(*properties.read_sources(spark, folder))

    first = cached_table(spark, location, build, cached=True)
    assert len(complete_versions(spark, location)) == 1

    def fail():
        raise AssertionError("a complete cache must be reused")

    second = cached_table(spark, location, fail, cached=True)
    assert canon(first.collect()) == canon(second.collect())
    assert second.schema == first.schema
    cached_table(spark, location, build, cached=False)
    assert len(complete_versions(spark, location)) == 2


def test_incremental_any_batches_and_resume(spark):
    folder = f"{data_root()}/sf0.001"
    p, t, lk = properties.read_sources(spark, folder)
    side = incremental.parcel_side(p, lk)
    want = canon(properties.build_properties(p, t, lk).collect())
    batches = {f"d{i}": part for i, part in enumerate(t.randomSplit([1.0] * 5, seed=7))}
    location = new_table_path(spark, "incremental_test")
    incremental.apply_batches(spark, location, side, {"d0": batches["d0"]})
    incremental.apply_batches(spark, location, side, {"d1": batches["d1"]})  # a later call with another delivery
    resumed = incremental.apply_batches(spark, location, side, batches)
    assert canon(resumed.collect()) == want
    again = incremental.apply_batches(spark, location, side, batches)  # nothing left to apply
    assert canon(again.collect()) == want
    other = incremental.apply_batches(spark, new_table_path(spark, "incremental_test"), side,
                                      dict(zip("ab", t.randomSplit([1.0, 1.0], seed=3))))
    assert canon(other.collect()) == want


@pytest.fixture
def deliveries(spark):
    """Made-up transactions in four files: replays, late dates, and missing errors and parcels; and what they come to."""
    def row(i, parcel, error, day):
        return i, parcel, error, dt.date(2017, 1, day)

    files = [[row(1, 7, 0.5, 9), row(2, 7, None, 3), row(3, 8, 0.5, 4)],
             [row(1, 7, 0.5, 9), row(4, 7, 0.5, 2), row(5, 7, float("nan"), 8)],  # a replay and a late row
             [row(6, 8, 0.25, 1), row(3, 8, 0.5, 4), row(6, 8, 0.25, 1)],
             [row(7, 8, 0.5, 30), row(8, None, 0.5, 5)]]
    folder = new_table_path(spark, "deliveries")
    for rows in files:
        spark.createDataFrame(rows, SCHEMAS["parcel_txns"]).coalesce(1).write.mode("append").parquet(folder)
    want = [(7, 0.5, dt.date(2017, 1, 9), 2), (7, None, dt.date(2017, 1, 8), 2), (8, 0.5, dt.date(2017, 1, 30), 2),
            (8, 0.25, dt.date(2017, 1, 1), 1), (None, 0.5, dt.date(2017, 1, 5), 1)]
    return folder, canon(want)


@pytest.mark.parametrize("files_per_batch", [1, 3, None])
def test_stream_result_does_not_depend_on_batches(spark, deliveries, files_per_batch):
    folder, want = deliveries
    root = new_table_path(spark, "stream_test")
    assert canon(txn_latest.run_txn_stream(spark, folder, f"{root}/ck", f"{root}/out", files_per_batch).collect()) == want


@pytest.mark.parametrize("written", [False, True])
def test_stream_resumes_after_a_stop(spark, deliveries, monkeypatch, written):
    """The stream stops in its third batch, before or after the batch is written, and goes on with larger batches."""
    folder, want = deliveries
    root, changes = new_table_path(spark, "stream_test"), txn_latest._write_changes

    def stopping(out_dir):
        def write(batch, batch_id):
            if written or batch_id < 2:
                changes(out_dir)(batch, batch_id)
            if batch_id == 2:
                raise RuntimeError("stopped")
        return write

    with monkeypatch.context() as patch:
        patch.setattr(txn_latest, "_write_changes", stopping)
        with pytest.raises(StreamingQueryException):
            txn_latest.run_txn_stream(spark, folder, f"{root}/ck", f"{root}/out", 1)
    assert canon(txn_latest.current_groups(spark, f"{root}/out").collect()) != want
    for _ in range(2):  # the second run finds nothing new
        assert canon(txn_latest.run_txn_stream(spark, folder, f"{root}/ck", f"{root}/out").collect()) == want


def test_stream_writes_changed_groups_only(spark, deliveries):
    folder, _ = deliveries
    root = new_table_path(spark, "stream_test")
    txn_latest.run_txn_stream(spark, folder, f"{root}/ck", f"{root}/out")
    late = spark.createDataFrame([(9, 8, 0.25, dt.date(2017, 2, 1))], SCHEMAS["parcel_txns"])
    late.write.mode("append").parquet(folder)
    txn_latest.run_txn_stream(spark, folder, f"{root}/ck", f"{root}/out")
    changes = spark.read.parquet(complete_versions(spark, f"{root}/out")[-1])
    assert [tuple(r) for r in changes.collect()] == [(8, 0.25, dt.date(2017, 2, 1), 2)]


def test_queries_see_their_tables_and_leave_views_alone(spark):
    spark.range(3).createOrReplaceTempView("parcels")
    views = {t.name for t in spark.catalog.listTables()}
    got = read_query(spark, "WITH big AS (SELECT id FROM parcels WHERE id > 5) SELECT count(*) AS n FROM big;", {"parcels": spark.range(10)})
    assert got.first().n == 4
    assert spark.table("parcels").count() == 3 and {t.name for t in spark.catalog.listTables()} == views
    spark.catalog.dropTempView("parcels")


@pytest.mark.parametrize("parts", [1, 3, None])
def test_key_ranges_hold_every_row(spark, parts):
    table = spark.createDataFrame([(i % 50 or None, "x") for i in range(200)], "key int, text string")
    dealt = by_key_ranges(table, "key", parts)
    assert canon(dealt.collect()) == canon(table.collect())
    ends = dealt.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("lo"), F.max("key").alias("hi")).orderBy("part").collect()
    assert all(a.hi < b.lo for a, b in zip(ends, ends[1:]))


def test_report_stack_same_rows_concurrent_or_serial(spark):
    from tablelab.plans import exploration

    rows = [(1, "a", 1.5), (2, "a", None), (3, "b", 2.5), (4, None, 4.0), (4, None, 4.0), (5, "b", float("nan"))]
    df = spark.createDataFrame(rows, "id long, grp string, x double")
    tables = {
        "counts": lambda: df.groupBy("grp").agg(F.count(F.lit(1)).alias("n")),
        "means": lambda: df.groupBy("grp").agg(F.avg("x").alias("mean_x")),
        "rows": lambda: df.select("id", "grp"),
    }
    def plain(rows):
        return canon(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)

    serial = exploration.stack(tables, spark, concurrency=1).collect()
    concurrent = exploration.stack(tables, spark, concurrency=3).collect()
    assert plain(serial) == plain(concurrent)
    assert {r["table"] for r in serial} == set(tables)
    assert sum(1 for r in serial if r["table"] == "rows") == len(rows)
