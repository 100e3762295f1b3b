"""Tables that jobs write beside their rows, stratified parts, kept tables and caches."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelab.functions.missing import present
from tablelab.operators import distributions, features, ranking, regression, relational, stats
from tablelab.plans import customers, exploration, findings, incremental, properties
from tablelab.sources.storage import new_table_path, write_new_table
from tablelab.sources.tables import read_table
from tests.compare import beside, canon
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


# --- stratified splits -------------------------------------------------------

@pytest.mark.parametrize("per_bucket", [3, 200_000])
def test_every_class_is_split_in_the_same_shares(spark, per_bucket):
    made = random.Random(2)
    rows = [(made.choice(["a"] * 50 + ["b"] * 9 + ["c", None]), i % 90) for i in range(1_500)] + [("b", 5)] * 400 + [("d", 1)]
    df = spark.createDataFrame(rows, "kind string, x long")
    split = features.hash_split(df, features.holdout_sizes, 123, rows_per_bucket=per_bucket, stratify="kind")
    assert canon(split.drop("split").collect()) == canon(rows)
    again = features.hash_split(df.repartition(7), features.holdout_sizes, 123, rows_per_bucket=per_bucket, stratify="kind")
    assert canon(split.collect()) == canon(again.collect())
    found = {(r.kind, r.split): r.n_rows for r in features.part_sizes(split, "split", "kind").collect()}
    n = len(rows)
    sizes = dict(features.holdout_sizes(n))
    assert {p: sum(m for (_, part), m in found.items() if part == p) for p in sizes} == sizes
    for kind in {k for k, _ in found}:
        count = sum(k == kind for k, _ in rows)
        test, validate = found.get((kind, "test"), 0), found.get((kind, "validate"), 0)
        assert abs(test - count * sizes["test"] / n) < 1
        assert abs(validate - (count - test) * sizes["validate"] / (n - sizes["test"])) < 1


def test_split_of_nothing(spark):
    assert features.hash_split(spark.createDataFrame([], "kind string, x long"), features.holdout_sizes, 1, stratify="kind").count() == 0


def test_counties_are_alike_in_all_parts(spark, folder):
    rows = properties.split_stratified(spark, folder)
    sizes = {(r.split, r.county): r.n_rows for r in beside(rows, "sizes").collect()}
    assert sum(sizes.values()) == rows.count()
    for county in {c for _, c in sizes}:
        count = sum(n for (_, c), n in sizes.items() if c == county)
        assert abs(sizes["test", county] - count * math.ceil(0.2 * rows.count()) / rows.count()) < 1


# --- tables beside the rows --------------------------------------------------


def test_new_shoppers_join_the_segments_of_the_train_part(spark, folder):
    rows = customers.segment_new_customers(spark, folder)
    assert rows.count() == customers.wrangle_customers(spark, folder).count()
    names = ["age_scaled", "annual_income_scaled"]
    means = sorted(rows.where("split = 'train'").groupBy("cluster").agg(*[F.avg(c).alias(c) for c in names]).collect())
    centres = np.array([tuple(m)[1:] for m in means])
    assert centres.tolist() == sorted(centres.tolist())
    assert np.allclose(centres, np.array([tuple(c)[1:] for c in sorted(beside(rows, "centres").collect())]))
    for r in rows.collect():
        assert ((centres - [r.age_scaled, r.annual_income_scaled]) ** 2).sum(1).argmin() == r.cluster


# --- quantiles and samples ---------------------------------------------------

@pytest.mark.parametrize("shape", ["normal", "hot", "sorted"])
def test_quantiles_of_many_values_count_only_a_few(spark, shape):
    made = np.random.default_rng(8)
    values = made.normal(size=60_000)
    if shape == "hot":
        values[made.random(len(values)) < 0.4] = 0.25
    if shape == "sorted":
        values = np.sort(values)
    groups = np.where(made.random(len(values)) < 0.01, "small", "large")
    df = spark.createDataFrame(list(zip(groups.tolist(), values.tolist())), "g string, x double")
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 1.0]
    for r in ranking.exact_quantiles(df, "x", probs, ["g"]).collect():
        assert r.value == pytest.approx(np.quantile(values[groups == r.g], r.q), abs=1e-12)
    lumped = ranking._lumped(df.select("g", F.col("x").alias("value")), F.array(*map(F.lit, probs)), ["g"])
    assert lumped.where("g = 'large'").distinct().count() < 1_500


def test_values_are_counted_where_they_are_read(spark):
    rows = [(g, float(i % 7)) for i in range(900) for g in (None, "a")] + [("b", float("inf")), ("b", -0.0), ("b", 0.0)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(3)
    counted = {}
    for r in ranking._lumped(df, F.array(F.lit(0.5)), ["g"]).collect():
        counted[r.g] = counted.get(r.g, 0) + r.cnt
    assert counted == {None: 900, "a": 900, "b": 3}
    assert {r.g: r.value for r in ranking.exact_quantiles(df, "value", [0.5], ["g"]).collect()} == {None: 3.0, "a": 3.0, "b": 0.0}


def test_sample_moves_hashes_only(spark):
    rows = [(i, "text" * 50) for i in range(500)] + [(7, "copy")] * 300
    df = spark.createDataFrame(rows, "a long, b string")
    for n in (0, 1, 40, 2_000):
        drawn = [tuple(r) for r in relational.sample_n(df, n, 3).collect()]
        assert len(drawn) == min(n, len(rows))
        assert sorted(drawn) == sorted(tuple(r) for r in relational.sample_n(df.repartition(9), n, 3).collect())
        assert all(drawn.count(r) <= rows.count(r) for r in drawn)
    copies = [sum(r.b == "copy" for r in relational.sample_n(df, 80, seed).collect()) for seed in range(12)]
    assert 20 < sum(copies) / len(copies) < 40  # 300 of 800 rows


# --- kept tables -------------------------------------------------------------

def test_a_delivery_rewrites_only_its_buckets(spark, folder):
    parcels, txns, lookups = properties.read_sources(spark, folder)
    side = incremental.parcel_side(parcels, lookups)
    location = new_table_path(spark, "incremental_test")
    few = [r.parcelid for r in txns.join(parcels.where("latitude IS NOT NULL"), "parcelid", "left_semi").select("parcelid").distinct().orderBy("parcelid").limit(2).collect()]
    later = txns.parcelid.isin(few)
    first = incremental.apply_batches(spark, location, side, {"first": txns.where(~later)}, buckets=16)
    before = set(first.inputFiles())
    second = incremental.apply_batches(spark, location, side, {"second": txns.where(later)})
    kept = before & set(second.inputFiles())
    assert len(before) - 4 <= len(kept) < len(before)  # a parcel may be listed twice
    assert canon(second.collect()) == canon(properties.build_properties(parcels, txns, lookups).collect())

    def stops(*_):
        raise RuntimeError("stopped")

    # A delivery that stops after its buckets are written, before the manifest.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.apply_batches(spark, location, side, {"third": txns.limit(50).withColumn("logerror", F.lit(9.0))})
    again = incremental.apply_batches(spark, location, side, {"second": txns.where(later)})
    assert sorted(again.inputFiles()) == sorted(second.inputFiles())


def test_delivered_rows_move_once(spark, folder):
    stored = properties.build_properties(*properties.read_sources(spark, folder))
    stored = write_new_table(stored, "incremental_test")
    merged = incremental.merge(stored, stored)
    assert merged.columns[-1] == "bucket"  # already lies there, ready to be written
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange ", plan)) == 1


def test_cached_acquisition_follows_its_sources(spark, folder):
    root = new_table_path(spark, "cache_sources")
    for name in ("parcels", "parcel_txns", *(t for t, _, _ in incremental.LOOKUPS)):
        read_table(spark, folder, name).write.parquet(f"{root}/{name}.parquet")
    first = incremental.acquire_properties_cached(spark, root)
    assert incremental.acquire_properties_cached(spark, root).inputFiles() == first.inputFiles()
    read_table(spark, folder, "parcel_txns").limit(5).write.mode("append").parquet(f"{root}/parcel_txns.parquet")
    assert not set(incremental.acquire_properties_cached(spark, root).inputFiles()) & set(first.inputFiles())
    own = new_table_path(spark, "own_cache")
    built = incremental.acquire_properties_cached(spark, root, own)
    assert incremental.acquire_properties_cached(spark, root, own).inputFiles() == built.inputFiles()
    assert not set(incremental.acquire_properties_cached(spark, root, own, cached=False).inputFiles()) & set(built.inputFiles())


# --- reports -----------------------------------------------------------------

def report(df) -> dict[str, dict[str, dict[str, float]]]:
    """A report's values by table, key and measure."""
    found: dict = {}
    for table, key, measure, value in df.collect():
        found.setdefault(table, {}).setdefault(key, {})[measure] = value
    return found


@pytest.fixture(scope="module")
def train(spark):
    return exploration.property_train(spark, f"{data_root()}/sf0.01").persist()


def test_univariate_report_content(spark, train):
    found = report(exploration.stack(exploration.univariate(train, exploration.CAT_VARS, exploration.QUANT_VARS), spark))
    rows = train.toPandas()
    for c in exploration.CAT_VARS:
        counts = rows[c].value_counts()
        assert {k: v["n"] for k, v in found[f"freq:{c}"].items()} == {f"{c}={k}": n for k, n in counts.items()}
    for c in exploration.QUANT_VARS:
        want, got, box = rows[c].describe(), found["summary"][f"column_name={c}"], found["box"][f"column_name={c}"]
        assert [got[k] for k in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")] == pytest.approx(want.tolist())
        assert [box[k] for k in ("q1", "median", "q3")] == pytest.approx(want[["25%", "50%", "75%"]].tolist())
        assert sum(v["n"] for k, v in found["histogram"].items() if k.startswith(f"column_name={c}|")) == len(rows)


def test_bivariate_report_content(spark, train):
    cls, target, flags, measures = exploration.CLASS, exploration.TARGET, list(exploration.FLAGS), exploration.QUANT_VARS
    found = report(exploration.stack(exploration.bivariate(train, cls, target, flags, measures), spark))
    rows = train.toPandas()
    for f in flags:
        for (value, county), n in rows.groupby([f, cls]).size().items():
            assert found["flag_cells"][f"flag={f}|value={value}|{cls}={county}"]["observed"] == n
        for county, part in rows.groupby(cls)[f]:
            got = found["flag_rates"][f"flag={f}|{cls}={county}"]
            half = 1.96 * part.std() / math.sqrt(len(part))
            assert [got[k] for k in ("n", "rate", "ci_low", "ci_high", "overall_rate")] == pytest.approx([len(part), part.mean(), part.mean() - half, part.mean() + half, rows[f].mean()])
        x, y = (rows[rows[f] == v][target].dropna().to_numpy() for v in (0, 1))
        u = (x[:, None] > y[None]).sum() + (x[:, None] == y[None]).sum() / 2
        assert found["flag_mann_whitney"][f"flag={f}"]["u"] == pytest.approx(u)
        table = rows.groupby([f, cls]).size().unstack(fill_value=0).to_numpy()
        expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
        chi2 = found["flag_chi2"][f"flag={f}|dof={(table.shape[0] - 1) * (table.shape[1] - 1)}"]
        assert chi2["chi2"] == pytest.approx(((table - expected) ** 2 / expected).sum())
    for c in measures:
        ranks = rows[[c, target]].dropna().rank()
        assert found["spearman"][f"measurement={c}"]["rho"] == pytest.approx(ranks.corr().iloc[0, 1])
        for county, part in rows.groupby(cls)[c]:
            key = f"measurement={c}|{cls}={county}"
            assert [found["summaries"][key][k] for k in ("mean", "q25", "q50", "q75")] == pytest.approx([part.mean(), *part.quantile([0.25, 0.5, 0.75])])
            assert found["letter_values"][f"{key}|level=1"]["upper"] == pytest.approx(part.quantile(0.75))
            assert found["means"][f"{cls}={county}|is_total=false"][f"mean_{c}"] == pytest.approx(part.mean())
        cells = [v["n"] for k, v in found["scatter"].items() if f"x_measure={c}|" in k]
        assert sum(cells) == rows[[c, target]].dropna().shape[0]


def test_multivariate_report_content(spark, train):
    found = report(exploration.stack(exploration.multivariate(train, exploration.CLASS, "many_baths", exploration.QUANT_VARS), spark))
    assert set(found) == {"swarm", "density", "density_by_flag", "pairs", "letter_values_long"}
    keys = [k for k in found["density"] if k.startswith("measurement=bedroomcnt|county=Orange|")]
    curve = sorted((found["density"][k]["x"], found["density"][k]["density"]) for k in keys)
    values = np.array([r[0] for r in train.where("county = 'Orange'").select("bedroomcnt").collect()])
    width = values.std(ddof=1) * len(values) ** -0.2
    for x, height in curve[::9]:
        assert height == pytest.approx(np.exp(-0.5 * ((x - values) / width) ** 2).sum() / (len(values) * width * math.sqrt(2 * math.pi)))


# --- cleaning steps, segments and predictions of homes ------------------------

def longest_method(spark, capsys, frames) -> int:
    """Bytes of the longest method generated for ``frames``. The JVM only interprets methods beyond 8,000, many times slower than compiled ones."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show no generated code before they run
    try:
        for df in frames:
            df.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_cleaning_steps_are_short_enough_to_be_compiled(spark, folder, capsys):
    acquired = properties.acquire_properties(spark, folder)
    homes = write_new_table(properties.residential(acquired), "homes")
    rooms = properties.with_rooms(properties.single_unit(acquired))
    steps = [properties.finished(homes), *properties.finishing_steps(rooms)]
    assert longest_method(spark, capsys, [df.agg(*[F.count_if(present(df, c)) for c in df.columns]) for df in steps]) < 8_000


def test_joined_homes_are_short_enough_to_be_compiled(spark, folder, capsys, monkeypatch):
    written = {}
    monkeypatch.setattr(properties, "write_new_table", lambda df, name: written.setdefault(name, df))
    properties.wrangle_properties(spark, folder)
    assert longest_method(spark, capsys, [written["single_unit_homes"]]) < 8_000


def test_counts_of_many_pairs_are_short_enough_to_be_compiled(spark, train, capsys):
    pairs = distributions.pair_grid(train, exploration.QUANT_VARS, exploration.CLASS)
    assert longest_method(spark, capsys, [pairs]) < 8_000


def test_pair_counts_with_missing_values(spark):
    nan = float("nan")
    rows = [(k, x, y, z) for k in (1, 2, None) for x in (0.0, 4.0, 10.0, None) for y in (nan, -1.0, 1.0) for z in (7.0, None)] * 2
    df = spark.createDataFrame(rows, "k int, x double, y double, z double").withColumn("none", F.lit(None).cast("double"))
    place = {"x": {0.0: 0, 4.0: 2, 10.0: 4}, "y": {-1.0: 0, 1.0: 4}, "z": {7.0: 2}}
    want = Counter((a, b, r[0], place[a][r["kxyz".index(a)]], place[b][r["kxyz".index(b)]]) for r in rows for a, b in ("xy", "xz", "yz")
                   if r[0] is not None and r["kxyz".index(a)] in place[a] and r["kxyz".index(b)] in place[b])
    got = distributions.pair_grid(df.repartition(3), ["x", "y", "z", "none"], "k", bins=5)
    assert {tuple(r)[:5]: r.n for r in got.collect()} == want
    assert distributions.pair_grid(df.limit(0), ["x", "y"], "k").count() == 0


def test_rank_correlation_joins_its_pairs_once(spark):
    rows = [(g, float(i % 7), float(i * i % 11)) for g in ("a", None) for i in range(50)]
    found = stats.spearman(spark.createDataFrame(rows, "g string, x double, y double"), "x", "y", ["g"])
    x, y = (pd.Series([r[i] for r in rows[:50]]) for i in (1, 2))
    assert {r.g: (pytest.approx(r.rho), r.n) for r in found.collect()} == {g: (x.rank().corr(y.rank()), 50) for g in ("a", None)}
    assert not [f for f in found.inputFiles() if "value_pairs" in f]


def test_missing_numbers_are_one_in_every_cleaning_step(spark, folder):
    acquired = properties.acquire_properties(spark, folder)
    doubles = [f.name for f in acquired.schema if f.dataType.simpleString() == "double"]
    with_nan = acquired.withColumns({c: F.coalesce(c, F.lit(float("nan"))) for c in doubles})
    assert canon(properties.missing_by_step(with_nan).collect()) == canon(properties.missing_by_step(acquired).collect())


def test_cleaning_audit(spark, folder):
    audit = properties.cleaning_audit(spark, folder)
    steps = {r.step: r for r in audit.collect()}
    cleaned = properties.wrangle_properties(spark, folder)
    assert sorted(steps) == list(range(9))
    assert (steps[8].n_rows, steps[8].n_columns, steps[8].missing_values) == (cleaned.count(), len(cleaned.columns), 0)
    assert (steps[0].n_rows, steps[0].n_columns) == (properties.acquire_properties(spark, folder).count(), len(properties.ACQUIRED_COLUMNS))
    for a, b in zip(range(8), range(1, 9)):
        assert steps[b].n_rows <= steps[a].n_rows and (b not in (4, 5, 6) or steps[b].n_rows == steps[a].n_rows)
        assert b in (3, 4, 5) or steps[b].n_columns == steps[a].n_columns
    columns = beside(audit, "columns").where("step = 1 AND n_missing > 0")
    assert columns.count() == steps[1].columns_with_missing
    assert columns.agg(F.sum("n_missing")).first()[0] == steps[1].missing_values


def test_segments_of_homes(spark, folder):
    found = sorted((rows := findings.segment_properties(spark, folder)).collect())
    homes = beside(rows, "homes").toPandas()
    scaled = ((homes[findings.PLACE_AND_AGE] - homes[findings.PLACE_AND_AGE].mean()) / homes[findings.PLACE_AND_AGE].std(ddof=0)).to_numpy()
    means = np.array([scaled[homes.cluster == r.cluster].mean(0) for r in found])
    assert means.tolist() == sorted(means.tolist())
    assert (((scaled[:, None] - means[None]) ** 2).sum(2).argmin(1) == homes.cluster).all()
    for r in found:
        own = homes[homes.cluster == r.cluster]
        t = (own.logerror.mean() - homes.logerror.mean()) / (own.logerror.std() / math.sqrt(len(own)))
        assert (r.n, r.latitude, r.mean_logerror, r.t) == (len(own), pytest.approx(own.latitude.mean()), pytest.approx(own.logerror.mean()), pytest.approx(t))
        assert r.finding == ("none" if r.p_value >= 0.05 else "higher" if t > 0 else "lower")


def test_predictions_are_the_least_squares_fit(spark, folder):
    predicted = findings.predict_logerror(spark, folder)
    rows = predicted.toPandas()
    train = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(train)), (train[findings.PREDICTORS] - train[findings.PREDICTORS].mean()) / train[findings.PREDICTORS].std()])
    want = x @ np.linalg.lstsq(x, train.logerror, rcond=None)[0]
    assert np.allclose(train.predicted, want, atol=1e-9)
    terms = {r.term: r.coefficient for r in beside(predicted, "coefficients").collect()}
    assert np.allclose(rows.predicted, terms["intercept"] + sum(terms[c] * rows[c] for c in findings.PREDICTORS))
    for r in beside(predicted, "errors").collect():
        part = rows[rows.split == r.split]
        assert r.rmse == pytest.approx(math.sqrt(((part.logerror - part.predicted) ** 2).mean()))
        assert r.rmse_of_mean == pytest.approx(math.sqrt(((part.logerror - train.logerror.mean()) ** 2).mean()))


def test_fit_of_constant_and_dependent_features(spark):
    rows = [(float(i), 2.0 * i, 5.0, 3.0 * i + 1) for i in range(20)] + [(None, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, float("nan"))]
    fit = regression.fit_linear(spark.createDataFrame(rows, "a double, b double, c double, y double"), "y", ["a", "b", "c"])
    assert fit.coefficients["a"] + 2 * fit.coefficients["b"] == pytest.approx(3) and fit.coefficients["c"] == pytest.approx(0)
    assert fit.intercept + 5 * fit.coefficients["c"] == pytest.approx(1)
