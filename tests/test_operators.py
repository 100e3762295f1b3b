"""Operators on small inputs built here, against known answers and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelab.operators import cleaning, distributions, features, profile, ranking, relational, stats


def frame(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_quartiles_interpolate_linearly(spark):
    q = ranking.exact_quantiles(frame(spark, [1.0, 2.0, 3.0, 10.0]), "x", [0.25, 0.5, 0.75]).orderBy("q").collect()
    assert [r["value"] for r in q] == pytest.approx([1.75, 2.5, 4.75])


@pytest.mark.parametrize("per_bucket", [1, 7, 1000])
def test_grouped_quantiles_match_numpy(spark, per_bucket):
    rng = random.Random(per_bucket)
    rows = [(rng.choice("abc"), float(rng.randint(0, 40))) for _ in range(500)] + [("d", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in
           ranking.exact_quantiles(df, "x", probs, ["g"], values_per_bucket=per_bucket).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"])
    for g, part in pdf.groupby("g"):
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(part.x.to_numpy(), p))


@pytest.mark.parametrize("per_bucket", [1, 5, 10_000])
def test_midranks_match_pandas(spark, per_bucket):
    rng = random.Random(3)
    values = [float(rng.randint(0, 30)) for _ in range(300)]
    vc = ranking.value_counts_by_group(frame(spark, values), "x")
    got = {r["value"]: r["midrank"] for r in ranking.cumulative_ranks(vc, values_per_bucket=per_bucket).collect()}
    want = pd.Series(values).rank(method="average")
    for v, r in zip(values, want):
        assert got[v] == pytest.approx(r)


def test_fences_and_strict_outlier_removal(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 10.0])
    f = cleaning.fit_fences(df, ["x"])["x"]
    assert (f.lower, f.upper) == pytest.approx((-2.75, 9.25))
    assert sorted(r.x for r in cleaning.remove_outliers(df, ["x"]).collect()) == [1.0, 2.0, 3.0]
    assert cleaning.remove_outliers(frame(spark, [5.0, 5.0, 5.0]), ["x"]).count() == 0


def test_missing_counts_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r.column_name: r.n_null for r in profile.null_counts(df).collect()}
    assert got == {"x": 2, "s": 1}


def test_sparse_thresholds_round_half_even(spark):
    # 5 rows, p = 0.5 -> threshold 2 (not 3): a column with 2 values survives
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (None, 3.0), (None, 4.0), (None, 5.0)], "a double, b double")
    assert cleaning.sparse_column_plan(df, 0.5) == ["a", "b"]


def test_freq_table_pairs_labels_with_their_counts(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "c string")
    got = {r.c: (r.n, r.percent) for r in profile.freq_table(df, "c").collect()}
    assert got == {"a": (2, 66.67), "b": (1, 33.33)}


def test_split_sizes():
    assert features.holdout_sizes(200) == [("test", 40), ("validate", 48), ("train", 112)]
    assert dict(features.train_sizes(200)) == {"test": 40, "train": 120, "validate": 40}


@pytest.mark.parametrize("per_bucket", [1, 13, 200_000])
def test_hash_split_exact_and_stable(spark, per_bucket):
    rows = [(i % 37, float(i % 11)) for i in range(200)] + [(5, 5.0)] * 30  # repeated rows on purpose
    df = spark.createDataFrame(rows, "a long, b double")
    sizes = features.holdout_sizes
    one = features.hash_split(df, sizes, 123, rows_per_bucket=per_bucket)
    two = features.hash_split(df.repartition(5), sizes, 123, rows_per_bucket=per_bucket)
    counts = {r["split"]: r["count"] for r in one.groupBy("split").count().collect()}
    assert counts == {"test": 46, "validate": 56, "train": 128}  # n = 230, m = 184

    assert sorted((r.a, r.b, r.split) for r in one.collect()) == sorted((r.a, r.b, r.split) for r in two.collect())
    assert sorted((r.a, r.b) for r in one.collect()) == sorted(rows)


def test_minmax_and_standard_scaling(spark):
    train, test = frame(spark, [1.0, 2.0, 3.0]), frame(spark, [5.0])
    scaler, (tr, te) = features.minmax_scale(train, test, columns=["x"])
    assert sorted(r.x for r in tr.collect()) == [0.0, 0.5, 1.0]
    assert te.first().x == 2.0
    z = features.fit_standard(train, ["x"]).transform(train)
    assert sorted(r.x for r in z.collect()) == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_one_hot_sorted_drop_first_and_null(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "id int, c string")
    out = {r.id: (r.c_b, r.c_c) for r in features.one_hot(df, "c").collect()}
    assert out == {1: (1, 0), 2: (0, 0), 3: (0, 0), 4: (0, 1)}


def test_chi2_with_yates(spark):
    cells = [(0, "a", 10), (0, "b", 20), (1, "a", 30), (1, "b", 15)]
    rows = [(f, c) for f, c, n in cells for _ in range(n)]
    r = stats.chi2_test(spark.createDataFrame(rows, "f int, c string"), "f", "c").first()
    assert (r.chi2, r.p_value, r.dof, r.n) == (pytest.approx(6.752232, abs=1e-6),
                                               pytest.approx(0.009363, abs=1e-6), 1, 75)


def test_mann_whitney_known_answer(spark):
    rows = [(v, 0) for v in (1.0, 2.0, 2.0, 4.0)] + [(v, 1) for v in (2.0, 5.0, 6.0, 7.0)]
    r = stats.mann_whitney(spark.createDataFrame(rows, "x double, f int"), "x", "f").first()
    assert r.u == pytest.approx(2.0) and r.p_value == pytest.approx(0.103754, abs=1e-6)
    assert (r.n_x, r.n_y) == (4, 4)


def test_spearman_known_answer_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "a double, b double")
    r = stats.spearman(df, "a", "b").first()
    assert r.rho == pytest.approx(0.8) and r.p_value == pytest.approx(0.2, abs=1e-9)
    const = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "a double, b double")
    assert stats.spearman(const, "a", "b").first().rho is None


def test_histogram_last_bin_holds_max_and_nulls_skipped(spark):
    h = distributions.histogram(frame(spark, [0.0, 5.0, 10.0, None]), "x", 2).orderBy("bin").collect()
    assert [r.n for r in h] == [1, 2]
    const = distributions.histogram(frame(spark, [3.0, 3.0]), "x", 2).orderBy("bin").collect()
    assert [r.lower for r in const] == [2.5, 3.0] and [r.n for r in const] == [0, 2]


def test_sample_n_exact_and_partition_independent(spark):
    rows = [(i % 20, "x") for i in range(100)]
    df = spark.createDataFrame(rows, "a int, s string")
    one = relational.sample_n(df, 15, seed=1)
    two = relational.sample_n(df.repartition(7), 15, seed=1)
    assert one.count() == 15
    assert sorted(one.collect()) == sorted(two.collect())


def test_head_tail(spark):
    df = spark.range(1, 21).withColumnRenamed("id", "k")
    got = [(r.position, r.k) for r in relational.head_tail(df, "k", 3).collect()]
    assert sorted(got) == sorted([("head", 1), ("head", 2), ("head", 3), ("tail", 18), ("tail", 19), ("tail", 20)])


def test_plain_double_text(spark):
    values = [34144442.0, 61110010023006.0, 0.5, 2.0, 1e-4, 1.25e-7, -3.5e9, 123456789012345678.0, 0.0, -0.0]
    got = [r[0] for r in frame(spark, values).select(
        profile.value_text(F.col("x"), frame(spark, [1.0]).schema["x"].dataType)).collect()]
    from decimal import Decimal

    def plain(v):
        s = format(Decimal(repr(v)), "f")
        return s if "." in s else s + ".0"

    assert got == [plain(v) for v in values]


def test_crosstab_zero_cells_and_margins(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "a")], "r int, c string")
    got = {(r.row_value, r.col_value): r.n for r in profile.crosstab(df, "r", "c").collect()}
    assert got == {("1", "a"): 2, ("1", "b"): 0, ("2", "a"): 0, ("2", "b"): 1, ("1", "All"): 2,
                   ("2", "All"): 1, ("All", "a"): 2, ("All", "b"): 1, ("All", "All"): 3}


def test_letter_value_depth(spark):
    lv = distributions.letter_values(frame(spark, [float(i) for i in range(64)]).withColumn("g", F.lit(1)),
                                     "x", ["g"]).orderBy("level").collect()
    assert [r.level for r in lv] == [0, 1, 2, 3]  # floor(log2 64) - 3 = 3
    assert lv[0].lower == lv[0].upper == pytest.approx(31.5)


def test_group_means_total_includes_null_class(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0)], "g string, x double")
    got = {(r.g, r.is_total): r.mean_x for r in profile.group_means(df, "g", ["x"]).collect()}
    assert got == {("a", False): 2.0, (None, True): 3.0}


def test_rate_by_class_interval(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1)], "g string, f int")
    got = {r.g: r for r in distributions.rate_by_class(df, F.col("f"), F.col("g"), "g").collect()}
    assert got["a"].rate == 0.5 and got["b"].ci_low is None
    assert got["a"].overall_rate == pytest.approx(2 / 3)
    half = 1.96 * math.sqrt(0.5) / math.sqrt(2)
    assert got["a"].ci_low == pytest.approx(0.5 - half)


def test_columns_are_renamed_by_name_or_place(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert relational.rename_columns(df, {"b": "c"}).columns == ["a", "c"]
    assert relational.rename_columns(df, ["x", "y"]).first().asDict() == {"x": 1, "y": 2}
    for wrong in ({"z": "c"}, ["x"]):
        with pytest.raises((KeyError, ValueError)):
            relational.rename_columns(df, wrong)
