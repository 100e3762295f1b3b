"""The analysis's questions, against plain computations over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tablelab.plans import customers, findings
from tablelab.plans.properties import wrangle_properties
from tablelab.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cleaned(request, spark):
    return wrangle_properties(spark, f"{data_root()}/{request.param}")


def u_test(x, y):
    """U, two-sided, lower and upper p by counting pairs."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    u = sum((v > y).sum() + 0.5 * (v == y).sum() for v in x)
    n, t = len(x) + len(y), np.unique(np.concatenate([x, y]), return_counts=True)[1].astype(float)
    if not len(x) or not len(y) or len(t) == 1:
        return (None,) * 4
    s, m = math.sqrt(len(x) * len(y) / 12 * (n + 1 - (t**3 - t).sum() / (n * (n - 1)))), len(x) * len(y) / 2
    tail = lambda d: math.erfc((d - 0.5) / s / math.sqrt(2)) / 2
    return u, min(1.0, 2 * tail(abs(u - m))), tail(m - u), tail(u - m)


def close(a, b):
    return (a is None or pd.isna(a)) if b is None or pd.isna(b) else a == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_questions(spark, cleaned):
    rows, got = cleaned.toPandas(), {r.question: r for r in findings.answer_questions(cleaned).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    part = {c: rows[rows.county == c].logerror for c in ("Los_Angeles", "Orange", "Ventura")}
    many = rows.bathroomcnt > 4
    for q, x, y in ((1, part["Los_Angeles"], part["Orange"]), (2, part["Los_Angeles"], part["Ventura"]),
                    (3, part["Orange"], part["Ventura"]), (5, rows[~many].logerror, rows[many].logerror)):
        r = got[q]
        assert (r.n_x, r.n_y) == (len(x), len(y))
        assert all(map(close, (r.statistic, r.p_value, r.p_less, r.p_greater), u_test(x, y)))
    rho = rows.taxvaluedollarcnt.rank().corr(rows.logerror.rank())
    assert close(got[4].statistic, rho) and close(got[4].p_less + got[4].p_greater, 1.0)
    assert (got[4].p_less < got[4].p_greater) == (rho < 0)


def test_questions_without_an_answer(spark):
    schema = "county string, bathroomcnt double, taxvaluedollarcnt double, logerror double"
    for rows in ([], [("Orange", 1.0, 5.0, 0.1)] * 3):
        got = findings.answer_questions(spark.createDataFrame(rows, schema)).toPandas().set_index("question")
        assert got[["statistic", "p_value", "p_less", "p_greater"]].isna().all(axis=None)
        assert got.n_x.loc[[1, 3, 4]].tolist() == [0, len(rows), len(rows)]
    rising = spark.createDataFrame([("Orange", 1.0, float(i), i / 7) for i in range(5)], schema)
    r = findings.answer_questions(rising).where("question = 4").first()
    assert (r.statistic, r.p_value, r.p_less, r.p_greater) == (1.0, 0.0, 1.0, 0.0)


def test_zip_codes(spark, cleaned):
    rows, got = cleaned.toPandas(), findings.errors_by(cleaned, "regionidzip").toPandas().set_index("regionidzip")
    assert set(got.index) == set(rows.regionidzip)
    for code, part in rows.groupby("regionidzip").logerror:
        r, t = got.loc[code], None
        if part.nunique() > 1:
            t = (part.mean() - rows.logerror.mean()) / (part.std() / math.sqrt(len(part)))
        assert r.n == len(part) and close(r.mean_logerror, part.mean()) and close(r.t, t)
        assert r.finding == ("none" if t is None or r.p_value >= 0.05 else "higher" if t > 0 else "lower")
    known = spark.createDataFrame([(1.0, v) for v in (1.0, 2.0, 3.0, 6.0)] + [(2.0, -1.0)] * 4, "regionidzip double, logerror double")
    r = findings.errors_by(known, "regionidzip").where("regionidzip = 1").first()
    assert (r.t, r.p_value) == (pytest.approx(1.851640, abs=1e-6), pytest.approx(0.161162, abs=1e-6))


def test_measures_by_county(spark, cleaned):
    rows, got = cleaned.toPandas(), findings.summarise_measures(cleaned).toPandas().set_index(["measure", "county"])
    assert len(got) == len(findings.MEASURES) * rows.county.nunique()
    for m in findings.MEASURES:
        rho = rows[m].rank().corr(rows.logerror.rank())
        for county, part in rows.groupby("county")[m]:
            r = got.loc[(m, county)]
            want = [part.count(), part.mean(), part.std(), part.min(), *part.quantile([0.25, 0.5, 0.75]), part.max(), rows[m].mean(), rho]
            assert all(map(close, r[["count", "mean", "std", "min", "q25", "q50", "q75", "max", "overall_mean", "rho"]], want))


def test_many_bathrooms_by_county(spark, cleaned):
    rows, got = cleaned.toPandas(), findings.compare_flag(cleaned).toPandas().set_index(["flag", "county"])
    flag = (rows.bathroomcnt > 4).astype(int)
    table = pd.crosstab(flag, rows.county)
    assert len(got) == table.size
    for (f, c), r in got.iterrows():
        assert r.observed == table.loc[f, c] and close(r.share, table.loc[f, c] / table[c].sum())
        assert close(r.expected, table.loc[f].sum() * table[c].sum() / len(rows)) and close(r.overall_share, (flag == f).mean())
    u, p, *_ = u_test(rows[flag == 0].logerror, rows[flag == 1].logerror)
    assert close(got.u.iloc[0], u) and close(got.u_p.iloc[0], p)


def test_density_by_county_and_flag(spark):
    got = findings.class_flag_views(spark, f"{data_root()}/odd").toPandas()
    rows = wrangle_properties(spark, f"{data_root()}/odd").toPandas()
    rows["flag"] = (rows.bathroomcnt > 4).astype(int)
    curves = {key: part.sort_values("point") for key, part in got.groupby(["measure", "county", "flag"])}
    assert set(curves) == {(m, *key) for m in findings.VIEW_MEASURES for key, part in rows.groupby(["county", "flag"])[m] if part.nunique() > 1}
    for (m, county, flag), curve in curves.items():
        v = rows[(rows.county == county) & (rows.flag == flag)][m].to_numpy(float)
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
        want = np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(1) / math.sqrt(2 * math.pi) / len(v) / h
        assert np.allclose(curve.x, x) and np.allclose(curve.density, want) and (curve.n == len(v)).all()


def test_scaling_changes_segments(spark):
    df = read_table(spark, f"{data_root()}/sf0.01", "shoppers")
    got, used = customers.compare_scaling(df).toPandas(), df.toPandas().dropna(subset=["age", "annual_income"])
    assert len(got) == 9 and got.n.sum() == len(used) and got[got.n == 0].mean_age.isna().all()
    centres = np.array([[(p.n * p[f"mean_{c}"]).sum() / p.n.sum() for c in customers.SEGMENT_FEATURES] for _, p in got.groupby("raw_cluster")])
    nearest = ((used[customers.SEGMENT_FEATURES].to_numpy(float)[:, None] - centres) ** 2).sum(2).argmin(1)
    assert np.bincount(nearest).tolist() == got.groupby("raw_cluster").n.sum().tolist()
