"""Operators against brute-force pandas versions, and plan shapes that scale."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from epiquery.operators.series import forward_fill, previous_values, stride_positions
from epiquery.operators.versions import latest_versions
from epiquery.plans import country as C
from epiquery.plans import search as Q


def _random_series(seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    # Key "hot" holds most rows; others are short, with whole months missing.
    for key, n in [("hot", 400), ("b", 40), ("c", 3), ("d", 1)]:
        days = np.sort(rng.choice(900, size=n, replace=False))
        for d in days:
            v = None if rng.random() < 0.3 else int(rng.integers(-50, 1000))
            w = None if rng.random() < 0.6 else int(rng.integers(0, 9))
            rows.append((key, dt.date(2020, 1, 1) + dt.timedelta(days=int(d)), v, w))
    # A stretch where "b" reports only nulls for several months.
    rows += [("b", dt.date(2023, m, 3), None, None) for m in range(1, 6)]
    rows += [("b", dt.date(2023, 7, 1), 5, 7)]
    return pd.DataFrame(rows, columns=["k", "date", "v", "w"])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_values_and_fill_match_pandas(spark, seed):
    pdf = _random_series(seed)
    df = spark.createDataFrame(pdf, "k string, date date, v long, w long")
    got = previous_values(df, ["k"], "date", ["v", "w"], ["pv", "pw"], index="ID").toPandas()
    ref = pdf.sort_values(["k", "date"]).copy()
    ref["pv"] = ref.groupby("k")["v"].shift(1)
    ref["pw"] = ref.groupby("k")["w"].shift(1)
    ref["ID"] = ref.groupby("k").cumcount()
    m = ref.merge(got, on=["k", "date"], suffixes=("", "_got"))
    assert len(m) == len(pdf)
    for c in ["pv", "pw", "ID"]:
        a, b = m[c].astype("Float64"), m[f"{c}_got"].astype("Float64")
        assert ((a == b) | (a.isna() & b.isna())).all(), c

    filled = forward_fill(df, ["k"], "date", ["v", "w"]).toPandas()
    ref2 = pdf.sort_values(["k", "date"]).copy()
    ref2[["v", "w"]] = ref2.groupby("k")[["v", "w"]].ffill()
    m2 = ref2.merge(filled, on=["k", "date"], suffixes=("", "_got"))
    for c in ["v", "w"]:
        a, b = m2[c].astype("Float64"), m2[f"{c}_got"].astype("Float64")
        assert ((a == b) | (a.isna() & b.isna())).all(), c
    # Filling twice equals filling once.
    again = forward_fill(spark.createDataFrame(filled), ["k"], "date", ["v", "w"])
    assert again.exceptAll(spark.createDataFrame(filled)).count() == 0


@pytest.mark.parametrize("n,kept", [(1, []), (7, [1, 2, 3, 4, 5, 6]), (10, list(range(1, 10))),
                                    (31, list(range(1, 31, 3))), (365, list(range(1, 365, 36)))])
def test_stride_positions(spark, n, kept):
    df = spark.createDataFrame([("a", i) for i in range(n)], "k string, ID long")
    got = sorted(r["ID"] for r in stride_positions(df, ["k"], "ID").collect())
    assert got == kept


def test_latest_versions_with_many_revisions_of_one_key(spark):
    rows = [("a", 1, t, f"v{t}") for t in range(500)] + [("a", 1, 499, "v499"), ("b", 2, 0, None)]
    df = spark.createDataFrame(rows, "area string, day int, ts int, value string")
    got = {(r["area"], r["day"]): (r["ts"], r["value"]) for r in latest_versions(df, ["area", "day"], "ts").collect()}
    assert got == {("a", 1): (499, "v499"), ("b", 2): (0, None)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [C.daily_deltas_job, C.forward_fill_counters_job, C.country_stats_job, C.min_policy_days_job,
            C.monthly_policy_extremes_job, C.map_frames_job],
    ids=lambda j: j.__name__,
)
def test_country_plans_have_no_single_partition_step(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "job", [C.daily_deltas_job, C.forward_fill_counters_job, C.country_stats_job, C.map_frames_job],
    ids=lambda j: j.__name__,
)
def test_country_series_scan_their_table_once(spark, sf0001, job):
    assert _plan(job(spark, sf0001)).count("FileScan") == 1


def test_search_uses_batched_python_only(spark, sf0001):
    plan = _plan(Q.hash_embed_documents_job(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("seed", [11, 12])
def test_deltas_without_nulls_telescope(spark, seed):
    rng = np.random.default_rng(seed)
    days = np.sort(rng.choice(1000, size=120, replace=False))
    values = rng.integers(-100, 100000, size=len(days))
    rows = [("x", dt.date(2020, 1, 1) + dt.timedelta(days=int(d)), int(v)) for d, v in zip(days, values)]
    df = spark.createDataFrame(rows, "k string, date date, v long")
    out = previous_values(df, ["k"], "date", ["v"], ["pv"]).selectExpr("sum(v - pv) AS s").first()["s"]
    assert out == int(values[-1] - values[0])
