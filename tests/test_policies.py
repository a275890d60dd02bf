"""Policy history and comparison against SQL, and the report on one country."""

from __future__ import annotations

import datetime as dt

import pytest

from epiquery.plans import country as C
from epiquery.plans import policies as P
from epiquery.plans import policies_sql as S
from epiquery.sources.schemas import COUNTRY
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(P.policy_periods_job, S.POLICY_PERIODS_SQL), (P.cases_by_policy_level_job, S.CASES_BY_POLICY_LEVEL_SQL)],
    ids=["periods", "levels"],
)
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("period", [C.DEFAULT_PERIOD, (10, 2020, 10, 2020), (1, 2020, 2, 2020), (5, 2021, 4, 2021)])
def test_report_agrees_with_the_separate_analyses(spark, odd, period):
    days = spark.read.parquet(f"{odd}/country_days.parquet")
    levels = spark.read.parquet(f"{odd}/policy_levels.parquet")
    name = days.agg({COUNTRY: "max"}).first()[0]
    current = C.current_rows(days)
    report = {r["date"]: r for r in P.country_report(days, levels, name, period).collect()}
    stats = {r["date"]: r for r in C.country_stats(current, period, [name]).collect()}
    assert set(report) == set(stats)
    for day, r in report.items():
        assert r["country"] == name
        assert all(r[c] == stats[day][c] for c in ("daily_confirmed", "daily_deaths", "daily_recovered", "daily_vacs"))
    found: dict[dt.date, set] = {}
    texts: dict[dt.date, dict] = {}
    for r in C.describe_extreme_policies(current, levels, period, [name]).collect():
        found.setdefault(r["date"], set()).add(r["extreme"])
        texts.setdefault(r["date"], {})[r["policy"]] = r["description"]
    want = {d: "both" if len(e) == 2 else e.pop() for d, e in found.items()}
    assert {d: r["extreme"] for d, r in report.items() if r["extreme"]} == want
    assert {d: r["policies"] for d, r in report.items() if r["policies"]} == {
        d: [t[p] for p in sorted(t)] for d, t in texts.items()}
    ends = {r["country"]: r["deaths_at_end"] for r in C.deaths_at_period_end(current, *period[2:]).collect()}
    assert {r["deaths_at_end"] for r in report.values()} <= {ends[name]}


def test_report_on_an_unknown_country_is_empty(spark, odd):
    days = spark.read.parquet(f"{odd}/country_days.parquet")
    assert P.country_report(days, spark.read.parquet(f"{odd}/policy_levels.parquet"), "Nowhere").isEmpty()
