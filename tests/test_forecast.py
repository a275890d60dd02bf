"""Forecasts: what they start from, what they may know, and their error."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiquery.plans.country import current_rows
from epiquery.plans.forecast import forecast_cases, forecast_origins
from epiquery.plans.incidence import daily_incidence
from epiquery.sources.tables import read_table


def test_origins():
    day = dt.date
    assert forecast_origins(day(2020, 1, 1), day(2020, 3, 1)) == [day(2020, 2, 1), day(2020, 3, 1), day(2020, 3, 2)]
    assert forecast_origins(day(2020, 12, 5), day(2021, 1, 31)) == [day(2021, 1, 1), day(2021, 2, 1)]


def by_country(days):
    found = {}
    for r in daily_incidence(current_rows(days)).where("new_confirmed is not null").orderBy("date").collect():
        found.setdefault(r["country"], {})[r["date"]] = r["new_confirmed"]
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_known_rows_and_error(spark, request, which):
    days = read_table(spark, request.getfixturevalue(which), "country_days")
    rows = forecast_cases(days).toPandas()
    assert len(rows) and not rows.duplicated(["country", "origin"]).any() and (rows["predicted"] >= 0).all()

    cases = by_country(days)
    for r in rows.itertuples():
        after = [cases.get(r.country, {}).get(r.origin + dt.timedelta(n)) for n in range(14)]
        assert np.isnan(r.actual) if None in after else r.actual == pytest.approx(sum(after))

    origin = sorted(rows["origin"].unique())[len(rows["origin"].unique()) // 2]
    known = days.where(F.col("ingested_at") < F.lit(dt.datetime.combine(origin, dt.time())).cast("timestamp_ntz"))
    at_origin = rows[rows["origin"] == origin].set_index("country")
    enough = {c: list(v.values()) for c, v in by_country(known).items() if len(v) >= 14}
    assert set(at_origin.index) == set(enough)
    for country, values in enough.items():
        assert at_origin.loc[country, "repeated"] == pytest.approx(sum(values[-14:]))

    # without the rows ingested later, an earlier forecast is the same
    latest = known.agg(F.max("date")).first()[0]
    before = forecast_cases(known).where(F.col("origin") <= F.lit(min(origin, latest))).toPandas()
    joined = before.merge(rows, on=["country", "origin"])
    assert len(joined) == len(before) > 0
    assert joined["predicted_x"].to_numpy() == pytest.approx(joined["predicted_y"].to_numpy())

    ended = rows.dropna(subset="actual")
    error = {c: (np.log1p(ended[c]) - np.log1p(ended["actual"])).abs().mean() for c in ("predicted", "repeated")}
    assert error["predicted"] < error["repeated"]


def test_no_rows(spark, odd):
    assert forecast_cases(read_table(spark, odd, "country_days").limit(0)).isEmpty()
