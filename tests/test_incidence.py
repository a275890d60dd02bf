"""Evened-out daily cases against their definition, written out slowly."""

import datetime as dt
import random

import numpy as np
import pytest

from epiquery.plans.country import current_rows
from epiquery.plans.incidence import daily_incidence, daily_incidence_job, never_falling
from epiquery.sources.tables import read_table


def slow_never_falling(values):
    """At each place the largest, over starts, of the smallest mean, over ends, of the stretch around it."""
    n = len(values)
    return [max(min(np.mean(values[a : b + 1]) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_closest_never_falling_series():
    rng = random.Random(2)
    for _ in range(60):
        values = [rng.randint(0, 30) for _ in range(rng.randint(1, 14))]
        assert never_falling(values) == pytest.approx(slow_never_falling(values))
    assert never_falling([]).tolist() == [] and never_falling([1, 2, 2, 9]).tolist() == [1, 2, 2, 9]


def test_increases_are_spread_over_missed_days(spark):
    day = lambda n: dt.date(2021, 2, 25) + dt.timedelta(n)
    rows = [("a", "A", day(n), c, d, 1) for n, c, d in [(0, None, 1), (1, 10, None), (3, 20, None), (4, 17, None), (8, 26, None), (9, None, None)]]
    rows.append(("b", "B", day(0), 5, 5, 1))
    columns = "area_id string, administrative_area_level_1 string, date date, confirmed long, deaths long, tests int"
    found = daily_incidence(spark.createDataFrame(rows, columns)).orderBy("country", "date").collect()
    assert [r["date"] for r in found] == [day(n) for n in range(10)] + [day(0)]
    assert [r["new_confirmed"] for r in found] == [None, None, 4.25, 4.25, 0, 1.875, 1.875, 1.875, 1.875, None, None]
    assert all(r["new_deaths"] is None for r in found)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_laws_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    found = daily_incidence_job(spark, folder).toPandas()
    current = current_rows(read_table(spark, folder, "country_days")).toPandas()
    assert len(found) == len(found.drop_duplicates(["country", "date"]))
    assert not (found["new_confirmed"] < 0).any() and not (found["new_deaths"] < 0).any()
    for country, rows in current.groupby("administrative_area_level_1"):
        own = found[found["country"] == country]
        assert len(own) == (rows["date"].max() - rows["date"].min()).days + 1
        values = rows.sort_values("date")["confirmed"].dropna()
        if len(values) > 1 and values.is_monotonic_increasing:
            assert own["new_confirmed"].sum() == pytest.approx(values.iloc[-1] - values.iloc[0])
