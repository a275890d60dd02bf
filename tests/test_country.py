"""Country analytics against independent window SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from epiquery.plans import country as C
from epiquery.plans import country_sql as S
from tests.compare import assert_same, duck

CASES = [
    (C.current_rows_job, S.CURRENT_ROWS_SQL),
    (C.list_countries_job, S.LIST_COUNTRIES_SQL),
    (C.country_day_conflicts_job, S.COUNTRY_DAY_CONFLICTS_SQL),
    (C.daily_deltas_job, S.DAILY_DELTAS_SQL),
    (C.forward_fill_counters_job, S.FORWARD_FILL_COUNTERS_SQL),
    (C.country_stats_job, S.COUNTRY_STATS_SQL),
    (C.deaths_at_period_end_job, S.DEATHS_AT_PERIOD_END_SQL),
    (C.rate_series_job, S.RATE_SERIES_SQL),
    (C.map_confirmed_job, S.MAP_CONFIRMED_SQL),
    (C.map_deaths_job, S.MAP_DEATHS_SQL),
    (C.map_recovered_job, S.MAP_RECOVERED_SQL),
    (C.map_vaccines_job, S.MAP_VACCINES_SQL),
    (C.map_frames_job, S.MAP_FRAMES_SQL),
    (C.world_totals_job, S.WORLD_TOTALS_SQL),
    (C.min_policy_days_job, S.MIN_POLICY_DAYS_SQL),
    (C.max_policy_days_job, S.MAX_POLICY_DAYS_SQL),
    (C.monthly_policy_extremes_job, S.MONTHLY_POLICY_EXTREMES_SQL),
    (C.describe_policies_job, S.DESCRIBE_POLICIES_SQL),
    (C.describe_extreme_policies_job, S.DESCRIBE_EXTREME_POLICIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)
