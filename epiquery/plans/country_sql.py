"""Reference SQL for the country analytics, written independently of the Spark plans.

Each constant states, in plain window SQL over the raw tables (``country_days``,
``policy_levels``), what the matching job in :mod:`epiquery.plans.country`
returns.  The tests run them with DuckDB and compare.
"""

from __future__ import annotations

from epiquery.sources.schemas import POLICIES

_CURRENT = """
cur AS (
  SELECT * FROM country_days
  QUALIFY row_number() OVER (PARTITION BY area_id, date ORDER BY ingested_at DESC) = 1
)"""

_POLICY_ABS = ",\n  ".join(f"CAST(abs({p}) AS INTEGER) AS {p}" for p in POLICIES)

CURRENT_ROWS_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

LIST_COUNTRIES_SQL = "SELECT DISTINCT administrative_area_level_1 AS country FROM country_days"

COUNTRY_DAY_CONFLICTS_SQL = """
SELECT area_id, date, any_value(administrative_area_level_1) AS country,
       count(DISTINCT ingested_at) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM country_days GROUP BY area_id, date HAVING count(DISTINCT ingested_at) >= 2
"""

DAILY_DELTAS_SQL = f"""
WITH {_CURRENT}
SELECT administrative_area_level_1 AS country, date, row_number() OVER w - 1 AS ID,
  confirmed, deaths, recovered, people_vaccinated,
  lag(confirmed) OVER w AS prev_confirmed, lag(deaths) OVER w AS prev_deaths,
  lag(recovered) OVER w AS prev_recovered, lag(people_vaccinated) OVER w AS prev_vac,
  confirmed - lag(confirmed) OVER w AS daily_confirmed, deaths - lag(deaths) OVER w AS daily_deaths,
  recovered - lag(recovered) OVER w AS daily_recovered,
  people_vaccinated - lag(people_vaccinated) OVER w AS daily_vacs
FROM cur WINDOW w AS (PARTITION BY area_id ORDER BY date)
"""


def _ffill(c: str) -> str:
    return (
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY area_id ORDER BY date "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )


FORWARD_FILL_COUNTERS_SQL = f"""
WITH {_CURRENT}
SELECT administrative_area_level_1 AS country, date,
  {", ".join(f"{_ffill(c)} AS {c}" for c in ["confirmed", "deaths", "recovered", "tests", "people_vaccinated", "vaccines"])}
FROM cur
"""


def map_metric_sql(metric: str) -> str:
    return f"""
WITH {_CURRENT}
SELECT strftime(date, '%Y-%m-%d') AS date, administrative_area_level_1 AS country, {_ffill(metric)} AS {metric}
FROM cur ORDER BY country, date
"""


MAP_CONFIRMED_SQL = map_metric_sql("confirmed")
MAP_DEATHS_SQL = map_metric_sql("deaths")
MAP_RECOVERED_SQL = map_metric_sql("recovered")
MAP_VACCINES_SQL = map_metric_sql("vaccines")

MAP_FRAMES_SQL = f"""
WITH {_CURRENT},
f AS (SELECT administrative_area_level_1 AS country, date,
  {", ".join(f"{_ffill(c)} AS {c}" for c in ["confirmed", "deaths", "recovered", "vaccines"])} FROM cur)
SELECT strftime(date, '%Y-%m-%d') AS date, country, 'confirmed' AS metric, confirmed AS value FROM f
UNION ALL SELECT strftime(date, '%Y-%m-%d'), country, 'deaths', deaths FROM f
UNION ALL SELECT strftime(date, '%Y-%m-%d'), country, 'recovered', recovered FROM f
UNION ALL SELECT strftime(date, '%Y-%m-%d'), country, 'vaccines', vaccines FROM f
"""

# Default period: 2020-03-01 to 2021-02-28.
_PERIOD = "date BETWEEN DATE '2020-03-01' AND DATE '2021-02-28'"

COUNTRY_STATS_SQL = f"""
WITH {_CURRENT}, p AS (SELECT * FROM cur WHERE {_PERIOD})
SELECT administrative_area_level_1 AS country, date,
  CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
  deaths, lag(deaths) OVER w AS prev_deaths,
  deaths - lag(deaths) OVER w AS daily_deaths, confirmed - lag(confirmed) OVER w AS daily_confirmed,
  people_vaccinated - lag(people_vaccinated) OVER w AS daily_vacs,
  recovered - lag(recovered) OVER w AS daily_recovered,
  row_number() OVER w - 1 AS ID
FROM p WINDOW w AS (PARTITION BY area_id ORDER BY date)
"""

DEATHS_AT_PERIOD_END_SQL = f"""
WITH {_CURRENT}
SELECT administrative_area_level_1 AS country,
  max(CASE WHEN date = DATE '2021-02-28' THEN deaths END) AS deaths_at_end
FROM cur GROUP BY area_id, administrative_area_level_1
"""

RATE_SERIES_SQL = f"""
WITH s AS ({COUNTRY_STATS_SQL}),
n AS (SELECT *, count(*) OVER (PARTITION BY country) AS n FROM s)
SELECT country, ID,
  CAST(year(date) AS VARCHAR) || '-' || CAST(month(date) AS VARCHAR) || '-' || CAST(day(date) AS VARCHAR) AS date_label,
  daily_confirmed, daily_deaths, daily_recovered, daily_vacs
FROM n WHERE ID >= 1 AND (ID - 1) % greatest(n // 10, 1) = 0
"""


def _changes(period_filter: str, partition: str) -> str:
    return f"""
WITH {_CURRENT}, p AS (SELECT * FROM cur WHERE {period_filter}),
d AS (SELECT *, abs(confirmed - lag(confirmed) OVER (PARTITION BY {partition} ORDER BY date)) AS abs_delta FROM p)
"""


def _policy_days_sql(agg: str) -> str:
    return f"""
{_changes(_PERIOD, "area_id")}
SELECT administrative_area_level_1 AS country, date,
  CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, CAST(year(date) AS INTEGER) AS year,
  {_POLICY_ABS},
  abs_delta AS daily_confirmed
FROM d
WHERE abs_delta IS NOT NULL
  AND abs_delta = (SELECT {agg}(abs_delta) FROM d d2 WHERE d2.area_id = d.area_id)
"""


MIN_POLICY_DAYS_SQL = _policy_days_sql("min")
MAX_POLICY_DAYS_SQL = _policy_days_sql("max")

MONTHLY_POLICY_EXTREMES_SQL = f"""
{_changes("TRUE", "area_id, year(date), month(date)")},
e AS (SELECT area_id, year(date) AS y, month(date) AS m, min(abs_delta) AS lo, max(abs_delta) AS hi
      FROM d WHERE abs_delta IS NOT NULL GROUP BY 1, 2, 3)
SELECT d.administrative_area_level_1 AS country, CAST(e.y AS INTEGER) AS year, CAST(e.m AS INTEGER) AS month,
  x.extreme, d.date, d.abs_delta AS daily_confirmed
FROM d JOIN e ON d.area_id = e.area_id AND year(d.date) = e.y AND month(d.date) = e.m
CROSS JOIN (VALUES ('min'), ('max')) x(extreme)
WHERE (x.extreme = 'min' AND d.abs_delta = e.lo) OR (x.extreme = 'max' AND d.abs_delta = e.hi)
"""

_UNPIVOT_CODES = "\nUNION ALL ".join(
    f"SELECT country, date, '{p}' AS policy, {p} AS code FROM c" for p in POLICIES
)

DESCRIBE_POLICIES_SQL = f"""
WITH {_CURRENT}, c AS (SELECT administrative_area_level_1 AS country, * FROM cur),
u AS ({_UNPIVOT_CODES})
SELECT u.country, u.date, u.policy, u.code, CAST(abs(u.code) AS INTEGER) AS level, l.description
FROM u LEFT JOIN policy_levels l ON l.policy = u.policy AND l.level = abs(u.code)
"""

_EXTREME_DAYS = "\nUNION ALL ".join(
    f"SELECT country, extreme, date, daily_confirmed, '{p}' AS policy, {p} AS level FROM x" for p in POLICIES
)

DESCRIBE_EXTREME_POLICIES_SQL = f"""
WITH mn AS ({MIN_POLICY_DAYS_SQL}), mx AS ({MAX_POLICY_DAYS_SQL}),
x AS (SELECT 'min' AS extreme, * FROM mn UNION ALL SELECT 'max' AS extreme, * FROM mx),
u AS ({_EXTREME_DAYS})
SELECT u.country, u.extreme, u.date, u.daily_confirmed, u.policy, u.level, l.description
FROM u LEFT JOIN policy_levels l ON l.policy = u.policy AND l.level = u.level
"""

_COUNTERS = ("confirmed", "deaths", "recovered", "tests", "people_vaccinated", "vaccines")

WORLD_TOTALS_SQL = f"""
WITH {_CURRENT},
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM country_days),
filled AS (
  SELECT d.date, c.area_id,
    {", ".join(f"last_value(c.{n} IGNORE NULLS) OVER w AS {n}" for n in _COUNTERS)}
  FROM (SELECT days.date, a.area_id FROM days, (SELECT DISTINCT area_id FROM cur) a) d
  LEFT JOIN cur c ON c.area_id = d.area_id AND c.date = d.date
  WINDOW w AS (PARTITION BY d.area_id ORDER BY d.date)
)
SELECT date, count(area_id) AS countries_reporting,
  {", ".join(f"CAST(sum({n}) AS BIGINT) AS {n}" for n in _COUNTERS)}
FROM filled GROUP BY date
"""
