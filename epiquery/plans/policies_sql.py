"""Reference SQL for the policy history and the comparison of policy levels."""

from __future__ import annotations

from epiquery.sources.schemas import POLICIES

_DAYS = f"""
cur AS (
  SELECT * FROM country_days
  QUALIFY row_number() OVER (PARTITION BY area_id, date ORDER BY ingested_at DESC) = 1
),
changes AS (
  SELECT *, confirmed - lag(confirmed) OVER w AS new, date - lag(date) OVER w AS covered
  FROM cur WINDOW w AS (PARTITION BY area_id ORDER BY date)
),
coded AS (
  SELECT area_id, administrative_area_level_1 AS country, date, population, new, covered, policy, abs(code) AS level
  FROM (UNPIVOT changes ON {", ".join(POLICIES)} INTO NAME policy VALUE code)
)"""

POLICY_PERIODS_SQL = f"""
WITH {_DAYS},
marked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, policy ORDER BY date)
    - row_number() OVER (PARTITION BY area_id, policy, level ORDER BY date) AS stretch
  FROM coded
)
SELECT country, policy, min(date) AS start_date, max(date) AS end_date, level, description,
  count(*) AS days, CAST(sum(new) AS BIGINT) AS new_confirmed
FROM marked LEFT JOIN policy_levels USING (policy, level)
GROUP BY country, policy, level, description, stretch
"""

CASES_BY_POLICY_LEVEL_SQL = f"""
WITH {_DAYS}
SELECT l.policy, l.level, l.description, count(DISTINCT c.area_id) AS countries,
  CAST(coalesce(sum(c.covered), 0) AS BIGINT) AS days,
  sum(c.new * 1e6 / c.population) / sum(c.covered) AS daily_cases_per_million
FROM policy_levels l
LEFT JOIN coded c ON c.policy = l.policy AND c.level = l.level AND c.new IS NOT NULL AND c.population > 0
GROUP BY l.policy, l.level, l.description
"""
