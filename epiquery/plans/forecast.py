"""Forecasts of new confirmed cases, also made for past months to show their error.

The two weeks after an origin are forecast from the last two weeks known at it,
carried on by a share of their trend.  How much of a trend lasts is learnt from
earlier forecasts of all countries, as far as their outcome was known at the
origin, so a later row never changes an earlier forecast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiquery.operators.versions import latest_versions
from epiquery.plans.country import KEY
from epiquery.plans.incidence import daily_increases
from epiquery.session import materialize
from epiquery.sources.schemas import COUNTRY
from epiquery.sources.tables import read_table

# Days forecast, and days that a forecast starts from.
DAYS = 14
# Trends and changes beyond this factor (as a logarithm) count as this much.
MOST = 1.5
# Forecasts without trend or change added to those learnt from, so that a few do not decide.
PRIOR = 10
# Stands for rows that no origin knows.
NEVER = 2**31 - 1


def forecast_origins(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first day of each month after ``first`` and up to ``last``, and the day after ``last``."""
    months = [dt.date(y, m, 1) for y in range(first.year, last.year + 1) for m in range(1, 13)]
    return sorted({*(m for m in months if first < m <= last), last + dt.timedelta(1)})


def _cases(rows: pd.DataFrame) -> pd.Series:
    """New cases by day from the latest version of each day; ``rows`` are in order of day and version."""
    rows = rows.drop_duplicates("day", keep="last").dropna(subset="confirmed")
    if len(rows) < 2:
        return pd.Series(dtype=float)
    days = rows["day"].to_numpy()
    calendar = np.arange(days[0] + 1, days[-1] + 1)
    return pd.Series(daily_increases(days, rows["confirmed"].to_numpy(), calendar), index=calendar)


def _outcome(cases: pd.Series, origin: int) -> float:
    """Cases on the days forecast at an origin; NaN unless all are known."""
    found = cases.loc[origin : origin + DAYS - 1]
    return found.sum() if len(found) == DAYS else np.nan


def _log_ratio(after: float, before: float) -> float:
    return float(np.clip(np.log((after + 1) / (before + 1)), -MOST, MOST))


def forecast_cases(country_days: DataFrame) -> DataFrame:
    """country, origin, predicted, actual and repeated (the last 14 known days again) for each origin.

    ``country_days`` may hold revisions.  A country has a forecast once 14 days
    of new cases are known; ``actual`` is null until all 14 days forecast are.
    """
    first, last = country_days.agg(F.min("date"), F.max("date")).first()
    origins = forecast_origins(first, last) if first else []
    numbers = [(o - dt.date(1970, 1, 1)).days for o in origins]

    # of the versions that reach the same origins only the latest is needed
    reached = F.filter(F.array(*map(F.lit, numbers)), lambda o: F.date_from_unix_date(o).cast("timestamp_ntz") > F.col("ingested_at"))
    versions = latest_versions(
        country_days.withColumn("known", F.coalesce(F.get(reached.cast("array<int>"), F.lit(0)), F.lit(NEVER))),
        [KEY, "date", "known"], "ingested_at", [COUNTRY, "confirmed"],
    )

    def forecasts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["day", "known"])
        final, found, earlier = _cases(rows), [], None
        for origin in numbers:
            cases = _cases(rows[rows["known"] <= origin])
            if len(cases) < DAYS:
                continue
            half = DAYS // 2
            repeated = cases.iloc[-DAYS:].sum()
            trend = _log_ratio(cases.iloc[-half:].sum(), cases.iloc[-DAYS:-half].sum())
            past = change = np.nan
            if earlier and not np.isnan(outcome := _outcome(cases, earlier[0])):
                past, change = earlier[2], _log_ratio(outcome, earlier[1])
            earlier = origin, repeated, trend
            found.append((rows["country"].iloc[0], origin, repeated, trend, past, change, _outcome(final, origin)))
        return pd.DataFrame(found, columns=["country", "origin", "repeated", "trend", "past", "change", "actual"])

    rows = versions.select(KEY, F.col(COUNTRY).alias("country"), F.unix_date("date").alias("day"), "known", "confirmed")
    made = materialize(
        rows.groupBy(KEY).applyInPandas(
            forecasts, "country string, origin int, repeated double, trend double, past double, change double, actual double"
        ),
        "forecasts",
    )

    learnt = made.where(~F.isnan("change"))
    x, y = F.col("past"), F.col("change")
    sums = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    by_origin = made.select("origin").distinct().join(
        learnt.groupBy("origin").agg(*[F.sum(c).alias(name) for name, c in sums.items()]), "origin", "left"
    )
    so_far = Window.orderBy("origin").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    weights = by_origin.select("origin", *[F.coalesce(F.sum(c).over(so_far), F.lit(0.0)).alias(c) for c in sums])
    weights = weights.withColumn("n", F.col("n") + PRIOR)
    lasting = F.expr("(xy - x * y / n) / (xx - x * x / n + 1)")
    weights = weights.withColumn("lasting", lasting).select("origin", "lasting", F.expr("(y - lasting * x) / n").alias("drift"))

    predicted = F.expr("greatest((repeated + 1) * exp(drift + lasting * trend) - 1, 0D)")
    return made.join(F.broadcast(weights), "origin").select(
        "country",
        F.date_from_unix_date("origin").alias("origin"),
        predicted.alias("predicted"),
        F.nanvl("actual", F.lit(None)).alias("actual"),
        "repeated",
    )


# --- jobs over a folder of tables -----------------------------------------

def forecast_cases_job(spark: SparkSession, tables: str) -> DataFrame:
    return forecast_cases(read_table(spark, tables, "country_days"))
