"""New cases and deaths for every country and calendar day, evened out.

Cumulative counters miss days, arrive weekly in some countries, and sometimes
fall when they are corrected, so their plain differences jump and turn
negative.  Here each counter is first replaced by the never-falling series
closest to it, and the increase between two reports is spread over the days
between them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.plans.country import current_rows
from epiquery.sources.schemas import COUNTRY
from epiquery.sources.tables import read_table

COUNTERS = {"confirmed": "new_confirmed", "deaths": "new_deaths"}


def never_falling(values: Iterable[int]) -> np.ndarray:
    """The never-falling series with the least sum of squared differences from whole numbers.

    Neighbours in the wrong order are pooled to their mean until none are left.
    """
    totals: list[int] = []
    sizes: list[int] = []
    for value in values:
        total, size = int(value), 1
        while totals and totals[-1] * size >= total * sizes[-1]:
            total, size = total + totals.pop(), size + sizes.pop()
        totals.append(total)
        sizes.append(size)
    return np.repeat([total / size for total, size in zip(totals, sizes)], sizes)


def daily_increases(days: np.ndarray, values: np.ndarray, calendar: np.ndarray) -> np.ndarray:
    """The increase on each day of ``calendar`` of a counter reported on some days; NaN up to its first and after its last."""
    if len(days) < 2:
        return np.full(len(calendar), np.nan)
    per_day = np.diff(never_falling(values)) / np.diff(days)
    later = np.searchsorted(days, calendar)  # the first report on or after each day
    inside = (later > 0) & (later < len(days))
    return np.where(inside, per_day[np.clip(later - 1, 0, len(per_day) - 1)], np.nan)


def daily_incidence(current: DataFrame) -> DataFrame:
    """country, date, new_confirmed and new_deaths for each calendar day from a country's first to its last current row.

    An increase is null up to and including the day of a counter's first report,
    and after its last.  A country has at most one row a day, so one task easily
    holds it.
    """

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        calendar = np.arange(rows["day"].iloc[0], rows["day"].iloc[-1] + 1)
        out = {"country": rows["country"].iloc[0], "day": calendar}
        for counter, name in COUNTERS.items():
            reported = rows[rows[counter].notna()]
            out[name] = daily_increases(reported["day"].to_numpy(), reported[counter].to_numpy(), calendar)
        return pd.DataFrame(out)

    rows = current.select("area_id", F.col(COUNTRY).alias("country"), F.unix_date("date").alias("day"), *COUNTERS)
    found = rows.groupBy("area_id").applyInPandas(spread, "country string, day int, new_confirmed double, new_deaths double")
    return found.select("country", F.date_from_unix_date("day").alias("date"), *[F.nanvl(c, F.lit(None)).alias(c) for c in COUNTERS.values()])


def daily_incidence_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_incidence(current_rows(read_table(spark, tables, "country_days"), ["area_id", "date", COUNTRY, *COUNTERS]))
