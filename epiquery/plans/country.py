"""Country-by-day epidemic analytics.

Input is the ingested ``country_days`` table: one row per country, day and
ingestion, where later ingestions revise earlier rows.  Every analysis reads
the *current* rows (the latest ingestion of each country-day) and works per
country in date order: daily changes of cumulative counters, gap filling for
map frames, downsampled chart series, and the policy codes in force on the days
of smallest and largest change.

All series work is keyed by ``area_id`` (one name per id and back) and uses the
window operators of :mod:`epiquery.operators.series`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiquery.functions.dates import date_label, month_period
from epiquery.operators.joins import broadcast_if_small
from epiquery.operators.series import forward_fill, previous_values, stride_positions
from epiquery.operators.versions import latest_versions, version_conflicts
from epiquery.sources.schemas import COUNTERS, COUNTRY, POLICIES
from epiquery.sources.tables import read_table

KEY = "area_id"

# Default statistics period: March 2020 to February 2021.
DEFAULT_PERIOD = (3, 2020, 2, 2021)

# Counters used by the daily statistics, with the names of their previous
# values and deltas.
DELTA_COUNTERS = [
    ("confirmed", "prev_confirmed", "daily_confirmed"),
    ("deaths", "prev_deaths", "daily_deaths"),
    ("recovered", "prev_recovered", "daily_recovered"),
    ("people_vaccinated", "prev_vac", "daily_vacs"),
]

# The four metrics drawn on the world map.  The map uses doses given
# (vaccines), not people_vaccinated.
MAP_METRICS = ["confirmed", "deaths", "recovered", "vaccines"]


def current_rows(country_days: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per (area_id, date) the row with the greatest ingested_at, columns unchanged.

    ``columns`` names the columns the caller needs (all when omitted), so the
    scan reads only those.
    """
    return latest_versions(country_days, [KEY, "date"], "ingested_at", columns)


def country_day_conflicts(country_days: DataFrame) -> DataFrame:
    """Country-days ingested in two or more distinct versions."""
    return version_conflicts(country_days, [KEY, "date"], "ingested_at", {"country": COUNTRY}).select(
        KEY, "date", "country", "versions", "first_ingested_at", "last_ingested_at"
    )


def list_countries(country_days: DataFrame) -> DataFrame:
    """Distinct country names exactly as stored."""
    return country_days.select(F.col(COUNTRY).alias("country")).where(F.col("country").isNotNull()).distinct()


def _with_deltas(df: DataFrame, counters: Sequence[tuple[str, str, str]], index: str | None = "ID") -> DataFrame:
    out = previous_values(
        df, [KEY], "date", [c for c, _, _ in counters], [p for _, p, _ in counters], index=index
    )
    return out.withColumns({d: F.col(c) - F.col(p) for c, p, d in counters})


def daily_deltas(current: DataFrame, keep_key: bool = False) -> DataFrame:
    """Row-to-row changes of four counters for every country over the whole span."""
    cols = [c for c, _, _ in DELTA_COUNTERS]
    out = _with_deltas(current.select(KEY, F.col(COUNTRY).alias("country"), "date", *cols), DELTA_COUNTERS)
    return out.select(
        *([KEY] if keep_key else []),
        "country",
        "date",
        "ID",
        *cols,
        *[p for _, p, _ in DELTA_COUNTERS],
        *[d for _, _, d in DELTA_COUNTERS],
    )


def forward_fill_counters(current: DataFrame) -> DataFrame:
    """All six counters with nulls replaced by the country's last earlier value."""
    df = current.select(KEY, F.col(COUNTRY).alias("country"), "date", *COUNTERS)
    return forward_fill(df, [KEY], "date", COUNTERS).select("country", "date", *COUNTERS)


def in_period(
    df: DataFrame,
    period: tuple[int, int, int, int] = DEFAULT_PERIOD,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the month range (inclusive) and, optionally, of the named countries only."""
    start, end = month_period(*period)
    out = df.where(F.col("date").between(F.lit(start), F.lit(end)))
    if countries is not None:
        out = out.where(F.col(COUNTRY).isin(list(countries)))
    return out


def country_stats(
    current: DataFrame,
    period: tuple[int, int, int, int] = DEFAULT_PERIOD,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Daily changes within a period; rows outside it are dropped before differencing."""
    cols = [c for c, _, _ in DELTA_COUNTERS]
    df = in_period(current, period, countries).select(KEY, F.col(COUNTRY).alias("country"), "date", *cols)
    out = _with_deltas(df, DELTA_COUNTERS)
    return out.select(
        "country",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        "deaths",
        "prev_deaths",
        "daily_deaths",
        "daily_confirmed",
        "daily_vacs",
        "daily_recovered",
        "ID",
    )


def deaths_at_period_end(current: DataFrame, end_month: int = 2, end_year: int = 2021) -> DataFrame:
    """The all-time death count on each country's row dated exactly the period's last day."""
    _, end = month_period(end_month, end_year, end_month, end_year)
    return current.groupBy(KEY).agg(
        F.first(COUNTRY).alias("country"),
        F.max(F.when(F.col("date") == F.lit(end), F.col("deaths"))).alias("deaths_at_end"),
    ).select("country", "deaths_at_end")


def rate_series(stats: DataFrame, points: int = 10) -> DataFrame:
    """About ``points`` evenly spaced rows per country of :func:`country_stats`, with short date labels."""
    sampled = stride_positions(stats, ["country"], "ID", points)
    return sampled.select(
        "country",
        "ID",
        date_label("date").alias("date_label"),
        "daily_confirmed",
        "daily_deaths",
        "daily_recovered",
        "daily_vacs",
    )


def map_metric(current: DataFrame, metric: str) -> DataFrame:
    """One filled map metric per country and date, ordered by country then date."""
    df = current.select(KEY, F.col(COUNTRY).alias("country"), "date", metric)
    filled = forward_fill(df, [KEY], "date", [metric])
    return filled.orderBy("country", "date").select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "country", metric
    )


def map_frames(current: DataFrame, keep_key: bool = False) -> DataFrame:
    """All four map metrics filled in one pass, unpivoted to (date, country, metric, value)."""
    df = current.select(KEY, F.col(COUNTRY).alias("country"), "date", *MAP_METRICS)
    filled = forward_fill(df, [KEY], "date", MAP_METRICS)
    long = filled.unpivot([KEY, "country", "date"], MAP_METRICS, "metric", "value")
    return long.select(
        *([KEY] if keep_key else []),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "country",
        "metric",
        "value",
    )


# --- policy extremes -------------------------------------------------------

def _abs_policies() -> list:
    return [F.abs(F.col(p)).cast("int").alias(p) for p in POLICIES]


def _period_changes(current: DataFrame, period, countries, per_month: bool) -> DataFrame:
    """Absolute change of confirmed per row, between consecutive rows of the period (or month)."""
    df = in_period(current, period, countries) if period is not None else current
    df = df.select(KEY, F.col(COUNTRY).alias("country"), "date", "confirmed", *POLICIES)
    series = [KEY]
    if per_month:
        df = df.withColumn("_month", F.trunc("date", "month"))
        series = [KEY, "_month"]
    out = previous_values(df, series, "date", ["confirmed"], ["prev_confirmed"])
    return out.withColumn("abs_delta", F.abs(F.col("confirmed") - F.col("prev_confirmed"))).where(
        F.col("abs_delta").isNotNull()
    )


def _extreme_days(changes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows tied for the smallest or largest abs_delta per group, tagged 'min' / 'max'.

    The extremes are a grouped aggregate (combined map-side) joined back, so a
    country with very many rows is never ranked inside one task.
    """
    bounds = changes.groupBy(*group).agg(
        F.min("abs_delta").alias("_lo"), F.max("abs_delta").alias("_hi")
    )
    joined = changes.join(bounds, list(group))
    lo = joined.where(F.col("abs_delta") == F.col("_lo")).withColumn("extreme", F.lit("min"))
    hi = joined.where(F.col("abs_delta") == F.col("_hi")).withColumn("extreme", F.lit("max"))
    return lo.unionByName(hi).drop("_lo", "_hi")


def _policy_day_rows(days: DataFrame) -> DataFrame:
    return days.select(
        "country",
        "date",
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.year("date").alias("year"),
        *_abs_policies(),
        F.col("abs_delta").alias("daily_confirmed"),
    )


def policy_extreme_days(
    current: DataFrame,
    period: tuple[int, int, int, int] = DEFAULT_PERIOD,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Both extremes at once: every qualifying day with an ``extreme`` tag."""
    return _extreme_days(_period_changes(current, period, countries, per_month=False), [KEY])


def min_policy_days(current: DataFrame, period=DEFAULT_PERIOD, countries=None) -> DataFrame:
    """Days tied for the smallest absolute change in confirmed, with absolute policy codes."""
    days = policy_extreme_days(current, period, countries).where(F.col("extreme") == "min")
    return _policy_day_rows(days)


def max_policy_days(current: DataFrame, period=DEFAULT_PERIOD, countries=None) -> DataFrame:
    """Days tied for the largest absolute change in confirmed, with absolute policy codes."""
    days = policy_extreme_days(current, period, countries).where(F.col("extreme") == "max")
    return _policy_day_rows(days)


def monthly_policy_extremes(current: DataFrame) -> DataFrame:
    """Per country and calendar month, the days of smallest and largest absolute change."""
    changes = _period_changes(current, None, None, per_month=True).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    days = _extreme_days(changes, [KEY, "year", "month"])
    return days.select(
        "country", "year", "month", "extreme", "date", F.col("abs_delta").alias("daily_confirmed")
    )


def _label(long: DataFrame, policy_levels: DataFrame) -> DataFrame:
    codebook = broadcast_if_small(policy_levels.select("policy", "level", "description"))
    return long.join(codebook, ["policy", "level"], "left")


def describe_policies(current: DataFrame, policy_levels: DataFrame) -> DataFrame:
    """Every current country-day's 14 codes, one row per policy, with the codebook text."""
    df = current.select(F.col(COUNTRY).alias("country"), "date", *POLICIES)
    long = df.unpivot(["country", "date"], POLICIES, "policy", "code").withColumn(
        "level", F.abs(F.col("code")).cast("int")
    )
    return _label(long, policy_levels).select("country", "date", "policy", "code", "level", "description")


def describe_extreme_policies(
    current: DataFrame,
    policy_levels: DataFrame,
    period: tuple[int, int, int, int] = DEFAULT_PERIOD,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """The policies in force on each country's extreme days, labelled from the codebook."""
    days = policy_extreme_days(current, period, countries).select(
        "country", "extreme", "date", F.col("abs_delta").alias("daily_confirmed"), *_abs_policies()
    )
    long = days.unpivot(["country", "extreme", "date", "daily_confirmed"], POLICIES, "policy", "level")
    return _label(long, policy_levels).select(
        "country", "extreme", "date", "daily_confirmed", "policy", "level", "description"
    )


# --- jobs over a folder of tables -----------------------------------------

def _current(spark: SparkSession, tables: str, columns: Sequence[str] | None = None) -> DataFrame:
    return current_rows(read_table(spark, tables, "country_days"), columns)


_DELTA_COLS = [COUNTRY] + [c for c, _, _ in DELTA_COUNTERS]
_POLICY_COLS = [COUNTRY, "confirmed", *POLICIES]


def current_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return _current(spark, tables)


def country_day_conflicts_job(spark: SparkSession, tables: str) -> DataFrame:
    return country_day_conflicts(read_table(spark, tables, "country_days"))


def list_countries_job(spark: SparkSession, tables: str) -> DataFrame:
    return list_countries(read_table(spark, tables, "country_days"))


def daily_deltas_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_deltas(_current(spark, tables, _DELTA_COLS))


def forward_fill_counters_job(spark: SparkSession, tables: str) -> DataFrame:
    return forward_fill_counters(_current(spark, tables, [COUNTRY, *COUNTERS]))


def country_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    return country_stats(_current(spark, tables, _DELTA_COLS))


def deaths_at_period_end_job(spark: SparkSession, tables: str) -> DataFrame:
    return deaths_at_period_end(_current(spark, tables, [COUNTRY, "deaths"]))


def rate_series_job(spark: SparkSession, tables: str) -> DataFrame:
    return rate_series(country_stats(_current(spark, tables, _DELTA_COLS)))


def map_confirmed_job(spark: SparkSession, tables: str) -> DataFrame:
    return map_metric(_current(spark, tables, [COUNTRY, "confirmed"]), "confirmed")


def map_deaths_job(spark: SparkSession, tables: str) -> DataFrame:
    return map_metric(_current(spark, tables, [COUNTRY, "deaths"]), "deaths")


def map_recovered_job(spark: SparkSession, tables: str) -> DataFrame:
    return map_metric(_current(spark, tables, [COUNTRY, "recovered"]), "recovered")


def map_vaccines_job(spark: SparkSession, tables: str) -> DataFrame:
    return map_metric(_current(spark, tables, [COUNTRY, "vaccines"]), "vaccines")


def world_totals(current: DataFrame) -> DataFrame:
    """Worldwide sums of the six counters for every calendar day, a country's last reported value standing in for gaps.

    A sum changes by what each country's value differs from its last reported
    one, so the changes are added up per day and then over the days; the only
    window without a key runs over one row per calendar day.  A sum is null until some
    country has reported.  ``countries_reporting`` counts the rows of that very day.
    """
    earlier = Window.partitionBy(KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sofar = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = current.select(
        "date", *[(F.col(c) - F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.lit(0))).alias(c) for c in COUNTERS]
    )
    daily = changes.groupBy("date").agg(F.count("*").alias("countries_reporting"), *[F.sum(c).alias(c) for c in COUNTERS])
    span = daily.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("date"))
    return days.join(daily, "date", "left").select(
        "date",
        F.coalesce("countries_reporting", F.lit(0)).cast("long").alias("countries_reporting"),
        *[F.sum(c).over(sofar).alias(c) for c in COUNTERS],
    )


def world_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return world_totals(_current(spark, tables, COUNTERS))


def map_frames_job(spark: SparkSession, tables: str) -> DataFrame:
    return map_frames(_current(spark, tables, [COUNTRY, *MAP_METRICS]))


def min_policy_days_job(spark: SparkSession, tables: str) -> DataFrame:
    return min_policy_days(_current(spark, tables, _POLICY_COLS))


def max_policy_days_job(spark: SparkSession, tables: str) -> DataFrame:
    return max_policy_days(_current(spark, tables, _POLICY_COLS))


def monthly_policy_extremes_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_policy_extremes(_current(spark, tables, _POLICY_COLS))


def describe_policies_job(spark: SparkSession, tables: str) -> DataFrame:
    return describe_policies(_current(spark, tables, [COUNTRY, *POLICIES]), read_table(spark, tables, "policy_levels"))


def describe_extreme_policies_job(spark: SparkSession, tables: str) -> DataFrame:
    return describe_extreme_policies(_current(spark, tables, _POLICY_COLS), read_table(spark, tables, "policy_levels"))
