"""Policies over time and against case numbers, and the report on one country.

All read the current country-days (see :func:`epiquery.plans.country.current_rows`).
A policy's level is the absolute value of its code; a negative code means the
same level in some regions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiquery.functions.dates import month_period
from epiquery.operators.joins import broadcast_if_small
from epiquery.operators.series import previous_values
from epiquery.plans.country import DEFAULT_PERIOD, DELTA_COUNTERS, KEY, current_rows, in_period
from epiquery.plans.incidence import daily_incidence
from epiquery.sources.schemas import COUNTRY, POLICIES
from epiquery.sources.tables import read_table


# Weeks followed around a policy change; week 0 begins on its first day.
WEEKS = range(-2, 6)


def _levels(days: DataFrame, kept: list[str]) -> DataFrame:
    """One row per day and policy with a code: the kept columns, policy and level."""
    long = days.unpivot(kept, POLICIES, "policy", "code").where("code is not null")
    return long.withColumn("level", F.abs("code").cast("int")).drop("code")


def policy_periods(current: DataFrame, policy_levels: DataFrame) -> DataFrame:
    """Each stretch of time a country kept a policy at one level, with the cases confirmed during it.

    Missing days and days without a code neither end nor begin a stretch.
    """
    days = previous_values(
        current.select(KEY, F.col(COUNTRY).alias("country"), "date", "confirmed", *POLICIES),
        [KEY], "date", ["confirmed"], ["previous"],
    ).withColumn("new", F.col("confirmed") - F.col("previous"))
    series = Window.partitionBy(KEY, "policy").orderBy("date")
    long = _levels(days, [KEY, "country", "date", "new"])
    long = long.withColumn("begins", (~F.col("level").eqNullSafe(F.lag("level").over(series))).cast("int"))
    periods = (
        long.withColumn("period", F.sum("begins").over(series))
        .groupBy(KEY, "country", "policy", "level", "period")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.sum("new").alias("new_confirmed"),
        )
    )
    return periods.join(broadcast_if_small(policy_levels), ["policy", "level"], "left").select(
        "country", "policy", "start_date", "end_date", "level", "description", "days", "new_confirmed"
    )


def cases_by_policy_level(current: DataFrame, policy_levels: DataFrame) -> DataFrame:
    """Daily confirmed cases per million people under each level of each policy, over all countries.

    A report covers the days since the country's previous one, so weekly reports
    weigh seven days.  The figures show coincidence, not cause.
    """
    days = previous_values(
        current.select(KEY, "date", "population", "confirmed", *POLICIES),
        [KEY], "date", ["date", "confirmed"], ["previous_date", "previous"],
    )
    new = F.col("confirmed") - F.col("previous")
    days = days.where(new.isNotNull() & (F.col("population") > 0)).select(
        KEY, F.datediff("date", "previous_date").alias("days"), (new * 1e6 / F.col("population")).alias("cases"), *POLICIES
    )
    by_country = _levels(days, [KEY, "days", "cases"]).groupBy(KEY, "policy", "level").agg(
        F.sum("days").alias("days"), F.sum("cases").alias("cases")
    )
    found = by_country.groupBy("policy", "level").agg(
        F.count("*").alias("countries"), F.sum("days").alias("days"), F.sum("cases").alias("cases")
    )
    return policy_levels.join(found, ["policy", "level"], "left").select(
        "policy",
        "level",
        "description",
        F.coalesce("countries", F.lit(0)).cast("long").alias("countries"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        (F.col("cases") / F.col("days")).alias("daily_cases_per_million"),
    )


def policy_change_effects(current: DataFrame, policy_levels: DataFrame) -> DataFrame:
    """Mean daily new cases per million people in the weeks around each change of a policy's level.

    Cases are those of :func:`epiquery.plans.incidence.daily_incidence`.  A change
    counts if they are known on every day of ``WEEKS`` and the population on its
    first.  The figures show coincidence, not cause.
    """
    series = Window.partitionBy("country", "policy").orderBy("start_date")
    changes = policy_periods(current, policy_levels).select(
        "country", "policy", F.col("start_date").alias("date"),
        F.lag("level").over(series).alias("from_level"), F.col("level").alias("to_level"),
    ).where("from_level is not null")

    days = Window.partitionBy("country").orderBy("date")  # one row for every calendar day
    known = F.count("new_confirmed").over(days.rowsBetween(7 * WEEKS[0], 7 * WEEKS[-1] + 6))
    weeks = F.array(*[
        F.struct(F.lit(w).alias("week"), F.sum("new_confirmed").over(days.rowsBetween(7 * w, 7 * w + 6)).alias("cases"))
        for w in WEEKS
    ])
    around = daily_incidence(current).select("country", "date", known.alias("known"), weeks.alias("weeks"))
    people = current.where("population > 0").select(F.col(COUNTRY).alias("country"), "date", "population")
    found = (
        changes.join(around.where(F.col("known") == 7 * len(WEEKS)), ["country", "date"])
        .join(people, ["country", "date"])
        .select("policy", "from_level", "to_level", "population", F.inline("weeks"))
        .groupBy("policy", "from_level", "to_level", "week")
        .agg(F.count("*").alias("changes"), F.avg(F.col("cases") / 7 * 1e6 / F.col("population")).alias("daily_cases_per_million"))
    )
    for side in ("from", "to"):
        names = policy_levels.select(
            "policy", F.col("level").alias(f"{side}_level"), F.col("description").alias(f"{side}_description")
        )
        found = found.join(broadcast_if_small(names), ["policy", f"{side}_level"], "left")
    return found.select(
        "policy", "from_level", "to_level", "week", "from_description", "to_description", "changes", "daily_cases_per_million"
    )


def country_report(
    days: DataFrame,
    policy_levels: DataFrame,
    country: str | None = None,
    period: tuple[int, int, int, int] = DEFAULT_PERIOD,
) -> DataFrame:
    """One country over a month range: daily changes, deaths at its end, and the policies on its extreme days.

    ``extreme`` marks the days of smallest ('min') and largest ('max') absolute
    change in confirmed cases, or 'both'; ``policies`` describes the 14 policies
    of such a day in order of their names.  ``days`` may hold revisions.  Without
    ``country`` the first name in code point order is taken; an unknown one gives
    no rows.
    """
    if country is None:
        country = days.agg(F.min(COUNTRY)).first()[0]
    rows = in_period(current_rows(days.where(F.col(COUNTRY) == F.lit(country))), period)
    counters = [c for c, _, _ in DELTA_COUNTERS]
    rows = previous_values(rows, [KEY], "date", counters, [p for _, p, _ in DELTA_COUNTERS])
    rows = rows.withColumns({change: F.col(c) - F.col(p) for c, p, change in DELTA_COUNTERS})

    whole = Window.partitionBy(KEY)  # at most one row per day of the period
    size = F.abs("daily_confirmed")
    low, high = size == F.min(size).over(whole), size == F.max(size).over(whole)
    end = F.lit(month_period(*period)[1])
    rows = rows.withColumns(
        {
            "extreme": F.when(low & high, "both").when(low, "min").when(high, "max"),
            "deaths_at_end": F.max(F.when(F.col("date") == end, F.col("deaths"))).over(whole),
        }
    )

    codes = rows.where("extreme is not null").unpivot(["date"], POLICIES, "policy", "code")
    codes = codes.withColumn("level", F.abs("code").cast("int"))
    described = codes.join(broadcast_if_small(policy_levels), ["policy", "level"], "left").groupBy("date").agg(
        F.sort_array(F.collect_list(F.struct("policy", "description")))["description"].alias("policies")
    )
    return rows.join(described, "date", "left").select(
        F.col(COUNTRY).alias("country"), "date", *[change for _, _, change in DELTA_COUNTERS], "deaths_at_end", "extreme", "policies"
    )


# --- jobs over a folder of tables -----------------------------------------

def policy_periods_job(spark: SparkSession, tables: str) -> DataFrame:
    days = read_table(spark, tables, "country_days")
    current = current_rows(days, [COUNTRY, "confirmed", *POLICIES])
    return policy_periods(current, read_table(spark, tables, "policy_levels"))


def cases_by_policy_level_job(spark: SparkSession, tables: str) -> DataFrame:
    days = read_table(spark, tables, "country_days")
    current = current_rows(days, ["population", "confirmed", *POLICIES])
    return cases_by_policy_level(current, read_table(spark, tables, "policy_levels"))


def policy_change_effects_job(spark: SparkSession, tables: str) -> DataFrame:
    days = read_table(spark, tables, "country_days")
    current = current_rows(days, [COUNTRY, "population", "confirmed", "deaths", *POLICIES])
    return policy_change_effects(current, read_table(spark, tables, "policy_levels"))
