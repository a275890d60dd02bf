"""Country statistics pages, prepared for every month range a visitor can choose.

A page holds the points of :func:`epiquery.plans.country.rate_series` for one
country and range.  Ranges overlap widely, so days are not copied into each of
them: a range is the place of its first day in the country's series and its
number of days, which give the places of its points.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.functions.dates import date_label, month_period
from epiquery.plans.country import DELTA_COUNTERS, KEY, current_rows, daily_deltas
from epiquery.session import new_output_dir
from epiquery.sources.schemas import COUNTRY
from epiquery.sources.tables import read_table

# The months on offer: their first year and the number of years.
FIRST_YEAR, YEARS = 2020, 3
POINTS = 10


def country_pages(current: DataFrame, first_year: int = FIRST_YEAR, years: int = YEARS, points: int = POINTS) -> DataFrame:
    """The points of every country and month range within the given years; ranges without points give no rows."""
    months = [month_period(m, y, m, y) for y in range(first_year, first_year + years) for m in range(1, 13)]
    starts, ends = [s for s, _ in months], [e for _, e in months]
    day = F.col("date")
    countries = current.groupBy(KEY).agg(
        F.array(*[F.count(F.when(day < F.lit(s), 1)) for s in [*starts, ends[-1] + dt.timedelta(1)]]).alias("before"),
        F.array(*[F.max(F.when(day == F.lit(e), F.col("deaths"))) for e in ends]).alias("deaths"),
    )
    last = F.lit(len(months) - 1)
    ranges = countries.withColumn("i", F.explode(F.sequence(F.lit(0), last))).withColumn("j", F.explode(F.sequence("i", last)))
    ranges = ranges.select(
        KEY,
        F.get(F.array(*map(F.lit, starts)), "i").alias("start_month"),
        F.get(F.array(*map(F.lit, starts)), "j").alias("end_month"),
        F.get("deaths", "j").alias("deaths_at_end"),
        F.get("before", "i").alias("skipped"),
        (F.get("before", F.col("j") + 1) - F.get("before", "i")).alias("days"),
    ).where("days > 1")
    stride = F.greatest(F.floor(F.col("days") / points), F.lit(1))
    places = ranges.withColumn("ID", F.explode(F.sequence(F.lit(1).cast("long"), F.col("days") - 1, stride)))
    changes = [change for _, _, change in DELTA_COUNTERS]
    series = daily_deltas(current, keep_key=True).select(KEY, "country", "date", F.col("ID").alias("place"), *changes)
    return places.withColumn("place", F.col("skipped") + F.col("ID")).join(series, [KEY, "place"]).select(
        "country", "start_month", "end_month", "ID", date_label("date").alias("date_label"),
        "daily_confirmed", "daily_deaths", "daily_recovered", "daily_vacs", "deaths_at_end",
    )


def write_country_pages(pages: DataFrame, path: str) -> None:
    """Write the pages to a new folder, so that one page is found by folder and by the range of its file's countries."""
    ordered = pages.repartitionByRange("start_month", "country").sortWithinPartitions("start_month", "country", "end_month", "ID")
    ordered.write.partitionBy("start_month").parquet(path)


def read_country_page(spark: SparkSession, path: str, country: str, start_month: dt.date, end_month: dt.date) -> DataFrame:
    """One stored page in order; reads only the files that can hold it."""
    chosen = (F.col("country") == country) & (F.col("start_month") == F.lit(start_month)) & (F.col("end_month") == F.lit(end_month))
    return spark.read.parquet(path).where(chosen).orderBy("ID")


# --- jobs over a folder of tables -----------------------------------------

def country_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages and return them as stored."""
    counters = [c for c, _, _ in DELTA_COUNTERS]
    pages = country_pages(current_rows(read_table(spark, tables, "country_days"), [COUNTRY, *counters]))
    path = new_output_dir(spark, "country-pages")
    write_country_pages(pages, path)
    return spark.read.parquet(path).select(pages.columns)
