"""Declared schemas of the country-by-day and article tables."""

from __future__ import annotations

from pyspark.sql import types as T

COUNTRY = "administrative_area_level_1"

# The six cumulative counters of a country-day row.
COUNTERS = ["confirmed", "deaths", "recovered", "tests", "people_vaccinated", "vaccines"]

# The 14 policy code columns, in the order of the ingested table.
POLICIES = [
    "school_closing",
    "workplace_closing",
    "cancel_events",
    "gatherings_restrictions",
    "transport_closing",
    "stay_home_restrictions",
    "internal_movement_restrictions",
    "international_movement_restrictions",
    "information_campaigns",
    "testing_policy",
    "contact_tracing",
    "facial_coverings",
    "vaccination_policy",
    "elderly_people_protection",
]

COUNTRY_DAYS = T.StructType(
    [
        T.StructField("area_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField("iso_alpha_3", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField(p, T.IntegerType()) for p in POLICIES]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

ARTICLE_COLUMNS = ["paper_uid", "source_x", "title", "abstract", "authors", "journal", "publish_time", "url"]

PAPERS = T.StructType([T.StructField(c, T.StringType()) for c in ARTICLE_COLUMNS])
