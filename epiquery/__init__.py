"""epiquery: Spark jobs for article search and country-by-day epidemic analytics.

Every public job takes DataFrames (or a folder of Parquet tables) and returns a
lazy DataFrame, so Catalyst sees one plan per query and nothing is collected to
the Spark driver except small, size-bounded side tables (centroids, ranges).
"""

__all__ = ["session"]
