"""Cases at the edges of search and of the country stream."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from epiquery.plans.country import current_rows
from epiquery.plans.search import validate_search_requests
from epiquery.sources.tables import read_table
from epiquery.streaming.country import merge_batch, streamed_current_rows


def vectors(spark, n=300):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in v / np.linalg.norm(v)]) for i, v in enumerate(rng.normal(size=(n, 8)))]
    return spark.createDataFrame([*rows, (n, [0.0] * 8)], "vec_id long, embedding array<double>")


def test_blank_queries_of_any_white_space(spark):
    rows = [(1, "  ", 5, None), (2, "a", 5, None)]
    df = spark.createDataFrame(rows, "request_id long, query string, no_of_results int, model_name string")
    assert {r["request_id"]: r["status"] for r in validate_search_requests(df).collect()} == {1: "blank_query", 2: "ok"}


def test_area_ids_of_digits_stay_text_and_merging_twice_changes_nothing(spark, sf0001, tmp_path):
    days = read_table(spark, sf0001, "country_days")
    area = days.select("area_id").first()[0]
    batch = days.where(F.col("area_id") == area).withColumn("area_id", F.lit("00401234"))
    for _ in range(2):
        merge_batch(spark, batch, str(tmp_path))
    stored = streamed_current_rows(spark, str(tmp_path), batch.columns)
    assert stored.schema["area_id"].dataType.simpleString() == "string"
    assert stored.select("area_id").distinct().collect()[0][0] == "00401234"
    assert stored.count() == current_rows(batch).count()
