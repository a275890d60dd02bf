"""Article cleaning, ids, display fields and request validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiquery.plans import articles as A
from epiquery.plans import articles_sql as S
from epiquery.plans import search as Q
from tests.compare import assert_same, duck

CASES = [
    (A.clean_articles_job, S.CLEAN_ARTICLES_SQL),
    (A.count_clean_articles_job, S.COUNT_CLEAN_ARTICLES_SQL),
    (A.dropped_articles_job, S.DROPPED_ARTICLES_SQL),
    (A.fill_result_fields_job, S.FILL_RESULT_FIELDS_SQL),
    (Q.validate_search_requests_job, S.VALIDATE_SEARCH_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ids_unique_and_rows_kept(spark, request, which):
    folder = request.getfixturevalue(which)
    df = A.assign_article_ids_job(spark, folder)
    rows = df.collect()
    ids = [r["id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    assert_same(df.drop("id"), duck(folder), S.ARTICLE_ID_ROWS_SQL)


def test_ids_do_not_depend_on_partitioning(spark, odd):
    papers = spark.read.parquet(f"{odd}/papers.parquet")
    a = A.assign_article_ids(papers.repartition(1))
    b = A.assign_article_ids(papers.repartition(7, "title"))
    key = ["paper_uid", "title", "abstract", "authors", "url"]

    def as_set(df):
        return sorted((repr(tuple(r[c] for c in key)), r["id"]) for r in df.collect())

    left, right = as_set(a), as_set(b)
    # Identical rows may swap ids; the multiset of (content, id) pairs must agree.
    assert left == right


def test_write_metadata_replaces(spark, odd, tmp_path):
    papers = spark.read.parquet(f"{odd}/papers.parquet")
    target = str(tmp_path / "metadata")
    first = A.write_metadata(A.with_article_ids(papers), target).count()
    again = A.write_metadata(A.with_article_ids(papers), target)
    assert again.count() == first
    assert_same(again.drop("id"), duck(odd), S.METADATA_ROWS_SQL)


def test_text_rules(spark):
    rows = [("a", "a", "b"), ("b", "a.", "b"), ("c", "a", None), ("d", None, "b"), ("e", "", "b"), ("f", None, None)]
    df = spark.createDataFrame(rows, "paper_uid string, title string, abstract string").withColumns(
        {"authors": F.lit(None).cast("string"), "url": F.lit("")}
    )
    got = {r["paper_uid"]: r["title_and_abstract"] for r in A.clean_articles(df).collect()}
    assert got == {"a": "a. b", "b": "a.. b", "c": "a", "d": "b", "e": ". b"}
    shown = {r["paper_uid"]: r for r in A.fill_result_fields(df).collect()}
    assert shown["e"]["title_text"] == "Title Not Available"
    assert shown["a"]["link"] == "URL Not Available"
    assert shown["a"]["authors_text"] == "Author Information Not Available"
