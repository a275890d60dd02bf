"""Reference SQL for the article and request jobs, written independently of the Spark plans.

Plain SQL over ``papers`` and ``search_requests``; the tests run these with
DuckDB and compare multisets of rows.
"""

from __future__ import annotations

_CLEAN = "title IS NOT NULL OR abstract IS NOT NULL"

CLEAN_ARTICLES_SQL = f"""
SELECT paper_uid, title, abstract, authors, url, concat_ws('. ', title, abstract) AS title_and_abstract
FROM papers WHERE {_CLEAN}
"""

COUNT_CLEAN_ARTICLES_SQL = f"SELECT count(*) AS n FROM papers WHERE {_CLEAN}"

DROPPED_ARTICLES_SQL = """
SELECT paper_uid, source_x, authors, journal, publish_time, url
FROM papers WHERE title IS NULL AND abstract IS NULL
"""

FILL_RESULT_FIELDS_SQL = f"""
SELECT paper_uid,
  coalesce(nullif(title, ''), 'Title Not Available') AS title_text,
  coalesce(nullif(authors, ''), 'Author Information Not Available') AS authors_text,
  coalesce(nullif(abstract, ''), 'Abstract Not Available') AS abstract_text,
  CASE WHEN url IS NULL OR url = '' THEN 'URL Not Available' ELSE '[View Paper](' || url || ')' END AS link
FROM papers WHERE {_CLEAN}
"""

# Article rows without their ids (ids are open); the tests check uniqueness apart.
ARTICLE_ID_ROWS_SQL = f"SELECT paper_uid, title, abstract, authors, url FROM papers WHERE {_CLEAN}"

METADATA_ROWS_SQL = f"SELECT title, abstract, authors, url FROM papers WHERE {_CLEAN}"

VALIDATE_SEARCH_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
k AS (SELECT *, CAST(coalesce(no_of_results, 10) AS INTEGER) AS k FROM r)
SELECT request_id, query, k,
  CASE WHEN query IS NULL THEN 'null_query'
       WHEN regexp_matches(query, '^\\s*$') THEN 'blank_query'
       WHEN k < 1 OR k > 16384 THEN 'bad_k'
       WHEN model_name IS NOT NULL AND model_name <> 'qa-mini-384' THEN 'model_mismatch'
       ELSE 'ok' END AS status
FROM k
"""
