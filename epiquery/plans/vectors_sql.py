"""Reference SQL for the stored-vector jobs of :mod:`epiquery.plans.vectors`.

Plain SQL over ``paper_vectors`` and ``papers``: validity, exact neighbours by a
self-join, and 8-bit codes from per-dimension ranges.  The tests run them with
DuckDB and compare.
"""

from __future__ import annotations

_VALID = """
v AS (
  SELECT vec_id, paper_uid, embedding FROM paper_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 384
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
)"""

WRITE_VECTORS_SQL = f"WITH {_VALID} SELECT vec_id, embedding FROM v"

REJECT_BAD_VECTORS_SQL = """
SELECT vec_id, CAST(len(embedding) AS INTEGER) AS length,
  CASE WHEN embedding IS NULL THEN 'null_vector'
       WHEN len(embedding) <> 384 THEN 'wrong_length'
       ELSE 'bad_element' END AS reason
FROM paper_vectors
WHERE embedding IS NULL OR len(embedding) <> 384
   OR list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
"""

TOPK_INNER_PRODUCT_SQL = f"""
WITH {_VALID},
s AS (SELECT a.vec_id AS q, b.vec_id AS v,
        list_dot_product(CAST(a.embedding AS DOUBLE[]), CAST(b.embedding AS DOUBLE[])) AS score
      FROM v a JOIN v b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY score DESC, v) AS rn FROM s)
SELECT q AS query_vec_id, CAST(rn AS INTEGER) AS rank, v AS vec_id, score FROM r WHERE rn <= 10
"""

_CELLS = f"""
{_VALID},
cells AS (SELECT vec_id, generate_subscripts(embedding, 1) AS d, CAST(unnest(embedding) AS DOUBLE) AS x FROM v),
ranges AS (SELECT d, min(x) AS lo, max(x) AS hi FROM cells GROUP BY d),
codes AS (
  SELECT c.vec_id, c.d, c.x, r.lo, r.hi,
    CAST(CASE WHEN r.hi = r.lo THEN 0
         ELSE least(greatest(floor(255.0 * (c.x - r.lo) / (r.hi - r.lo) + 0.5), 0), 255) END - 128 AS TINYINT) AS code
  FROM cells c JOIN ranges r USING (d)
)"""

SQ8_QUANTIZE_SQL = f"""
WITH {_CELLS}
SELECT vec_id, list(code ORDER BY d) AS codes FROM codes GROUP BY vec_id
"""

SQ8_DECODE_SQL = f"""
WITH {_CELLS}
SELECT vec_id, list(lo + (CAST(code AS DOUBLE) + 128.0) * (hi - lo) / 255.0 ORDER BY d) AS decoded
FROM codes GROUP BY vec_id
"""

FETCH_METADATA_SQL = f"""
WITH h AS ({TOPK_INNER_PRODUCT_SQL})
SELECT h.query_vec_id, h.rank, h.score, h.vec_id, p.paper_uid, p.title, p.abstract, p.authors, p.url
FROM h JOIN paper_vectors pv ON pv.vec_id = h.vec_id JOIN papers p ON p.paper_uid = pv.paper_uid
"""
