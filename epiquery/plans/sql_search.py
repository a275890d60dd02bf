"""Search a stored index from SQL, with a table function.

After ``register_search(spark, root)`` a query such as

    SELECT * FROM search('face masks', 10)

gives the articles that the index holds for a text, and can be joined with or
filtered by any other table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.functions.encoders import HASHING, TextEncoder
from epiquery.operators import ivf
from epiquery.plans.index import index_for, index_table, list_ranges, open_index
from epiquery.plans.search import DEFAULT_K, EXAMPLE_QUERY

# Inner product of a query with 8-bit codes: the query is scaled by the quantizer's steps, the rest is an offset.
SEARCH_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(query STRING, k INT)
RETURNS TABLE (rank INT, score DOUBLE, paper_uid STRING, title STRING, abstract STRING, authors STRING, url STRING)
RETURN
SELECT hit.rank, hit.score, article.paper_uid, article.title, article.abstract, article.authors, article.url
FROM (
    SELECT id, score, row_number() OVER (ORDER BY score DESC, id) AS rank
    FROM (
        SELECT item.id, probe.offset + aggregate(
            zip_with(probe.scaled, item.codes, (x, code) -> x * code), 0D, (total, x) -> total + x) AS score
        FROM (
            SELECT inline(lists)
            FROM (SELECT {name}_probes({name}_embed(CASE WHEN {name}.query RLIKE r'(?U)\S' THEN {name}.query END)) AS lists)
        ) AS probe
        JOIN {name}_items AS item ON item.list_id = probe.list_id
    )
) AS hit
JOIN {name}_articles AS article ON article.id = hit.id
WHERE hit.rank <= {name}.k
"""


def register_search(
    spark: SparkSession, root: str, name: str = "search", nprobe: int | None = None, encoder: TextEncoder = HASHING
) -> None:
    """Make the index under ``root`` searchable in this session's SQL as ``name(query, k)``.

    It returns the rows of ``search_index_one_query``; a null or blank query
    gives none.  The function keeps to the index as it is now: register it again after
    a new build or refresh.  Its parts are temporary views and functions whose
    names begin with ``name``.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot name a function")
    centroids = open_index(spark, root, encoder)
    nprobe = nprobe or ivf.default_nprobe(len(centroids))
    shared = spark.sparkContext.broadcast((centroids, list_ranges(spark, root)))  # at most 4,096 centroids

    @F.pandas_udf("array<struct<list_id int, offset double, scaled array<double>>>")
    def probes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        centres, ranges = shared.value

        def of(vector: np.ndarray | None) -> list[dict]:
            if vector is None:
                return []
            vector = np.asarray(vector, dtype=np.float64)
            found = []
            for list_id in np.argsort(-(centres @ vector), kind="stable")[:nprobe]:
                if int(list_id) in ranges:
                    lo, hi = map(np.asarray, ranges[int(list_id)])
                    step = (hi - lo) / 255
                    found.append({"list_id": int(list_id), "offset": float(vector @ (lo + 128 * step)), "scaled": vector * step})
            return found

        for vectors in batches:
            yield pd.Series([of(v) for v in vectors], dtype=object)

    spark.udf.register(f"{name}_probes", probes)
    spark.udf.register(f"{name}_embed", encoder.function())
    index_table(spark, root, "vectors").select("id", "codes", "list_id").createOrReplaceTempView(f"{name}_items")
    index_table(spark, root, "metadata").createOrReplaceTempView(f"{name}_articles")
    spark.sql(SEARCH_SQL.format(name=name))


def search_from_sql_job(spark: SparkSession, tables: str) -> DataFrame:
    """The example query, asked in SQL of the index of all articles."""
    register_search(spark, index_for(spark, tables))
    return spark.sql(f"SELECT * FROM search('{EXAMPLE_QUERY}', {DEFAULT_K})")
