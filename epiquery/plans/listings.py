"""One record per article from all its listings.

An article is listed several times when collections overlap: under one id with
other links, or under different ids with the same text.  Both kinds of match
chain, so articles are the connected components of ids that share a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.functions.text import comparable
from epiquery.operators.components import connected_components
from epiquery.session import spread
from epiquery.sources.tables import read_table

# Between the parts of a source or link field.
SEPARATOR = "; "
PARTS = {"sources": "source_x", "urls": "url"}
LONGEST = ["title", "abstract", "authors", "journal", "publish_time"]


def _same_article(papers: DataFrame) -> DataFrame:
    """Links (a, b) between ids whose title and abstract read the same; null and blank texts link nothing."""
    texts = spread(papers).select("paper_uid", comparable("title").alias("title"), comparable("abstract").alias("abstract"))
    texts = texts.where("title != '' and abstract != ''").select(
        F.col("paper_uid").alias("a"), F.sha2(F.to_json(F.struct("title", "abstract")), 256).alias("text")
    ).distinct()
    shared = texts.groupBy("text").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b != last")
    return texts.join(shared, "text").select("a", "b")


def _longest_first(column: str) -> Column:
    """Orders values by length, longest first, then by code point; null for null."""
    return F.when(F.col(column).isNotNull(), F.struct((-F.length(column)).alias("n"), F.col(column).alias("text")))


def _union(lists: str | Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(lists)))


def merge_article_listings(papers: DataFrame) -> DataFrame:
    """One row per article: its ids, sources and links, and the longest value of each other field.

    Listings are first merged by id, which combines before the shuffle, so an
    article with very many copies is never gathered row by row.
    """
    by_id = papers.groupBy("paper_uid").agg(
        F.count("*").alias("listings"),
        *[_union(F.split(F.coalesce(c, F.lit("")), SEPARATOR)).alias(name) for name, c in PARTS.items()],
        *[F.min(_longest_first(c)).alias(c) for c in LONGEST],
    )
    found = connected_components(_same_article(papers)).withColumnRenamed("node", "paper_uid")
    merged = (
        by_id.join(found, "paper_uid", "left")
        .groupBy(F.coalesce("component", "paper_uid").alias("article_uid"))
        .agg(
            F.sum("listings").alias("listings"),
            F.sort_array(F.collect_set("paper_uid")).alias("paper_uids"),
            *[F.sort_array(F.array_remove(_union(name), "")).alias(name) for name in PARTS],
            *[F.min(c)["text"].alias(c) for c in LONGEST],
        )
    )
    return merged.select("article_uid", "listings", "paper_uids", *PARTS, *LONGEST)


# --- jobs over a folder of tables -----------------------------------------

def merge_article_listings_job(spark: SparkSession, tables: str) -> DataFrame:
    return merge_article_listings(read_table(spark, tables, "papers"))
