"""Article corpus preparation: cleaning, ids, display fields and the metadata table.

Articles arrive as raw metadata rows (``papers``).  A row can be searched when
it has a title or an abstract; the rest are kept apart as a quarantine table so
that every input row is accounted for.  Clean rows get a stable 64-bit id that
the metadata table and the vector table share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.functions.text import display_fields, has_text, title_and_abstract
from epiquery.operators.ids import with_row_ids
from epiquery.session import new_output_dir
from epiquery.sources.schemas import ARTICLE_COLUMNS
from epiquery.sources.tables import read_table

CLEAN_COLUMNS = ["paper_uid", "title", "abstract", "authors", "url"]
METADATA_COLUMNS = ["id", "title", "abstract", "authors", "url"]


def clean_articles(papers: DataFrame) -> DataFrame:
    """Rows with a title or an abstract, unchanged, plus the text to embed."""
    return papers.where(has_text()).select(*CLEAN_COLUMNS, title_and_abstract().alias("title_and_abstract"))


def count_clean_articles(papers: DataFrame) -> DataFrame:
    return papers.where(has_text()).agg(F.count(F.lit(1)).alias("n"))


def dropped_articles(papers: DataFrame) -> DataFrame:
    """The quarantine: rows with neither title nor abstract."""
    return papers.where(~has_text()).select("paper_uid", "source_x", "authors", "journal", "publish_time", "url")


def with_article_ids(papers: DataFrame) -> DataFrame:
    """Clean rows with a stable unique id and the text to embed.

    The id is the row's rank in an order by content (see
    :func:`epiquery.operators.ids.with_row_ids`): repeats get their own ids,
    ids are unique and dense, and reruns reproduce them.
    """
    clean = papers.where(has_text())
    return with_row_ids(clean, [c for c in ARTICLE_COLUMNS if c in clean.columns]).select(
        "id", *CLEAN_COLUMNS, title_and_abstract().alias("title_and_abstract")
    )


def assign_article_ids(papers: DataFrame) -> DataFrame:
    return with_article_ids(papers).select("id", *CLEAN_COLUMNS)


def fill_result_fields(papers: DataFrame) -> DataFrame:
    return papers.where(has_text()).select("paper_uid", *display_fields())


def write_metadata(articles_with_ids: DataFrame, path: str) -> DataFrame:
    """Write (replace) the metadata table keyed by id and return its rows as read back."""
    spark = articles_with_ids.sparkSession
    articles_with_ids.select(*METADATA_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- jobs over a folder of tables -----------------------------------------

def _papers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "papers")


def clean_articles_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean_articles(_papers(spark, tables))


def count_clean_articles_job(spark: SparkSession, tables: str) -> DataFrame:
    return count_clean_articles(_papers(spark, tables))


def dropped_articles_job(spark: SparkSession, tables: str) -> DataFrame:
    return dropped_articles(_papers(spark, tables))


def assign_article_ids_job(spark: SparkSession, tables: str) -> DataFrame:
    return assign_article_ids(_papers(spark, tables))


def fill_result_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    return fill_result_fields(_papers(spark, tables))


def write_metadata_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the metadata table to a fresh folder under the shared folder."""
    return write_metadata(with_article_ids(_papers(spark, tables)), new_output_dir(spark, "metadata"))
