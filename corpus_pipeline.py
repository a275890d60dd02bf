"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes what the one before kept and returns the same columns, so
stages can be run, left out or repeated on their own; the last gives token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.llm.byte_bpe import encode_checked
from epiquery.llm.decontaminate import contaminated_documents
from epiquery.llm.quality import KEEP, quality_score, train_quality
from epiquery.llm.simhash import near_duplicate_groups
from epiquery.llm.toxicity import REJECT, toxicity_score, train_toxicity
from epiquery.llm.vocabulary import tokenizer_file
from epiquery.session import materialize
from epiquery.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on the labelled ones, accepts; null texts are judged as empty."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= KEEP)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier, trained on the labelled ones, does not reject; null texts are judged as empty."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(spark, F.col("text"), model) < REJECT)


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each, written down so that it stays the same; ids may be null or repeat."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the first, of each near-duplicate group; null and empty texts form one group, ids do not matter."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=4, max_bits=4)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that hold an item of the benchmark, also with other numbers, names or units; null and empty texts stay."""
    rows = _numbered(docs)
    found = contaminated_documents(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids, their number, and whether decoding them gives back the text (null counts as empty)."""
    encoded = encode_checked(spark, F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", encoded.alias("e")).select(
        "doc_id", "e.ids", F.size("e.ids").cast("long").alias("n_tokens"), "e.decodes"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each stage keeps is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
