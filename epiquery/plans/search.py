"""Article search: request validation, text encoding and exact top-k retrieval.

Logged search requests are validated (query present, result count in range,
model name matching the index) and the valid ones are answered with the top-k
clean articles by inner product of hashed word vectors.

Many requests repeat the same query text (one text can hold a tenth of the
log), so the search runs once per distinct text, with the largest k asked for
it, and answers are then joined back to every request.  Article metadata is
joined last, so that its long texts are not moved along with every answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.functions.encoders import HASHING, SENTENCE_MODEL, TextEncoder, WordPieceEncoder
from epiquery.functions.hashing import hash_embed
from epiquery.functions.text import comparable, display_fields, has_text, title_and_abstract
from epiquery.operators.topk import blocked_topk, deal
from epiquery.plans.articles import with_article_ids
from epiquery.session import materialize, prepare, spread
from epiquery.sources.tables import read_table

INDEX_MODEL = SENTENCE_MODEL
DEFAULT_K = 10
MAX_K = 16384
# Requests for one text that a task answers at a time.
SHARE = 1000
# The example query of the command-line search.
EXAMPLE_QUERY = "effect of face coverings for covid"

RESULT_COLUMNS = ["request_id", "rank", "score", "paper_uid", "title", "abstract", "authors", "url"]


def validate_search_requests(search_requests: DataFrame, index_model: str = INDEX_MODEL) -> DataFrame:
    """One row per request_id with its effective k and status ('ok' or the first failed check)."""
    req = search_requests.dropDuplicates(["request_id"])
    k = F.coalesce(F.col("no_of_results"), F.lit(DEFAULT_K)).cast("int")
    q = F.col("query")
    status = (
        F.when(q.isNull(), F.lit("null_query"))
        .when(q.rlike(r"(?U)^\s*$"), F.lit("blank_query"))
        .when((k < 1) | (k > MAX_K), F.lit("bad_k"))
        .when(F.col("model_name").isNotNull() & (F.col("model_name") != F.lit(index_model)), F.lit("model_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return req.select("request_id", "query", k.alias("k"), status.alias("status"))


def valid_requests(search_requests: DataFrame, index_model: str = INDEX_MODEL) -> DataFrame:
    return validate_search_requests(search_requests, index_model).where(F.col("status") == "ok").drop("status")


def hash_embed_documents(papers: DataFrame) -> DataFrame:
    from epiquery.plans.articles import clean_articles

    clean = spread(clean_articles(papers))
    return clean.select("paper_uid", "title_and_abstract", hash_embed("title_and_abstract").alias("embedding"))


def hash_embed_queries(search_requests: DataFrame) -> DataFrame:
    req = search_requests.dropDuplicates(["request_id"]).where(F.col("query").isNotNull())
    return spread(req, after_shuffle=True).select("request_id", hash_embed("query").alias("embedding"))


def embed_documents(papers: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Each clean article's title_and_abstract embedded with ``encoder`` (for example a sentence model)."""
    from epiquery.plans.articles import clean_articles

    clean = spread(clean_articles(papers))
    return clean.select("paper_uid", "title_and_abstract", encoder.column("title_and_abstract").alias("embedding"))


def embed_queries(search_requests: DataFrame, encoder: TextEncoder, index_model: str = INDEX_MODEL) -> DataFrame:
    """Each distinct request's query embedded with the index's encoder.

    Requests that name another model (model_name non-null and not
    ``index_model``) are rejected rather than encoded with the wrong model.
    """
    req = search_requests.dropDuplicates(["request_id"]).where(F.col("query").isNotNull())
    req = req.where(F.col("model_name").isNull() | (F.col("model_name") == F.lit(index_model)))
    return spread(req, after_shuffle=True).select("request_id", encoder.column("query").alias("embedding"))


def encoded_articles(papers: DataFrame, encoder: TextEncoder = HASHING) -> DataFrame:
    """Clean articles with ids and vectors; these are made each time they are read."""
    return spread(with_article_ids(papers)).withColumn("embedding", encoder.column("title_and_abstract"))


def embedded_articles(papers: DataFrame, encoder: TextEncoder = HASHING) -> DataFrame:
    """Clean articles with ids and vectors, materialised once in the shared folder."""
    return materialize(encoded_articles(papers, encoder), "articles")


def embedded_texts(requests: DataFrame, encoder: TextEncoder = HASHING) -> DataFrame:
    """Distinct query texts with their largest k and a compact id, materialised once, and their vectors.

    Vectors are many times larger than the texts, so they are made when they are read.
    The id is assigned before the texts are written, so it is fixed in the stored
    copy and every later read sees the same id for the same text; the long id
    then stands in for the (possibly very long) text in shuffles.  ``shares`` is
    the number of parts in which a text's requests are answered.
    """
    shares = F.ceil(F.count("*") / SHARE).cast("long")
    texts = requests.groupBy("query").agg(F.max("k").alias("k"), shares.alias("shares"))
    stored = materialize(spread(texts, after_shuffle=True).withColumn("tid", F.monotonically_increasing_id()), "query-texts")
    return stored.withColumn("embedding", encoder.column("query"))


def dealt_texts(texts: DataFrame, encoder: TextEncoder, text: str = "query") -> tuple[DataFrame, int]:
    """Texts (tid, k) as queries of a search, dealt to its tasks first and encoded there; and the number of their parts."""
    dealt, parts = deal(texts.select(F.col("tid").alias("_q"), F.col("k").cast("int").alias("_k"), text))
    return dealt.select("_q", encoder.column(text).alias("_qv"), "_k"), parts


def search_texts(texts: DataFrame, articles: DataFrame, encoder: TextEncoder = HASHING, text: str = "query") -> DataFrame:
    """Exact top-k per text: (tid, rank, score, id)."""
    items = articles.select(F.col("id").alias("_i"), F.col("embedding").alias("_iv"))
    queries, parts = dealt_texts(texts, encoder, text)
    found = blocked_topk(queries, items, parts=parts)
    return found.select(F.col("_q").alias("tid"), "rank", F.col("_i").alias("id"), "score")


def answer_requests(requests: DataFrame, texts: DataFrame, hits: DataFrame, articles: DataFrame) -> DataFrame:
    """Fan per-text hits out to each request (rank <= its k), then add the article fields.

    The requests of one text are split into shares of about ``SHARE``, and its
    hits are copied to each, so a text that dominates the log is answered by many
    tasks.  Only ids and scores move until the last join: an article's long
    texts are read once, not once for every text or request that finds it.
    """
    meta = articles.select("id", "paper_uid", "title", "abstract", "authors", "url")
    keyed = requests.select("request_id", "query", "k").join(texts.select("query", "tid", "shares"), "query")
    keyed = keyed.withColumn("share", F.pmod(F.xxhash64("request_id"), "shares")).drop("shares", "query")
    copies = texts.select("tid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    answers = keyed.join(hits.join(copies, "tid"), ["tid", "share"]).where(F.col("rank") <= F.col("k"))
    return answers.select("request_id", "rank", "score", "id").join(meta, "id").select(*RESULT_COLUMNS)


def lexical_search(
    search_requests: DataFrame,
    papers: DataFrame,
    index_model: str = INDEX_MODEL,
    encoder: TextEncoder = HASHING,
) -> DataFrame:
    """Every valid request answered with its top-k clean articles by exact inner product.

    With the default hashing encoder this is lexical search; with a sentence
    model it is exact semantic search, the ground truth for the index.
    """
    prepare(search_requests.sparkSession)
    requests = valid_requests(search_requests, index_model)
    texts = embedded_texts(requests, encoder)
    articles = encoded_articles(papers, encoder)
    return answer_requests(requests, texts, search_texts(texts, articles, encoder), articles)


def semantic_search_exact(search_requests: DataFrame, papers: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Exact top-k by a sentence model's vectors over all clean articles."""
    return lexical_search(search_requests, papers, INDEX_MODEL, encoder)


def search_result_display(search_requests: DataFrame, papers: DataFrame) -> DataFrame:
    found = lexical_search(search_requests, papers)
    return found.select("request_id", "rank", "score", *display_fields())


def search_gaps(search_requests: DataFrame, papers: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Each question users ask, how often and when, and how well the best article answers it.

    Requests ask the same question if their texts differ only in case, white
    space or the way accents are written.  ``best_score`` is the largest inner
    product with an article's vector, 0 for a question without words that the
    encoder knows, null if there are no articles.
    """
    valid = valid_requests(search_requests).select("request_id", comparable("query").alias("question"))
    times = search_requests.select("request_id", "requested_at").dropDuplicates(["request_id"])
    questions = valid.join(times, "request_id").groupBy("question").agg(
        F.count("*").alias("requests"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )
    questions = materialize(
        spread(questions, after_shuffle=True).withColumns({"tid": F.monotonically_increasing_id(), "k": F.lit(1)}), "questions"
    )
    articles = spread(papers.where(has_text())).select(
        F.monotonically_increasing_id().alias("id"), encoder.column(title_and_abstract()).alias("embedding")
    )
    best = search_texts(questions, articles, encoder, "question").select("tid", F.col("score").alias("best_score"))
    return questions.join(best, "tid", "left").select("question", "requests", "first_requested", "last_requested", "best_score")


def search_one_query(papers: DataFrame, q: str, k: int = DEFAULT_K) -> DataFrame:
    """One query text (for example from the command line): its top-k articles."""
    if q is None or not q.strip():
        raise ValueError("the query text is null or blank")
    if not 1 <= int(k) <= MAX_K:
        raise ValueError(f"k must be 1 to {MAX_K}, got {k}")
    spark = papers.sparkSession
    prepare(spark)
    texts = embedded_texts(spark.createDataFrame([(q, int(k))], "query string, k int"))
    articles = encoded_articles(papers)
    hits = search_texts(texts, articles)
    meta = articles.select("id", "paper_uid", "title", "abstract", "authors", "url")
    return hits.join(meta, "id").select("rank", "score", "paper_uid", "title", "abstract", "authors", "url")


# --- jobs over a folder of tables -----------------------------------------

def validate_search_requests_job(spark: SparkSession, tables: str) -> DataFrame:
    return validate_search_requests(read_table(spark, tables, "search_requests"))


def hash_embed_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    return hash_embed_documents(read_table(spark, tables, "papers"))


def hash_embed_queries_job(spark: SparkSession, tables: str) -> DataFrame:
    return hash_embed_queries(read_table(spark, tables, "search_requests"))


def lexical_search_job(spark: SparkSession, tables: str) -> DataFrame:
    return lexical_search(read_table(spark, tables, "search_requests"), read_table(spark, tables, "papers"))


def search_result_display_job(spark: SparkSession, tables: str) -> DataFrame:
    return search_result_display(read_table(spark, tables, "search_requests"), read_table(spark, tables, "papers"))


def search_one_query_job(spark: SparkSession, tables: str) -> DataFrame:
    return search_one_query(read_table(spark, tables, "papers"), EXAMPLE_QUERY, DEFAULT_K)


def sentence_encoder(spark: SparkSession, tables: str) -> WordPieceEncoder:
    return WordPieceEncoder(read_table(spark, tables, "encoder_tokens"))


def embed_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    return embed_documents(read_table(spark, tables, "papers"), sentence_encoder(spark, tables))


def embed_queries_job(spark: SparkSession, tables: str) -> DataFrame:
    return embed_queries(read_table(spark, tables, "search_requests"), sentence_encoder(spark, tables))


def semantic_search_exact_job(spark: SparkSession, tables: str) -> DataFrame:
    requests, papers = read_table(spark, tables, "search_requests"), read_table(spark, tables, "papers")
    return semantic_search_exact(requests, papers, sentence_encoder(spark, tables))


def search_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    requests, papers = read_table(spark, tables, "search_requests"), read_table(spark, tables, "papers")
    return search_gaps(requests, papers, sentence_encoder(spark, tables))
