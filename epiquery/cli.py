"""Command line: build the search index, search it, or run any job over a folder of tables.

    python -m epiquery.cli build-index --tables DIR --out INDEX_DIR
    python -m epiquery.cli build-index --csv FILE --header link=url --header heading=title --out INDEX_DIR
    python -m epiquery.cli country-report --tables DIR --country NAME --start 2020-03 --end 2021-02
    python -m epiquery.cli search --tables DIR --q "effect of face coverings for covid" --k 10
    python -m epiquery.cli search-index --index INDEX_DIR --q "face masks" --k 10
    python -m epiquery.cli search-index --index INDEX_DIR --requests DIR --out OUT_DIR
    python -m epiquery.cli build-index --csv FILE --encoder PIECES --out INDEX_DIR
    python -m epiquery.cli search-index --index INDEX_DIR --encoder PIECES --q "face masks"
    python -m epiquery.cli run country_stats --tables DIR --country NAME --start 2020-06 --end 2020-09 --out OUT_DIR
    python -m epiquery.cli run daily_deltas --tables DIR --out OUT_DIR
    python -m epiquery.cli list
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiquery.functions.encoders import HASHING, SENTENCE_MODEL, TextEncoder, WordPieceEncoder
from epiquery.plans import articles, country, incidence, index, policies, search, vectors
from epiquery.session import build_session
from epiquery.sources.csv_files import read_articles_csv, read_country_csv
from epiquery.sources.tables import read_table

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "current_rows": country.current_rows_job,
    "list_countries": country.list_countries_job,
    "country_day_conflicts": country.country_day_conflicts_job,
    "daily_deltas": country.daily_deltas_job,
    "forward_fill_counters": country.forward_fill_counters_job,
    "country_stats": country.country_stats_job,
    "deaths_at_period_end": country.deaths_at_period_end_job,
    "rate_series": country.rate_series_job,
    "map_confirmed": country.map_confirmed_job,
    "map_deaths": country.map_deaths_job,
    "map_recovered": country.map_recovered_job,
    "map_vaccines": country.map_vaccines_job,
    "map_frames": country.map_frames_job,
    "min_policy_days": country.min_policy_days_job,
    "max_policy_days": country.max_policy_days_job,
    "monthly_policy_extremes": country.monthly_policy_extremes_job,
    "describe_policies": country.describe_policies_job,
    "describe_extreme_policies": country.describe_extreme_policies_job,
    "world_totals": country.world_totals_job,
    "daily_incidence": incidence.daily_incidence_job,
    "policy_periods": policies.policy_periods_job,
    "cases_by_policy_level": policies.cases_by_policy_level_job,
    "clean_articles": articles.clean_articles_job,
    "count_clean_articles": articles.count_clean_articles_job,
    "dropped_articles": articles.dropped_articles_job,
    "assign_article_ids": articles.assign_article_ids_job,
    "fill_result_fields": articles.fill_result_fields_job,
    "validate_search_requests": search.validate_search_requests_job,
    "hash_embed_documents": search.hash_embed_documents_job,
    "hash_embed_queries": search.hash_embed_queries_job,
    "embed_documents": search.embed_documents_job,
    "embed_queries": search.embed_queries_job,
    "semantic_search": index.semantic_search_job,
    "semantic_search_exact": search.semantic_search_exact_job,
    "lexical_search": search.lexical_search_job,
    "search_result_display": search.search_result_display_job,
    "reject_bad_vectors": vectors.reject_bad_vectors_job,
    "topk_inner_product": vectors.topk_inner_product_job,
    "sq8_quantize": vectors.sq8_quantize_job,
    "sq8_decode": vectors.sq8_decode_job,
    "ivf_partition": vectors.ivf_partition_job,
    "ivf_search": vectors.ivf_search_job,
    "ivf_recall": vectors.ivf_recall_job,
    "fetch_metadata": vectors.fetch_metadata_job,
}


#: Jobs that can be limited to countries and a range of months.
PERIOD_JOBS: dict[str, Callable[..., DataFrame]] = {
    "country_stats": country.country_stats,
    "rate_series": lambda *chosen: country.rate_series(country.country_stats(*chosen)),
    "min_policy_days": country.min_policy_days,
    "max_policy_days": country.max_policy_days,
}


def _period(start: str, end: str) -> tuple[int, int, int, int]:
    (start_year, start_month), (end_year, end_month) = (map(int, month.split("-")) for month in (start, end))
    return start_month, start_year, end_month, end_year


def _encoder(spark: SparkSession, args: argparse.Namespace) -> TextEncoder:
    """The sentence model that ``--encoder`` names, or word hashing."""
    return WordPieceEncoder(spark.read.parquet(args.encoder), args.model) if args.encoder else HASHING


def _headers(pairs: list[str] | None) -> dict[str, str] | None:
    return dict(pair.rsplit("=", 1) for pair in pairs) if pairs else None


def _encoder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--encoder", help="Parquet table of a sentence model's word pieces (token, vector); word hashing if left out")
    parser.add_argument("--model", default=SENTENCE_MODEL, help="name of that sentence model")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epiquery")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    sub = parser.add_subparsers(dest="cmd", required=True)

    b = sub.add_parser("build-index", help="build the article search index")
    articles_from = b.add_mutually_exclusive_group(required=True)
    articles_from.add_argument("--tables", help="folder holding papers.parquet")
    articles_from.add_argument("--csv", help="article file with a header line")
    b.add_argument("--header", action="append", metavar="HEADER=FIELD", help="a header of the CSV file and its field")
    b.add_argument("--out", required=True)
    _encoder_options(b)

    c = sub.add_parser("country-report", help="daily changes and policies of one country over a month range")
    c.add_argument("--tables", required=True, help="folder holding policy_levels.parquet, and country_days.parquet unless --csv is given")
    c.add_argument("--csv", help="country-by-day file with a header line")
    c.add_argument("--header", action="append", metavar="HEADER=FIELD", help="a header of the CSV file and its field")
    c.add_argument("--country", help="exact name; the first one by default")
    c.add_argument("--start", default="2020-03", help="first month, as 2020-03")
    c.add_argument("--end", default="2021-02", help="last month")
    c.add_argument("--out", help="where to write the report; shown if left out")

    s = sub.add_parser("search", help="answer one query text with its top-k articles")
    s.add_argument("--tables", required=True)
    s.add_argument("--q", required=True)
    s.add_argument("--k", type=int, default=search.DEFAULT_K)

    si = sub.add_parser("search-index", help="answer one query, or logged requests, from a stored index")
    si.add_argument("--index", required=True)
    si.add_argument("--q", help="one query text")
    si.add_argument("--k", type=int, default=search.DEFAULT_K)
    si.add_argument("--requests", help="folder holding search_requests.parquet")
    si.add_argument("--out", help="where to write the answers; those to --q are shown if left out")
    _encoder_options(si)

    r = sub.add_parser("run", help="run one job and write its result as Parquet")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    limited = f"only for {', '.join(PERIOD_JOBS)}"
    r.add_argument("--country", action="append", help=f"exact name, may be repeated; all by default; {limited}")
    r.add_argument("--start", help=f"first month, as 2020-03 (the default); {limited}")
    r.add_argument("--end", help=f"last month, 2021-02 by default; {limited}")

    sub.add_parser("list", help="list the jobs")
    return parser


def run(spark: SparkSession | None, argv: list[str] | None = None) -> None:
    """Run one command in the given session, or in one that is started for it and stopped afterwards."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.cmd == "run" and (args.country or args.start or args.end) and args.job not in PERIOD_JOBS:
        parser.error(f"{args.job} takes no country or months")

    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return
    own = spark is None
    spark = spark or build_session("epiquery", master=args.master)
    if args.cmd == "build-index":
        papers = (
            read_articles_csv(spark, args.csv, _headers(args.header)) if args.csv else read_table(spark, args.tables, "papers")
        )
        index.build_search_index(papers, args.out, encoder=_encoder(spark, args)).show(truncate=False)
    elif args.cmd == "country-report":
        days = (
            read_country_csv(spark, args.csv, headers=_headers(args.header))
            if args.csv
            else read_table(spark, args.tables, "country_days")
        )
        levels = read_table(spark, args.tables, "policy_levels")
        report = policies.country_report(days, levels, args.country, _period(args.start, args.end))
        if args.out:
            report.write.parquet(args.out)
        else:
            report.orderBy("date").show(10_000, truncate=False)
    elif args.cmd == "search":
        found = search.search_one_query(read_table(spark, args.tables, "papers"), args.q, args.k)
        found.orderBy("rank").show(args.k, truncate=60)
    elif args.cmd == "search-index":
        if args.q is not None:
            found = index.search_index_one_query(spark, args.index, args.q, args.k, encoder=_encoder(spark, args))
            if args.out:
                found.write.mode("overwrite").parquet(args.out)
            else:
                found.orderBy("rank").show(args.k, truncate=60)
        elif args.requests and args.out:
            requests = read_table(spark, args.requests, "search_requests")
            found = index.ivf_lexical_search(requests, args.index, encoder=_encoder(spark, args))
            found.write.mode("overwrite").parquet(args.out)
        else:
            parser.error("search-index needs --q, or --requests with --out")
    elif args.cmd == "run":
        if args.country or args.start or args.end:
            days = country.current_rows(read_table(spark, args.tables, "country_days"))
            found = PERIOD_JOBS[args.job](days, _period(args.start or "2020-03", args.end or "2021-02"), args.country)
        else:
            found = JOBS[args.job](spark, args.tables)
        found.write.mode("overwrite").parquet(args.out)
    if own:
        spark.stop()


def main() -> int:
    run(None)
    return 0


if __name__ == "__main__":
    sys.exit(main())
