"""Merged listings, country pages, policy changes and search gaps against plain versions of their definitions."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from epiquery.plans import country as C
from epiquery.plans.incidence import daily_incidence_job
from epiquery.plans.listings import merge_article_listings
from epiquery.plans.pages import country_pages, read_country_page, write_country_pages
from epiquery.plans.policies import policy_change_effects_job, policy_periods_job
from epiquery.plans.search import embed_documents_job, search_gaps_job, sentence_encoder, valid_requests
from epiquery.sources.schemas import COUNTRY, PAPERS
from epiquery.sources.tables import read_table


def plain(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).lower()).strip()


def slow_merge(rows):
    """Join groups of rows until no two match."""
    groups = []
    for row in rows:
        keys = {("id", row["paper_uid"])}
        if row["title"] and row["abstract"] and plain(row["title"]) and plain(row["abstract"]):
            keys.add((plain(row["title"]), plain(row["abstract"])))
        joined = [row]
        for group in [g for g in groups if g[0] & keys]:
            groups.remove(group)
            keys |= group[0]
            joined += group[1]
        groups.append((keys, joined))
    out = {}
    for _, found in groups:
        parts = lambda c: sorted({p for r in found for p in (r[c] or "").split("; ") if p})
        longest = lambda c: min((r[c] for r in found if r[c] is not None), key=lambda v: (-len(v), v), default=None)
        uids = sorted({r["paper_uid"] for r in found})
        out[uids[0]] = (len(found), uids, parts("source_x"), parts("url"),
                        *[longest(c) for c in ("title", "abstract", "authors", "journal", "publish_time")])
    return out


def test_listings_of_made_up_articles_chain(spark):
    rows = [
        ("d", "X; Y", "Café  News", "Text", None, "J", "2020", "u1; u2"),
        ("c", "Y", "café news ", "TEXT", "A", None, None, None),
        ("c", "", "Other", "Words", "BB", "K", "2021", "u3"),
        ("b", "Z", "other", "words", "AA", None, None, ""),
        ("a", "Z", " ", "words", None, None, None, "u3"),
        ("e", "Z", " ", "words", None, None, None, "u3"),
        ("f", "Z", None, None, None, None, None, None),
        ("f", "Z", None, None, None, None, None, None),
    ]
    papers = spark.createDataFrame(rows, PAPERS)
    got = {r[0]: tuple(r[1:]) for r in merge_article_listings(papers).collect()}
    assert got == slow_merge([r.asDict() for r in papers.collect()])
    assert set(got) == {"a", "b", "e", "f"} and got["b"][0] == 4
    assert merge_article_listings(papers.limit(0)).isEmpty()


def test_listings_of_tables(spark, odd):
    papers = read_table(spark, odd, "papers")
    got = {r[0]: tuple(r[1:]) for r in merge_article_listings(papers).collect()}
    assert got == slow_merge([r.asDict() for r in papers.collect()])


def test_a_page_equals_its_series(spark, odd, tmp_path):
    current = C.current_rows(read_table(spark, odd, "country_days")).cache()
    path = str(tmp_path / "pages")
    write_country_pages(country_pages(current), path)
    name = current.agg({COUNTRY: "max"}).first()[0]
    for period in [(1, 2020, 12, 2022), (3, 2020, 2, 2021), (10, 2020, 10, 2020), (2, 2021, 3, 2021)]:
        start, end = dt.date(period[1], period[0], 1), dt.date(period[3], period[2], 1)
        page = read_country_page(spark, path, name, start, end).collect()
        series = C.rate_series(C.country_stats(current, period, [name])).orderBy("ID").collect()
        columns = ["ID", "date_label", "daily_confirmed", "daily_deaths", "daily_recovered", "daily_vacs"]
        assert [[r[c] for c in columns] for r in page] == [[r[c] for c in columns] for r in series]
        deaths = {r["country"]: r["deaths_at_end"] for r in C.deaths_at_period_end(current, *period[2:]).collect()}
        assert {r["deaths_at_end"] for r in page} <= {deaths[name]}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_cases_around_policy_changes(spark, request, which):
    folder = request.getfixturevalue(which)
    cases = {(r["country"], r["date"]): r["new_confirmed"] for r in daily_incidence_job(spark, folder).collect()}
    current = C.current_rows(read_table(spark, folder, "country_days")).collect()
    people = {(r[COUNTRY], r["date"]): r["population"] for r in current}
    periods = defaultdict(list)
    for r in policy_periods_job(spark, folder).collect():
        periods[r["country"], r["policy"]].append((r["start_date"], r["level"]))
    want = defaultdict(list)
    for (country, policy), found in periods.items():
        found.sort()
        for (_, before), (start, after) in zip(found, found[1:]):
            days = [cases.get((country, start + dt.timedelta(n))) for n in range(-14, 42)]
            population = people[country, start]
            if None not in days and population and population > 0:
                for week in range(8):
                    want[policy, before, after, week - 2].append(np.mean(days[7 * week : 7 * week + 7]) * 1e6 / population)
    got = {tuple(r[:4]): (r["changes"], r["daily_cases_per_million"]) for r in policy_change_effects_job(spark, folder).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == (len(values), pytest.approx(np.mean(values), abs=1e-6))


def test_search_gaps(spark, odd):
    requests = read_table(spark, odd, "search_requests")
    got = {r["question"]: r for r in search_gaps_job(spark, odd).collect()}
    times = {r["request_id"]: r["requested_at"] for r in requests.collect()}
    want = defaultdict(list)
    for r in valid_requests(requests).collect():
        want[plain(r["query"])].append(times[r["request_id"]])
    assert {q: (r["requests"], r["first_requested"], r["last_requested"]) for q, r in got.items()} == {
        q: (len(t), min(t), max(t)) for q, t in want.items()}
    articles = np.stack([r["embedding"] for r in embed_documents_job(spark, odd).collect()]).astype(float)
    asked = spark.createDataFrame([(q,) for q in got], "question string")
    for r in asked.select("question", sentence_encoder(spark, odd).column("question").alias("v")).collect():
        assert got[r["question"]]["best_score"] == pytest.approx((articles @ np.array(r["v"], dtype=float)).max(), abs=1e-6)
