"""Hashed encoding and exact search against a brute-force NumPy version."""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from epiquery.plans import search as Q


def brute_tokens(text: str) -> list[str]:
    out, cur = [], []
    for ch in text.lower():
        if unicodedata.category(ch)[0] in "LN":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def brute_vector(text: str) -> np.ndarray:
    v = np.zeros(384)
    for t in brute_tokens(text):
        h = int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16)
        v[h % 384] += 1 if (h // 384) % 2 == 0 else -1
    n = np.linalg.norm(v)
    return (v / n if n else v).astype(np.float32).astype(np.float64)


def test_encoder_laws():
    a = brute_vector("Face masks, and MASKS!")
    b = brute_vector("masks face   masks and")
    assert np.allclose(a, b)
    assert abs(np.linalg.norm(a) - 1) < 1e-6
    assert not brute_vector("... !!").any()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_document_vectors(spark, request, which):
    folder = request.getfixturevalue(which)
    for r in Q.hash_embed_documents_job(spark, folder).collect():
        assert np.allclose(np.asarray(r["embedding"], dtype=np.float64), brute_vector(r["title_and_abstract"]), atol=1e-7)


def test_query_vectors(spark, odd):
    rows = Q.hash_embed_queries_job(spark, odd).collect()
    reqs = spark.read.parquet(f"{odd}/search_requests.parquet").where("query is not null").select("request_id", "query")
    text = {r["request_id"]: r["query"] for r in reqs.collect()}
    assert sorted(r["request_id"] for r in rows) == sorted(text)
    for r in rows:
        assert np.allclose(np.asarray(r["embedding"], dtype=np.float64), brute_vector(text[r["request_id"]]), atol=1e-7)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lexical_search_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    papers = [r for r in spark.read.parquet(f"{folder}/papers.parquet").collect()
              if r["title"] is not None or r["abstract"] is not None]
    texts = [". ".join(x for x in (p["title"], p["abstract"]) if x is not None) for p in papers]
    mat = np.stack([brute_vector(t) for t in texts])
    valid = {r["request_id"]: r for r in Q.validate_search_requests_job(spark, folder).collect() if r["status"] == "ok"}
    got = defaultdict(list)
    for r in Q.lexical_search_job(spark, folder).collect():
        got[r["request_id"]].append(r)
    assert set(got) == set(valid)
    cache = {}
    for rid, req in valid.items():
        q = req["query"]
        if q not in cache:
            cache[q] = np.sort(mat @ brute_vector(q))[::-1]
        expected = cache[q][: min(req["k"], len(papers))]
        rows = sorted(got[rid], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(expected) + 1))
        assert np.allclose([r["score"] for r in rows], expected, atol=1e-9)
        for r in rows[:3]:
            own = ". ".join(x for x in (r["title"], r["abstract"]) if x is not None)
            assert abs(float(brute_vector(own) @ brute_vector(q)) - r["score"]) < 1e-9


def test_one_query_rejects_bad_input(spark, sf0001):
    papers = spark.read.parquet(f"{sf0001}/papers.parquet")
    with pytest.raises(ValueError):
        Q.search_one_query(papers, "   ", 10)
    with pytest.raises(ValueError):
        Q.search_one_query(papers, "masks", 0)
    rows = Q.search_one_query(papers, "masks", 5).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]


def test_skewed_request_log_matches_brute_force(spark):
    # Made-up articles and requests for the test; one query text holds a third
    # of the requests, and some rows are repeats, blank, out of range or name
    # another model.
    papers = [
        ("p1", "S", "Masks in schools", "Face masks reduce spread.", None, None, None, "u1"),
        ("p2", "S", None, "Ventilation and masks", "A, B.", None, None, None),
        ("p3", "S", "", "Hand washing", None, None, None, ""),
        ("p4", "S", "Masks in schools", "Face masks reduce spread.", None, None, None, "u1"),
        ("p5", "S", None, None, None, None, None, None),
        ("p6", "S", "Vaccines", "Doses given per day", None, None, None, "u6"),
    ]
    cols = "paper_uid string, source_x string, title string, abstract string, authors string, journal string, publish_time string, url string"
    pdf = spark.createDataFrame(papers, cols)
    reqs = [(i, "face masks", 3, None) for i in range(100)]
    reqs += [(100 + i, f"vaccines day {i % 7}", 2 + i % 4, None) for i in range(150)]
    reqs += [(300, "   ", 5, None), (301, "masks", 0, None), (302, "masks", 5, "other-model"), (303, None, 5, None)]
    reqs += [(5, "face masks", 3, None), (105, "vaccines day 5", 3, None)]
    rdf = spark.createDataFrame(reqs, "request_id long, query string, no_of_results int, model_name string")
    got = defaultdict(list)
    for r in Q.lexical_search(rdf, pdf).collect():
        got[r["request_id"]].append(r)
    texts = [". ".join(x for x in (p[2], p[3]) if x is not None) for p in papers if p[2] is not None or p[3] is not None]
    mat = np.stack([brute_vector(t) for t in texts])
    valid = {rid: (q, k) for rid, q, k, m in reqs if q is not None and q.strip() and 1 <= k <= 16384 and m is None}
    assert set(got) == set(valid)
    for rid, (q, k) in valid.items():
        want = np.sort(mat @ brute_vector(q))[::-1][: min(k, len(texts))]
        rows = sorted(got[rid], key=lambda r: r["rank"])
        assert np.allclose([r["score"] for r in rows], want, atol=1e-9)


def test_requests_of_a_dominant_text_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(Q, "SHARE", 7)
    papers = spark.createDataFrame(
        [(str(i), f"masks study {i}", None, None, None) for i in range(300)],
        "paper_uid string, title string, abstract string, authors string, url string",
    )
    # Made-up log for the test: nine in ten requests say the same, a few of them ask for every article.
    log = [(i, "masks" if i % 10 else f"study {i}", 1000 if i % 50 == 1 else 3, None) for i in range(200)]
    requests = spark.createDataFrame(log, "request_id long, query string, no_of_results int, model_name string")
    texts = Q.embedded_texts(Q.valid_requests(requests))
    assert texts.where("query = 'masks'").first()["shares"] == 26
    got = {(r["request_id"], r["rank"]) for r in Q.lexical_search(requests, papers).collect()}
    assert got == {(i, rank) for i, _, k, _ in log for rank in range(1, min(k, 300) + 1)}
    assert Q.lexical_search(requests, papers).count() == len(got)


def test_article_texts_are_joined_after_requests_are_answered(spark):
    requests = spark.createDataFrame([(1, "masks", 2)], "request_id long, query string, k int")
    texts = spark.createDataFrame([("masks", 0, 1)], "query string, tid long, shares long")
    hits = spark.createDataFrame([(0, 1, 0.5, 7), (0, 2, 0.4, 7), (0, 3, 0.3, 7)], "tid long, rank int, score double, id long")
    fields = "id long, paper_uid string, title string, abstract string, authors string, url string"
    articles = spark.createDataFrame([(7, "p", "t", "a", None, None)], fields)
    answers = Q.answer_requests(requests, texts, hits, articles)
    last = next(line for line in answers._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line)
    assert "tid" not in last and "id#" in last
    assert sorted((r["rank"], r["abstract"]) for r in answers.collect()) == [(1, "a"), (2, "a")]


def test_vectors_of_query_texts_are_not_stored(spark, monkeypatch):
    stored = []
    keep = Q.materialize
    monkeypatch.setattr(Q, "materialize", lambda df, name: stored.append(df.columns) or keep(df, name))
    papers = spark.createDataFrame([("1", "masks", None, None, None)], "paper_uid string, title string, abstract string, authors string, url string")
    requests = spark.createDataFrame([(1, "masks", 3, None)], "request_id long, query string, no_of_results int, model_name string")
    assert [r["score"] for r in Q.lexical_search(requests, papers).collect()] == pytest.approx([1.0])
    assert stored and not any("embedding" in columns for columns in stored)
