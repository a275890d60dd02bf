import random

import pandas as pd

from epiquery.llm import repetition
from epiquery.llm.repetition import measure_texts, repetition_rules


def slow(text):
    """Longest repeat at each word, and words in repeated five-word windows, by comparing all positions."""
    words, n = (text or "").encode().split(), len((text or "").encode().split())
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            length = 0
            while i != j and max(i, j) + length < n and words[i + length] == words[j + length]:
                length += 1
            longest[i] = max(longest[i], length)
    span = lambda least, size: len({p for i, l in enumerate(longest) if l >= least for p in range(i, i + (size or l))})
    return [n, span(5, 5), span(repetition.LEAST_REPEAT, 0), max(longest, default=0)]


def test_measures_equal_the_slow_way_in_batches_of_any_size(monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "é", "a a"] + [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(60)]
    for size in (1, 100, 10_000):
        monkeypatch.setattr(repetition, "BATCH_WORDS", size)
        found = measure_texts(pd.Series(texts, dtype=object))
        columns = found[["n_words", "n_repeat_words", "covered_words", "longest_repeat"]]
        assert columns.to_numpy().tolist() == [slow(t) for t in texts]


def test_a_pasted_passage_in_a_long_text_is_rejected(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdgklmn" for b in "aeiou" for c in ("r", "st", "nd", "ll")]
    passage, parts = " ".join(rng.choices(words, k=90)), [" ".join(rng.choices(words, k=500)) for _ in range(6)]
    rows = [(1, f" {passage} ".join(parts)), (2, " ".join(parts)), (3, f"{passage} {parts[0]}")]
    found = {r["doc_id"]: r for r in repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: (r["base_failed"], r["kept"]) for i, r in found.items()} == {1: (False, False), 2: (False, True), 3: (False, True)}


def test_rules(spark):
    clean = " ".join(f"w{i}" for i in range(60))
    long = " ".join(f"w{i}" for i in range(35))
    rows = [(1, clean), (2, None), (3, "few words"), (4, f"{clean}\n{clean}\n \n"), (5, f"{long} {clean} " + " ".join(f"v{i}" for i in range(900))),
            (5, clean), (None, "#é $ <b> | a b c d e f g h"), (6, "a b c d " * 20_000)]
    df = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    found = sorted(repetition_rules(df).collect(), key=lambda r: (r["doc_id"] or 0, r["n_words"]))
    assert [(r["doc_id"], r["base_failed"], r["kept"]) for r in found] == [
        (None, False, True), (1, False, True), (2, True, False), (3, True, False), (4, True, False),
        (5, False, True), (5, False, True), (6, True, False),
    ]
    first = found[0]
    assert (first["word_chars"], first["n_symbols"]) == (15, 5)
    assert next(r for r in found if r["doc_id"] == 4)["n_dup_lines"] == 1
    assert repetition_rules(df.limit(0)).count() == 0
