import random

from epiquery.llm.labelled import fold
from epiquery.llm.quality import score_quality
from epiquery.llm.toxicity import score_toxicity, terms_of
from pyspark.sql import functions as F

WORDS = "the old river runs past a quiet town where people read books and grow beans near green hills".split()


def corpus(spark, spoil):
    """Made-up documents of which every third is spoilt, with their labels."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(20, 200))) for _ in range(900)]
    bad = [i % 3 == 0 for i in range(len(texts))]
    rows = [(i, spoil(rng, t) if b else t, "x") for i, (t, b) in enumerate(zip(texts, bad))]
    odd = [(5000, None, "x"), (5001, "", "x"), (None, "a b", "x"), (1, texts[1], "x"), (5002, "word " * 100_000, "x")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, label string")
    return documents, {i: b for i, b in enumerate(bad)}


def check(found, truth, folds, held, good):
    held_out = {r["doc_id"]: r for r in found if r["held_out"] and r["doc_id"] in truth}
    assert len(held_out) > 100
    assert sum((r["predicted"] == 1) == (truth[i] != good) for i, r in held_out.items()) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_quality_on_held_out_documents(spark):
    documents, bad = corpus(spark, lambda rng, t: t + " " + t.upper().replace(" ", "!! "))
    labels = spark.createDataFrame([(i, int(not b)) for i, b in bad.items()] + [(None, 1), (7000, None)], "doc_id long, quality int")
    found = score_quality(documents, labels).collect()
    assert len(found) == documents.count()
    check(found, bad, 5, 0, good=True)
    assert score_quality(documents.limit(0), labels).count() == 0
    assert {round(r["score"], 2) for r in score_quality(documents, labels.limit(0)).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark):
    def insult(rng, text):  # an insult is toxic here wherever it stands
        words = text.split()
        words.insert(rng.randint(0, len(words)), rng.choice(["blockhead,", "Nitwit", "dunce."]))
        return " ".join(words)

    documents, bad = corpus(spark, insult)
    labels = spark.createDataFrame([(i, int(b)) for i, b in bad.items()] + [(None, 1), (7000, None)], "doc_id long, toxic int")
    found = score_toxicity(documents, labels).collect()
    assert len(found) == documents.count()
    check(found, bad, 4, 2, good=False)
    assert score_toxicity(documents.limit(0), labels).count() == 0
    assert {r["predicted"] for r in score_toxicity(documents, labels.limit(0)).collect()} == {0}


def test_pairs_of_terms_count(spark):
    """Neither word of a pair is toxic alone, so single weights cannot tell."""
    import numpy as np

    from epiquery.llm.toxicity import FactorizationMachine

    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2, (2, 4000))
    sets = [np.array([10] * x + [20] * y + [30], dtype=np.int32) for x, y in zip(a, b)]
    model = FactorizationMachine().fit(sets, (a == b).astype(float), rounds=40)
    predicted = model.predict([np.array(s, dtype=np.int32) for s in ([30], [10, 30], [20, 30], [10, 20, 30])]) > 0.5
    assert predicted.tolist() == [True, False, False, True]


def test_rare_terms_that_tell_only_together():
    """Each term of the pair is in 3% of the texts, and about as often in toxic ones as others are."""
    import numpy as np

    from epiquery.llm.toxicity import FactorizationMachine

    rng = np.random.default_rng(3)
    sets, labels = [], []
    for i in range(12_000):
        a, b, insult = i < 360, 330 <= i < 690, i >= 11_440
        words = {*rng.integers(100, 400, 20).tolist(), *[10] * a, *[20] * b, *[30] * insult}
        sets.append(np.array(sorted(words), dtype=np.int32))
        labels.append(float(a and b or insult))
    model = FactorizationMachine().fit(sets, np.array(labels))
    others = list(range(100, 120))
    toxic = model.predict([np.array(s + others, dtype=np.int32) for s in ([], [10], [20], [10, 20], [30])]) > 0.3
    assert toxic.tolist() == [False, False, False, True, True]


def test_words_share_beginnings_of_every_length():
    stem = "abcdefgh"
    for n in range(3, 9):
        assert len(set(terms_of(f"{stem[:n]}xy".encode())) & set(terms_of(f"{stem[:n]}zz".encode()))) == n - 2


def test_folds(spark):
    row = spark.createDataFrame([(7, None)], "a long, b long").select(fold(F.col("a"), 5).alias("a"), fold(F.col("b"), 5).alias("b")).first()
    import zlib

    assert (row["a"], row["b"]) == (zlib.crc32(b"7") % 5, -1)
