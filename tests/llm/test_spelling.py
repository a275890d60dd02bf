import random
from collections import Counter

import numpy as np
import pytest

from epiquery.llm import spelling
from epiquery.llm.spelling import build_filter, known, letter_runs, spelled, spelling_variants, word_hashes


def near(a, b):
    """Whether one letter inserted, deleted or replaced makes a the word b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def slow_variants(texts):
    counts = Counter(run.decode() for text in texts for run in letter_runs((text or "").encode()))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    found = {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(w, o))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[w] = [form, n, len(others), counts.get(form)]
    rows = []
    for w, (form, *rest) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.append((w, form, root, *rest))
    return rows


def test_letter_runs():
    assert letter_runs("Ab-cd ÀÉx×ÿ Ÿz l'Été_9Ω".encode()) == [w.encode() for w in ("ab", "cd", "ÀÉx×ÿ", "z", "l", "Été")]


def test_filter_knows_all_its_words():
    rng = np.random.default_rng(1)
    codes = rng.integers(97, 123, (5000, 9)).astype(np.uint8)
    hashes = word_hashes(codes)
    blocks = build_filter(hashes[:2500])
    assert known(blocks, hashes[:2500]).tolist() == list(range(2500))
    assert len(known(blocks, hashes[2500:])) < 50
    assert word_hashes(spelled(["haÿus"])) != word_hashes(spelled(["haÿsu"]))


@pytest.mark.parametrize("filter_words, round_words", [(1 << 20, 1 << 24), (16, 60)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, filter_words, round_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(spelling, "ROUND_WORDS", round_words)
    rng = random.Random(4)
    # made-up words: chains of ever rarer variants, double letters, accents, ties, very long words
    words = ["".join(rng.choice("aabéÀ") for _ in range(rng.randint(4, 8))) for _ in range(150)] + ["z" * 3000, "z" * 2999, "y" * 40]
    chain = ["kettle", "kettla", "kettlab", "ettlab", "ettlabo"]
    texts = [None, "", " 12 "] + [" ".join(rng.choices(words, k=40)) for _ in range(60)] + [" ".join(words[-3:])] * 3
    texts += [w.upper() + "." for i, w in enumerate(chain) for _ in range(100 >> i)]
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    found = [tuple(r) for r in spelling_variants(df).collect()]
    wanted = slow_variants(texts)
    assert {r[0]: r[2] for r in wanted}["ettlabo"] == "kettle"
    assert sorted(map(repr, found)) == sorted(map(repr, wanted))
    assert spelling_variants(df.limit(0)).count() == 0
