"""The sentence encoder, against a plain calculation, and index search with it."""

from __future__ import annotations

import numpy as np
import pytest

from epiquery.functions.encoders import WordPieceEncoder, pieces_of, words_of
from epiquery.functions.hashing import encode_text


def test_words_are_spelt_by_their_longest_pieces():
    rows = {t: i for i, t in enumerate(["a", "ab", "abc", "##c", "##cd", "##d", "b"])}
    assert pieces_of("abcd", rows, 3) == [rows["abc"], rows["##d"]]
    assert pieces_of("acd", rows, 3) == [rows["a"], rows["##cd"]]
    assert pieces_of("abx", rows, 3) == []
    assert words_of("Café-au LAIT_2, x") == ["cafe", "au", "lait", "2", "x"]


def test_vectors_are_scaled_means_of_pieces(spark):
    pieces = spark.createDataFrame(
        [("mask", [1.0, 0.0]), ("##s", [0.0, 1.0]), ("zero", [0.0, 0.0])], "token string, vector array<float>"
    )
    enc = WordPieceEncoder(pieces, "tiny")
    # Made-up texts for the test: repeats, no known words, empty, null, and one far longer than any limit of a model.
    texts = {0: "Masks mask", 1: "??", 2: "", 3: None, 4: "mask " * 50_000 + "masks " * 50_000, 5: "zero"}
    df = spark.createDataFrame(list(texts.items()), "n int, text string")
    got = {r["n"]: r["v"] for r in df.select("n", enc.column("text").alias("v")).collect()}
    unit = np.array([2.0, 1.0]) / np.sqrt(5)
    assert np.allclose(got[0], unit) and np.allclose(got[4], unit)
    assert got[1] == got[2] == got[5] == [0.0, 0.0] and got[3] is None


def test_a_worker_remembers_a_bounded_number_of_tokens():
    seen: dict = {}
    text = " ".join(f"word{i}" for i in range(60_000))
    assert np.array_equal(encode_text(text, cache=seen), encode_text(text, cache=seen))
    assert len(seen) == 50_000
