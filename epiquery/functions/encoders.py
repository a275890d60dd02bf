"""Text encoders: a name, a dimension and a column expression that embeds text.

Two encoders share this interface:

- :class:`HashingEncoder`, the signed feature-hashing bag of words of
  :mod:`epiquery.functions.hashing` (lexical, needs no weights);
- :class:`WordPieceEncoder`, a sentence encoder whose weights are a table of
  word pieces with a vector each, so that words of related meaning get similar
  vectors.

The index manifest records the encoder's name, and searches refuse an index
built with a different encoder.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from epiquery.functions.hashing import DIM, ENCODER_NAME, hash_embed, hash_embed_udf

SENTENCE_MODEL = "qa-mini-384"
# A vocabulary is sent to every executor; published ones have 30,000 to 250,000 pieces.
MAX_PIECES = 300_000
# Words whose pieces a Python worker remembers.
CACHED_WORDS = 200_000

_WORD = re.compile(r"[^\W_]+")


class TextEncoder(Protocol):
    name: str
    dim: int

    def column(self, text: Column | str) -> Column: ...

    def function(self) -> Callable[..., Column]:
        """The encoder as a Pandas UDF, which can be registered for SQL."""
        ...


class HashingEncoder:
    """The feature-hashing encoder (384 dimensions, unit length)."""

    name = ENCODER_NAME
    dim = DIM

    def column(self, text: Column | str) -> Column:
        return hash_embed(text)

    def function(self) -> Callable[..., Column]:
        return hash_embed_udf


HASHING = HashingEncoder()


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters and digits, accents removed."""
    plain = unicodedata.normalize("NFD", text.lower())
    return _WORD.findall("".join(c for c in plain if unicodedata.category(c) != "Mn") if not plain.isascii() else plain)


def pieces_of(word: str, rows: dict[str, int], longest: int) -> list[int]:
    """Rows of the longest pieces that spell the word from the left; none if some letter has no piece."""
    found, start = [], 0
    while start < len(word):
        mark = "##" if start else ""
        for end in range(min(len(word), start + longest), start, -1):
            row = rows.get(mark + word[start:end])
            if row is not None:
                found.append(row)
                start = end
                break
        else:
            return []
    return found


def mean_vector(text: str, rows: dict[str, int], weights: np.ndarray, longest: int, cache: dict) -> np.ndarray:
    """Unit-length mean of the vectors of a whole text's pieces; zeros when it has none."""
    counts: Counter = Counter()
    for word, n in Counter(words_of(text)).items():
        pieces = cache.get(word)
        if pieces is None:
            pieces = pieces_of(word, rows, longest)
            if len(cache) < CACHED_WORDS:
                cache[word] = pieces
        for piece in pieces:
            counts[piece] += n
    if not counts:
        return np.zeros(weights.shape[1], dtype=np.float32)
    total = np.fromiter(counts.values(), dtype=np.float64) @ weights[list(counts)]
    norm = np.linalg.norm(total)
    return (total / norm if norm else total).astype(np.float32)


class WordPieceEncoder:
    """A sentence encoder from a table of pieces: ``token`` ('##' marks one inside a word) and ``vector``.

    Each word is spelt by its longest pieces, and a text's vector is the mean
    of its pieces' vectors, scaled to unit length.  Whole texts are read.
    """

    def __init__(self, pieces: DataFrame, name: str = SENTENCE_MODEL):
        stored = pieces.select("token", "vector").orderBy("token").limit(MAX_PIECES + 1).toPandas()
        if not 0 < len(stored) <= MAX_PIECES:
            raise ValueError(f"an encoder needs 1 to {MAX_PIECES} pieces")
        weights = np.stack(stored["vector"]).astype(np.float64)
        rows = {token: i for i, token in enumerate(stored["token"])}
        self.name = name
        self.dim = weights.shape[1]
        self._longest = max(len(token.removeprefix("##")) for token in rows)
        self._model = pieces.sparkSession.sparkContext.broadcast((rows, weights))

    def column(self, text: Column | str) -> Column:
        return self.function()(F.col(text) if isinstance(text, str) else text)

    def function(self) -> Callable[..., Column]:
        model, longest = self._model, self._longest

        @pandas_udf(T.ArrayType(T.FloatType()))
        def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            rows, weights = model.value
            cache: dict = {}
            for texts in batches:
                yield pd.Series(
                    [None if t is None else mean_vector(t, rows, weights, longest, cache) for t in texts], dtype=object
                )

        return embed
