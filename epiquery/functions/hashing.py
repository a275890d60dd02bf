"""Signed feature-hashing text encoder (a lexical bag of words, not a semantic model).

Text is lower-cased with Python's full Unicode case mapping (no normalisation),
split into maximal runs of Unicode letters and numbers, and each token
occurrence adds +1 or -1 at one of ``dim`` positions chosen by the MD5 of its
UTF-8 bytes: with h the integer of the first 8 hex digits, the position is
h mod dim and the sign is + when h div dim is even.  The vector is divided by
its Euclidean length; text without tokens gives zeros.

The encoder runs as an iterator Pandas UDF: Arrow batches in, one token cache
per Python worker, NumPy accumulation per row.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

DIM = 384
ENCODER_NAME = "hashing-md5-384"
# Tokens whose places a Python worker remembers; the others are hashed again in each text.
CACHED_TOKENS = 50_000

_TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def token_slot(token: str, dim: int = DIM) -> tuple[int, float]:
    """Position and sign of one token."""
    h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
    return h % dim, (1.0 if (h // dim) % 2 == 0 else -1.0)


def encode_text(text: str | None, dim: int = DIM, cache: dict | None = None) -> np.ndarray | None:
    """The unit-length signed hashed bag of words of one text (float32).

    Token occurrences are counted first, so each distinct token is hashed and
    placed once per text; the sums are whole numbers, so the order of adding
    does not change the result.
    """
    if text is None:
        return None
    cache = {} if cache is None else cache
    counts = Counter(_TOKEN.findall(text.lower()))
    vec = np.zeros(dim, dtype=np.float64)
    if counts:
        pos = np.empty(len(counts), dtype=np.int64)
        weight = np.empty(len(counts), dtype=np.float64)
        for j, (tok, n) in enumerate(counts.items()):
            slot = cache.get(tok)
            if slot is None:
                slot = token_slot(tok, dim)
                if len(cache) < CACHED_TOKENS:
                    cache[tok] = slot
            pos[j] = slot[0]
            weight[j] = slot[1] * n
        np.add.at(vec, pos, weight)
    norm = np.sqrt(np.dot(vec, vec))
    if norm > 0:
        vec /= norm
    return vec.astype(np.float32)


@pandas_udf(T.ArrayType(T.FloatType()))
def hash_embed_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    cache: dict = {}
    for texts in batches:
        yield pd.Series([encode_text(t, DIM, cache) for t in texts], dtype=object)


def hash_embed(text: Column | str) -> Column:
    """Column expression: the hashed embedding of a text column."""
    col = F.col(text) if isinstance(text, str) else text
    return hash_embed_udf(col)
