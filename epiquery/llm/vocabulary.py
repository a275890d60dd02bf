"""Tokenizer files, shipped to the tasks by value."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Largest tokenizer file that is broadcast; the known ones take under 20 MB.
MAX_FILE_BYTES = 64 << 20
#: Entries of a task's table of known words, and the longest word it keeps.
MAX_KNOWN, LONGEST = 200_000, 64
#: Characters of text whose results a task holds at a time; a longer text is handled alone.
PART_CHARACTERS = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The file's bytes for every task, so that only the Spark driver needs the file."""
    size = os.path.getsize(path)
    if size > MAX_FILE_BYTES:
        raise ValueError(f"{path} has {size} bytes, more than the {MAX_FILE_BYTES} allowed for a tokenizer file")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Known(dict):
    """A memo of a function over words or numbers, for the ``limit`` seen last at most.

    Python workers serve many tasks, so frequent words are computed about once
    per worker.  Memory stays bounded whatever comes: words longer than
    ``LONGEST`` are never kept, and when half the limit is reached, only what is
    asked for again outlives the next half.
    """

    def __init__(self, compute, limit: int = MAX_KNOWN):
        super().__init__()
        self.compute, self.half, self.older = compute, limit // 2, {}

    def __missing__(self, word):
        value = self.older.pop(word, self)
        if value is self:
            value = self.compute(word)
        if isinstance(word, int) or len(word) <= LONGEST:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


_HELD: dict = {}


def held(build: Callable, *arguments):
    """``build(*arguments)``, kept until this worker needs something else of the kind.

    A worker that moves on to another job thus gives up the tables of the one before.
    """
    key = (build, *arguments)
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = build(*arguments)
    return _HELD[key]


def in_parts(texts: pd.Series, characters: int = PART_CHARACTERS) -> Iterator[pd.Series]:
    """The texts in their order, in parts of about so many characters, so that what is made of them stays small."""
    part = (texts.str.len().fillna(0).cumsum() // characters).to_numpy()
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-2))
    for start, end in zip(edges, edges[1:]):
        yield texts.iloc[start:end]
