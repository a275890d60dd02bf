"""Counts of the words of a corpus, added up within each partition before the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words a task counts before it hands its counts on.
MAX_WORDS = 100_000


def count_words(texts: DataFrame, words_of: Callable[[bytes], list[bytes]], known: int = MAX_WORDS) -> DataFrame:
    """word (binary) and n of all words that ``words_of`` finds in the UTF-8 of a column ``text``; null texts have none."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update(words_of(text))
                if len(counts) > known:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(partial, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))
