"""Rules on text quality, above all on repetition inside a text, by suffix arrays.

The words of a text form one sequence.  Its suffix array puts equal beginnings
next to each other, so the longest common prefix of neighbours gives, for every
position, the longest passage that starts there and occurs elsewhere in the
text.  Starts of such passages that cannot be extended to the left mark the
maximal repeats; their joined spans and the longest of them are limited.

Many texts are sorted at once: words are numbered per text, so no passage is
shared between texts.  A text's suffixes are sorted in one task, in memory
that grows with that text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: Words in the windows whose repetition the base rule counts.
WINDOW = 5
#: Base rule: fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: Repeats of at least this many words count for the limits on maximal repeats.
LEAST_REPEAT = 3
#: Largest share of words inside maximal repeats, and words of the longest repeat allowed.
MOST_COVERED, LONGEST_REPEAT = 0.3, 40
#: Words sorted together; a longer text is sorted on its own.
BATCH_WORDS = 200_000


def repeat_lengths(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position the length of the longest repeated passage that starts there.

    ``words`` numbers the words so that different texts share no number, and
    ``ends`` is the position after the text that a word belongs to.  Suffixes
    are sorted by their first 1, 2, 4, ... words; only those still tied are
    sorted again.
    """
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.int64)

    def number(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
        """The place, in sorted order, of the first of the equal keys."""
        first = np.append(True, keys[order][1:] != keys[order][:-1])
        places = np.empty(len(keys), dtype=np.int64)
        places[order] = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
        return places

    order = np.argsort(words, kind="stable")
    rank = number(words, order)
    levels, width = [rank], 1
    while True:
        sizes = np.bincount(rank, minlength=n)
        tied = np.flatnonzero(sizes[rank] > 1)
        if not len(tied):
            break
        beyond = tied + width
        inside = beyond < ends[tied]
        second = np.where(inside, rank[np.where(inside, beyond, 0)] + 1, 0)
        keys = rank[tied] * (n + 1) + second
        suborder = np.argsort(keys, kind="stable")
        # a tied group keeps its stretch of places, so counting within it gives new ranks
        place = number(keys, suborder)
        group = number(rank[tied], suborder)
        rank = rank.copy()
        rank[tied] += place - group
        levels.append(rank)
        width *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n + 1, dtype=np.int64)
    for level in reversed(range(len(levels))):
        a, b = left + common[1:-1], right + common[1:-1]
        fits = (a < ends[left]) & (b < ends[right])
        equal = fits & (levels[level][np.where(fits, a, 0)] == levels[level][np.where(fits, b, 0)])
        common[1:-1] += equal << level
    longest = np.empty(n, dtype=np.int64)
    longest[suffixes] = np.maximum(common[:-1], common[1:])
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _measure(texts: list[bytes], split: list[list[bytes]]) -> pd.DataFrame:
    """The measures of a batch of texts with their words."""
    counts = np.array([len(words) for words in split], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    n = int(bounds[-1])
    owner = np.repeat(np.arange(len(split)), counts)
    numbers = pd.factorize(np.array([word for words in split for word in words] or [b""], dtype=object))[0][:n]
    longest = repeat_lengths(owner * (n + 1) + numbers, bounds[1:][owner])
    windows = np.flatnonzero(longest >= WINDOW)
    in_windows = covered(windows, np.full(len(windows), WINDOW), n)
    before = np.where(np.arange(n) > bounds[:-1][owner], np.append(0, longest)[:n], 0)
    maximal = np.flatnonzero((longest >= LEAST_REPEAT) & (longest >= before))
    in_repeats = covered(maximal, longest[maximal], n)
    record = np.zeros(len(split), dtype=np.int64)
    np.maximum.at(record, owner, longest)
    repeated_lines = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.split()]
        repeated_lines.append(len(lines) - len(set(lines)))
    return pd.DataFrame(
        {
            "n_words": counts,
            "word_chars": [len(b"".join(words).decode()) for words in split],
            "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            "n_dup_lines": repeated_lines,
            "n_repeat_words": np.bincount(owner[in_windows], minlength=len(split)),
            "covered_words": np.bincount(owner[in_repeats], minlength=len(split)),
            "longest_repeat": record,
        },
        dtype="int64",
    )


def measure_texts(texts: pd.Series) -> pd.DataFrame:
    """One row of measures per text; a null text has no words."""
    found, batch, split, size = [], [], [], 0
    for text in texts:
        batch.append((text or "").encode())
        split.append(batch[-1].split())
        size += len(split[-1])
        if size >= BATCH_WORDS:
            found.append(_measure(batch, split))
            batch, split, size = [], [], 0
    return pd.concat([*found, _measure(batch, split)], ignore_index=True)


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Measures and verdict for every row of (doc_id, text).

    base_failed: fewer than ten words, or over a fifth of them in repeated
    five-word windows.  kept: not base_failed, at most ``MOST_COVERED`` of the
    words in maximal repeats, none longer than ``LONGEST_REPEAT`` words.  A null
    text counts as empty and fails.  Repeated rows stay, other columns are ignored.
    """
    measures = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long"

    @F.pandas_udf(measures)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield measure_texts(texts)

    rows = documents.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    sound = (F.col("covered_words") <= MOST_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= LONGEST_REPEAT)
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & sound)


def repetition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over all documents."""
    return repetition_rules(read_table(spark, folder, "documents"))
