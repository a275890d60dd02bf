"""Groups spelling variants: rare words one letter away from a much more frequent one.

Comparing all words with all others would be quadratic.  Instead every word's
edits are generated and looked up in Bloom filters of the vocabulary, which
tell almost all of them apart from words without any shuffle.  Only positives
are shuffled, to a join with the vocabulary itself that removes the false ones.

A word is hashed as a polynomial, so the hash of each edit follows from sums
over the word before and after the changed letter, and edits are only spelled
out when the filter knows them.  Deletions and replacements by an earlier
letter suffice: every other edit is one of these seen from the other word.

There is one filter per word length, split further where a length has very many
words.  Each word sets its bits inside a single machine word of the filter.
Filters are broadcast in rounds of at most ``ROUND_WORDS`` words, so their size
is bounded; a larger vocabulary takes more rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiquery.llm.word_counts import count_words
from epiquery.session import materialize, spread

#: Runs of letters a-z and those of the Latin-1 block, as UTF-8.
LETTER_RUNS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
MIN_LENGTH, MIN_COUNT = 5, 3
#: A form is at least this many times as frequent as its variant.
RATIO = 2
#: Words in one filter, and in all filters that are broadcast together (3 bytes a word on average).
FILTER_WORDS, ROUND_WORDS = 1 << 20, 1 << 24
#: Edits hashed at a time.
EDITS = 1 << 17

BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
#: A fixed random number for each letter.
LETTER = np.random.default_rng(13).integers(1, 2**64, 256, dtype=np.uint64)


def letter_runs(text: bytes) -> list[bytes]:
    """The letter runs of a text, A-Z lowered."""
    return LETTER_RUNS.findall(text.lower())


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length + 1, BASE, dtype=np.uint64)) * INVERSE


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes, as filters read them in groups."""
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def spelled(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """The filter hash of each row of letter codes."""
    total = np.zeros(len(codes), dtype=np.uint64)
    for i, power in enumerate(powers(codes.shape[1])[:-1]):
        total += LETTER[codes[:, i]] * power
    return mixed(total)


def _in_word(hashes: np.ndarray, i: int) -> np.ndarray:
    return hashes >> np.uint64(6 * i) & np.uint64(63)


def build_filter(hashes: np.ndarray) -> np.ndarray:
    """A blocked Bloom filter of 16 to 32 bits a word: the upper hash bits pick a block, the lower ones four bits in it."""
    size = max(1, ceil(log2(max(1, len(hashes)) / 4)))
    blocks = np.zeros(1 << size, dtype=np.uint64)
    bits = reduce(np.bitwise_or, (np.uint64(1) << _in_word(hashes, i) for i in range(4)))
    np.bitwise_or.at(blocks, (hashes << np.uint64(8) >> np.uint64(64 - size)).astype(np.int64), bits)
    return blocks


def known(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the filter may hold."""
    size = len(blocks).bit_length() - 1
    found = np.arange(len(hashes))
    block = blocks[(hashes << np.uint64(8) >> np.uint64(64 - size)).astype(np.int64)]
    for i in range(4):
        hit = np.flatnonzero(block >> _in_word(hashes, i) & np.uint64(1))
        found, block, hashes = found[hit], block[hit], hashes[hit]
    return found


class Filters:
    """The filters of one round: by word length, a number of parts and those of them that belong to the round."""

    def __init__(self, parts: dict[int, tuple[int, dict[int, np.ndarray]]]):
        self.parts = parts

    def known(self, length: int, hashes: np.ndarray) -> np.ndarray:
        count, blocks = self.parts[length]
        if count == 1:
            return known(blocks[0], hashes)
        part = (hashes >> np.uint64(56)) % np.uint64(count)
        found = [(rows := np.flatnonzero(part == p))[known(b, hashes[rows])] for p, b in blocks.items()]
        return np.concatenate(found)

    def near(self, words: list[str], letters: np.ndarray) -> Iterator[tuple[int, str]]:
        """(position, edit) of the edits of words of one length that may be words."""
        length = len(words[0])
        power = powers(length)
        step = max(1, EDITS // len(letters))
        for start in range(0, len(words), step):
            codes = spelled(words[start : start + step])
            terms = LETTER[codes] * power[:-1]
            total = terms.sum(axis=1, dtype=np.uint64)
            if length - 1 in self.parts:
                before = np.zeros(len(codes), dtype=np.uint64)
                for i in range(length):
                    after = total - before - terms[:, i]
                    # of equal letters in a row, only the last is deleted
                    rows = np.arange(len(codes)) if i == length - 1 else np.flatnonzero(codes[:, i] != codes[:, i + 1])
                    for row in rows[self.known(length - 1, mixed((before + after * INVERSE)[rows]))]:
                        word = words[start + row]
                        yield start + row, word[:i] + word[i + 1 :]
                    before += terms[:, i]
            if length in self.parts:
                for i in range(length):
                    rows, new = np.nonzero(letters[None, :] < codes[:, i][:, None])
                    base = total - terms[:, i]
                    hashes = mixed(base[rows] + (LETTER[letters] * power[i])[new])
                    for hit in self.known(length, hashes):
                        word = words[start + rows[hit]]
                        yield start + rows[hit], word[:i] + chr(letters[new[hit]]) + word[i + 1 :]


def _hashed(words: pd.Series) -> pd.Series:
    out = np.zeros(len(words), dtype=np.int64)
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        out[rows] = word_hashes(spelled(words.iloc[rows].tolist())).view(np.int64)
    return pd.Series(out)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (word, near) of distinct words in a column ``word`` that differ by one letter; each pair once.

    Words hold only letters of the Latin-1 block.
    """
    hashed = F.pandas_udf(_hashed, "long")
    words = materialize(
        spread(vocabulary.select("word"), after_shuffle=True).select("word", F.length("word").alias("length"), hashed("word").alias("hash")),
        "vocabulary",
    )
    spark = words.sparkSession
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().orderBy("length").collect()}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct()
    alphabet = np.array(sorted(ord(r["c"]) for r in letters.where("c != ''").collect()), dtype=np.uint8)
    # a power of two up to 256: parts go by the top eight bits of the hash
    parts = {length: min(256, 1 << ceil(log2(max(1, n / FILTER_WORDS)))) for length, n in sizes.items()}
    rounds, filled = [[]], 0
    for length, count in parts.items():
        for part in range(count):
            if filled + sizes[length] / count > ROUND_WORDS and rounds[-1]:
                rounds.append([])
                filled = 0
            rounds[-1].append((length, part))
            filled += sizes[length] / count

    part_count = F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("length")) if parts else F.lit(1)
    placed = words.withColumn("part", (F.shiftrightunsigned("hash", 56) % part_count).cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = build_filter(rows["hash"].to_numpy().view(np.uint64))
        return pd.DataFrame({"length": rows["length"][:1], "part": rows["part"][:1], "blocks": [blocks.tobytes()]})

    def probed(members: list[tuple[int, int]]) -> DataFrame:
        chosen = placed.where(F.struct("length", "part").isin([F.struct(F.lit(a), F.lit(b)) for a, b in members])) if len(rounds) > 1 else placed
        built = chosen.select("length", "part", "hash").groupBy("length", "part").applyInPandas(build, "length int, part int, blocks binary")
        filters: dict = {}
        for row in built.collect():
            filters.setdefault(row["length"], (parts[row["length"]], {}))[1][row["part"]] = np.frombuffer(row["blocks"], dtype="<u8")
        shared = spark.sparkContext.broadcast(Filters(filters))

        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, same in batch["word"].groupby(batch["word"].str.len()):
                    own = same.tolist()
                    found = [(own[i], edit) for i, edit in shared.value.near(own, alphabet)]
                    yield pd.DataFrame(found, columns=["word", "near"])

        return spread(words.select("word"), after_shuffle=True).mapInPandas(probe, "word string, near string")

    candidates = reduce(DataFrame.unionAll, [probed(members) for members in rounds])
    return candidates.join(words.select(F.col("word").alias("near")), "near").select("word", "near")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the last word reached from each row of (word, form) over forms that have forms themselves.

    Each round doubles the steps taken, so their number grows with the logarithm of the longest chain.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "forms")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of a column ``text`` that is long and frequent enough.

    Words are runs of letters, A-Z lowered, of at least ``MIN_LENGTH`` letters
    and ``MIN_COUNT`` occurrences (n).  Words are near if one letter inserted,
    deleted or replaced makes one the other.  A word's form is its most
    frequent near word (of equals the first by code points) if that is at least
    ``RATIO`` times as frequent, else null; root follows forms to the last.
    Null and empty texts have no words; repeated rows count again; other
    columns are ignored.
    """
    counts = count_words(documents, letter_runs).select(F.col("word").cast("string").alias("word"), "n")
    vocabulary = materialize(counts.where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)), "word-counts")
    pairs = near_words(vocabulary)
    both = pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")
    found = (
        both.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("form_n")), "near")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "near")).alias("best"))
    )
    best = F.when(-F.col("best.less") >= RATIO * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    named = materialize(
        vocabulary.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best.alias("best")), "variants"
    ).select("word", "best.form", "n", "n_near", "best.form_n")
    roots = follow_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
