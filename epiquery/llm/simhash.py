"""Near-duplicate groups by SimHash fingerprints, compared bit-sliced.

A fingerprint sums up the hashes of a text's word shingles in 64 bits; texts
whose fingerprints differ in few bits are linked, and linked texts form groups.

All links are found without comparing all pairs.  The 64 bits are cut into
``max_bits + 2`` blocks; fingerprints within ``max_bits`` agree in at least two
blocks, so they meet in the cell of one of these pairs of blocks.  A cell holds
about ``CELL`` fingerprints, whatever their number: it is named by as many
leading bits of the two blocks as that takes.  A cell with many more (a large
group of near copies) is dealt out in parts, and every two parts meet in a task
of their own.

Within a cell fingerprints stand vertically: word j of plane p holds bit p of
64 fingerprints.  One exclusive-or then tells 64 of them apart from a given
one, carry-save counters add up 64 distances at once, and words in which all
distances exceed the limit are dropped early.  Of the links found, a task
returns one per fingerprint, to the smallest that it reaches in that cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.operators.components import connected_components
from epiquery.session import materialize
from epiquery.sources.tables import read_table

HASH_SEED = 42
#: Fingerprints in a cell on average; cells with over twice as many are split.
CELL = 1024
#: Fingerprints compared with a whole cell at a time.
ROWS = 256
#: Bit planes added between checks for words that can be dropped, after the first 24.
STEP = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lowered and words are parted by ASCII white space.  A bit is 1 if it is set in over
    half of the shingles' hashes; a text with fewer words than a shingle is one
    shingle, one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(part), HASH_SEED) for part in parts], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """``fingerprint`` of each text."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _add(counters: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> None:
    """Add two planes to vertical counters: a full adder, then carries.  The last counter only ever fills up."""
    low = counters[0]
    odd = first ^ second
    carry = first & second | odd & low
    counters[0] = odd ^ low
    for i in range(1, len(counters) - 1):
        counters[i], carry = counters[i] ^ carry, counters[i] & carry
    counters[-1] = counters[-1] | carry


def _within(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose count is at most ``limit``."""
    over, equal = counters[-1], ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters) - 1)):
        if limit >> i & 1:
            equal = equal & counters[i]
        else:
            over = over | equal & counters[i]
            equal = equal & ~counters[i]
    return ~over


def close_pairs(fingerprints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), j < i, of all fingerprints that differ in at most ``limit`` bits."""
    n = len(fingerprints)
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    lanes = np.zeros((64, -(-n // 64) * 64), dtype=np.uint8)
    lanes[:, :n] = bits.T
    planes = np.packbits(lanes, axis=1, bitorder="little").view("<u8")
    spread = np.where(bits, ~np.uint64(0), np.uint64(0)).T
    found = []
    for start in range(0, n, ROWS):
        own = spread[:, start : start + ROWS]
        words = min(planes.shape[1], -(-(start + ROWS) // 64))
        counters = [np.zeros((own.shape[1], words), dtype=np.uint64) for _ in range(limit.bit_length() + 1)]
        for p in range(0, 24, 2):
            _add(counters, *(planes[q, :words] ^ own[q][:, None] for q in (p, p + 1)))
        row, word = np.nonzero(_within(counters, limit))
        counters = [c[row, word] for c in counters]
        for step in range(24, 64, STEP):
            for p in range(step, step + STEP, 2):
                _add(counters, *(planes[q][word] ^ own[q][row] for q in (p, p + 1)))
            alive = _within(counters, limit)
            keep = alive != 0
            row, word, alive, counters = row[keep], word[keep], alive[keep], [c[keep] for c in counters]
        which, lane = np.nonzero(np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = row[which] + start, word[which] * 64 + lane
        found.append((i[j < i], j[j < i]))
    return tuple(np.concatenate(side) if found else np.zeros(0, dtype=int) for side in zip(*found)) or (np.zeros(0, int),) * 2


def reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest one it can reach over the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits, from a column of distinct ones."""
    if not 0 <= max_bits <= 13:
        raise ValueError("max_bits must be 0 to 13")
    count = fingerprints.count()
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = list(zip(edges, edges[1:]))
    fine = max(0, ceil(log2(max(1, count) / CELL)))
    keys = []
    for number, pair in enumerate(combinations(blocks, 2)):
        take = [min(b - a, part) for (a, b), part in zip(pair, (fine - fine // 2, fine // 2))]
        value = F.lit(number).cast("long")
        for (start, _), width in zip(pair, take):
            piece = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            value = F.shiftleft(value, width).bitwiseOR(piece)
        keys.append(F.struct(F.lit(number).alias("pair"), value.alias("key")))
    cells = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("cell")).select("fingerprint", "cell.*")
    large = (
        cells.groupBy("pair", "key").count().where(F.col("count") > 2 * CELL)
        .select("pair", "key", F.ceil(F.col("count") / CELL).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != part)
    meets = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(others, lambda i: F.struct(F.least(i, part).alias("i"), F.greatest(i, part).alias("j")))
    )
    dealt = cells.join(large, ["pair", "key"], "left").select("fingerprint", "pair", "key", F.explode(meets).alias("part"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(cell["fingerprint"].to_numpy())
        label = reachable(len(values), *close_pairs(values, max_bits))
        linked = label != np.arange(len(values))
        return pd.DataFrame({"a": values[linked], "b": values[label[linked]]})

    # few bytes but much work: tasks of about 64 cells, not of some megabytes
    tasks = ceil(len(keys) * count / (64 * CELL)) or 1
    return dealt.repartition(tasks, "pair", "key", "part").groupBy("pair", "key", "part").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of (doc_id, text).

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links reach, the row's own included.
    Null and empty texts have the fingerprint zero and are linked like any
    other.  A null doc_id stays null and never names a group that has other
    ids.  Repeated rows stay.  Other columns are ignored.
    """
    prints = materialize(
        documents.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "fingerprints"
    )
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(near_links(nodes.select("fingerprint"), max_bits))
    groups = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
