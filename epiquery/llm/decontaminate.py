"""Benchmark items inside documents, also when their numbers, names or units were changed.

Both sides are turned into templates: words lose case and marks, and numbers,
units and names become typed placeholders.  A capitalised word may be a name or
just begin a sentence, so it is read both ways.  Windows of five template words
are hashed and joined.  A document holds an item if at least 0.8 of the item's
windows are found in it, and if what stands in the placeholders fits: within
one copy of the item, equal values must have been replaced by equal values.

Plain copies are found without templates as well: by windows of five words as
they stand, or by the whole item if it is shorter.  They need no plain words, so
they also find sums, very short items and copies in other letter case.

Documents only send windows that may occur in the benchmark.  A bitmap of fixed
size tells them apart; where it is wrong, the join drops the window.

Many items may share a sentence, such as an instruction, and many documents too.
So documents and items first meet over each item's rarest windows only, as many
as leave no item out; all windows are then counted for the pairs that met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiquery.llm.vocabulary import Known, held
from epiquery.operators.joins import broadcast_if_small
from epiquery.session import materialize
from epiquery.sources.tables import read_table

WINDOW = 5
#: Share of an item's windows that must be in a document, and share of placeholders that must fit.
SIMILARITY = 0.8
#: Bits of the bitmap of benchmark windows: 4 MB at any size of the benchmark.
BITMAP_BITS = 1 << 25
#: Words handled together in a task; a longer text is handled on its own.
BATCH_WORDS = 500_000

UNITS = frozenset(
    "mm cm m km in ft yd mi g kg mg lb lbs oz t l ml s sec min h hr hrs ms hz khz mhz ghz w kw kwh v a k c f "
    "percent percents meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet "
    "gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres second seconds minute "
    "minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros usd eur gbp".split()
)
#: Flags in the low bits of a word's code; the rest is the hash of the word.
NUMBER, UNIT, CAPITAL, OPERATOR = 1, 2, 4, 8
FLAGS = 4
#: Signs that are words of their own after a number, so that "2 + 2" is not "2, 2".
OPERATORS = frozenset("+-*/=<>^%×÷−·≤≥≠")


def word_code(word: bytes) -> int:
    """Hash and flags of a word; 0 if it has neither letters nor digits and is no operator."""
    text = word.decode()
    letters = "".join(filter(str.isalnum, text))
    if not letters:
        return xxhash.xxh64_intdigest(text) >> FLAGS << FLAGS | OPERATOR if OPERATORS.issuperset(text) else 0
    small = letters.lower()
    flags = NUMBER if any(map(str.isdigit, letters)) else UNIT if small in UNITS else 0
    if flags == NUMBER:  # signs between digits count: 1.5 is not 15
        inner = text[text.index(letters[0]) : text.rindex(letters[-1]) + 1]
        small = inner.replace(",", "").lower()
    capital = CAPITAL if letters[0].isupper() and letters[1:].islower() else 0
    return xxhash.xxh64_intdigest(small) >> FLAGS << FLAGS | flags | capital


_PLACEHOLDERS = {kind: np.uint64(xxhash.xxh64_intdigest(name)) for kind, name in ((NUMBER, "<number>"), (UNIT, "<unit>"), (CAPITAL, "<name>"))}


def _mix(hashes: np.ndarray, words: np.ndarray | np.uint64) -> np.ndarray:
    """Hashes of windows that are one word longer."""
    hashes = (hashes ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(29)


def _in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)
    return bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


#: Kinds of windows: as they stand, templates, and templates with two plain words however they are read.
PLAIN, TEMPLATE, FIRM = 0, 1, 2


def word_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words of the texts, and the number of the text each belongs to."""
    split = [(text or "").encode().split() for text in texts]
    known = held(Known, word_code)
    codes = np.array([known[word] for words in split for word in words], dtype=np.uint64)
    owner = np.repeat(np.arange(len(split)), [len(words) for words in split])
    return codes[codes != 0], owner[codes != 0]


def plain_windows(codes: np.ndarray, owner: np.ndarray, sizes: list[int] | None = None, bitmap: np.ndarray | None = None) -> pd.DataFrame:
    """The windows of words as they stand: row (number of the text), place, hash (signed), kind and size.

    Of texts to search, windows of all ``sizes`` that are in ``bitmap``, each once
    a text; of items (without ``sizes``) the windows of ``WINDOW`` words, or the
    whole item if it is shorter.
    """
    operator = (codes & np.uint64(OPERATOR)) != 0
    number = (codes & np.uint64(NUMBER)) != 0
    use = ~operator
    use[1:] |= number[:-1] & (owner[1:] == owner[:-1])
    words, owner = codes[use] >> np.uint64(FLAGS), owner[use]
    lengths = np.bincount(owner)[owner] if len(owner) else owner
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))]
    hashes = np.full(len(words), 1, dtype=np.uint64)  # another start than that of templates
    for size in range(1, min(WINDOW, len(words)) + 1):
        n = len(words) - size + 1
        hashes = _mix(hashes[:n], words[size - 1 :])
        if sizes is not None and size not in sizes:
            continue
        inside = owner[:n] == owner[size - 1 :]
        if sizes is None and size < WINDOW:
            inside &= lengths[:n] == size
        if bitmap is not None:
            inside &= _in_bitmap(hashes, bitmap)
        at = np.flatnonzero(inside)
        found.append((at, hashes[at], np.full(len(at), size)))
    at, hashes, size = (np.concatenate(parts) for parts in zip(*found))
    windows = pd.DataFrame({"row": owner[at], "place": at, "hash": hashes.view(np.int64), "kind": PLAIN, "size": size, "values": None})
    return windows if sizes is None else windows.drop_duplicates(["row", "hash"])


def template_windows(codes: np.ndarray, owner: np.ndarray, bitmap: np.ndarray | None = None) -> pd.DataFrame:
    """The template windows of texts: row (number of the text), place, hash (signed), kind, size, and values in placeholders.

    ``values`` has the hash of the word behind each of the window's words, 0
    where the word is not a placeholder.  Units count as such only next to a
    number.  A window comes once for every way to read its capitalised words, as
    names or as plain words.  Readings without two plain words are left out, as
    they fit nearly anything; so are those not in ``bitmap``.
    """
    real = (codes & np.uint64(OPERATOR)) == 0
    codes, owner = codes[real], owner[real]
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return pd.DataFrame({"row": [], "place": [], "hash": [], "kind": [], "size": [], "values": []}, dtype=object)
    number = (codes & np.uint64(NUMBER)) != 0
    unit = (codes & np.uint64(UNIT)) != 0
    unit[1:] &= number[:-1]
    unit[0] = False
    slot = number | unit
    capital = ((codes & np.uint64(CAPITAL)) != 0) & ~slot
    words = codes >> np.uint64(FLAGS)
    template = words.copy()
    template[number], template[unit] = _PLACEHOLDERS[NUMBER], _PLACEHOLDERS[UNIT]
    capitals = np.zeros(n, dtype=np.uint8)  # a bit for each of the window's words
    plain, sure = np.zeros(n, dtype=np.int8), np.zeros(n, dtype=np.int8)
    for i in range(WINDOW):
        capitals |= capital[i : i + n].astype(np.uint8) << i
        plain += ~slot[i : i + n]
        sure += ~(slot | capital)[i : i + n]
    inside = owner[:n] == owner[WINDOW - 1 :]
    ambiguous = np.flatnonzero(inside & (capitals != 0))
    patterns = np.flatnonzero(np.bincount(capitals[ambiguous]))
    found = []
    for names in range(1 << WINDOW):
        if names == 0:
            at = np.flatnonzero(inside & (plain >= 2))
        elif (patterns & names == names).any():
            at = ambiguous[(capitals[ambiguous] & names == names) & (plain[ambiguous] >= 2 + names.bit_count())]
        else:
            continue
        hashes = np.zeros(len(at), dtype=np.uint64)
        for i in range(WINDOW):
            hashes = _mix(hashes, _PLACEHOLDERS[CAPITAL] if names >> i & 1 else template[at + i])
        if bitmap is not None:
            known = _in_bitmap(hashes, bitmap)
            at, hashes = at[known], hashes[known]
        each = at[:, None] + np.arange(WINDOW)
        replaced = slot[each] | (names >> np.arange(WINDOW) & 1 == 1)
        found.append((at, hashes.view(np.int64), np.where(replaced, words[each], 0).astype(np.int64)))
    at, hashes, values = (np.concatenate(parts) for parts in zip(*found))
    kind = np.where(sure[at] >= 2, FIRM, TEMPLATE)
    return pd.DataFrame(
        {"row": owner[at], "place": at, "hash": hashes, "kind": kind, "size": WINDOW, "values": pd.Series(list(values), dtype=object)}
    )


def _windows(texts: DataFrame, key: str, sizes: list[int] | None = None, bitmap=None) -> DataFrame:
    """(key, place, hash, kind, size, values) of all windows of the rows (key, text)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if bitmap is None else np.frombuffer(bitmap.value, dtype=np.uint8)
        for rows in batches:
            parts = rows["text"].str.len().fillna(0).cumsum() // (6 * BATCH_WORDS)
            for _, part in rows.groupby(parts.to_numpy()):
                codes, owner = word_codes(part["text"].tolist())
                for found in (plain_windows(codes, owner, sizes, bits), template_windows(codes, owner, bits)):
                    found[key] = part[key].to_numpy()[found["row"].to_numpy(dtype=int)]
                    yield found[[key, "place", "hash", "kind", "size", "values"]]

    return texts.select(key, "text").where(F.col(key).isNotNull()).mapInPandas(
        cut, f"{key} long, place long, hash long, kind int, size int, values array<long>"
    )


def _bitmap(items: DataFrame) -> bytes:
    """The bits of all windows of the items; each task sets those of one part, so only finished parts are collected."""
    part = BITMAP_BITS >> 6
    bits = items.select(F.pmod("hash", F.lit(BITMAP_BITS)).cast("int").alias("bit")).distinct()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["bit"].iloc[0]) // part
        bits = np.zeros(part, dtype=np.uint8)
        bits[rows["bit"].to_numpy() - number * part] = 1
        return pd.DataFrame({"number": [number], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    parts = bits.groupBy(F.floor(F.col("bit") / part)).applyInPandas(pack, "number int, bits binary").collect()
    found = {r["number"]: bytes(r["bits"]) for r in parts}
    return b"".join(found.get(i, bytes(part >> 3)) for i in range(64))


def rarest_windows(items: DataFrame) -> DataFrame:
    """(item_id, hash) of each item's windows that the fewest items share: every document holding the item has one of them.

    At most n - ceil(``SIMILARITY`` n) of an item's n windows may be missing, so
    one more than that suffices, for each of the ways in which windows are counted.
    """
    shared = items.groupBy("hash").agg(F.count("*").alias("times"))
    ways = F.when(F.col("kind") == PLAIN, F.array(F.lit(PLAIN))).when(F.col("kind") == FIRM, F.array(F.lit(TEMPLATE), F.lit(FIRM)))
    places = (
        items.join(shared, "hash").select("item_id", "item_place", "hash", "times", F.explode(F.coalesce(ways, F.array(F.lit(TEMPLATE)))).alias("way"))
        .groupBy("item_id", "way", "item_place").agg(F.max("times").alias("times"), F.collect_set("hash").alias("hashes"))
    )
    of_item = Window.partitionBy("item_id", "way")
    n = F.count("*").over(of_item)
    return (
        places.withColumn("needed", n - F.ceil(n * SIMILARITY - 1e-9) + 1)
        .withColumn("rank", F.row_number().over(of_item.orderBy("times", "item_place")))
        .where("rank <= needed").select("item_id", F.explode("hashes").alias("hash")).distinct()
    )


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, similarity, slots_fit) for each document and each benchmark item that it holds.

    ``similarity`` is the share of the item's windows in the document, as they
    stand or as templates, whichever is larger.  ``slots_fit`` is the share of the
    item's placeholder values that were replaced consistently (1 without
    placeholders); templates count only if it is at least ``SIMILARITY``.  An item
    of a few words is held by every document with these words in a row.  Null or
    empty texts and rows with a null id match nothing.  Repeated rows count once,
    other columns are ignored.
    """
    spark = documents.sparkSession
    items = materialize(_windows(benchmark, "item_id").distinct(), "benchmark-items")
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    shared = spark.sparkContext.broadcast(_bitmap(items))

    items = items.select("item_id", "hash", "kind", F.col("place").alias("item_place"), F.col("values").alias("item_values"))
    asked = materialize(_windows(documents, "doc_id", sizes, shared).drop("kind", "size"), "document-windows")
    pairs = asked.select("doc_id", "hash").join(broadcast_if_small(rarest_windows(items)), "hash").select("doc_id", "item_id").distinct()
    pairs = materialize(pairs, "document-items")
    found = asked.join(pairs.join(items, "item_id"), ["doc_id", "hash"])

    def windows(name: str) -> list[Column]:
        """How many of an item's windows there are: as they stand, all templates, and firm ones."""
        kinds = {"plain": F.col("kind") == PLAIN, "template": F.col("kind") != PLAIN, "firm": F.col("kind") == FIRM}
        return [F.count_distinct(F.when(of, F.col("item_place"))).alias(f"{name}_{kind}") for kind, of in kinds.items()]

    def share(kind: str) -> Column:
        return F.coalesce(F.try_divide(f"shared_{kind}", f"all_{kind}"), F.lit(0.0))

    # with names for its capitalised words a window may lack two plain words, so firm ones also count alone
    alike = (
        found.groupBy("doc_id", "item_id").agg(*windows("shared"))
        .join(items.groupBy("item_id").agg(*windows("all")), "item_id")
        .select("doc_id", "item_id", share("plain").alias("plain"), F.greatest(share("template"), share("firm")).alias("template"))
        .where(F.greatest("plain", "template") >= SIMILARITY)
    )
    slots = (
        found.withColumn("slot", F.explode(F.arrays_zip("item_values", "values")))
        .where("slot.item_values != 0")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("copy"), F.col("slot.item_values").alias("value"))
        .agg((F.min("slot.values") == F.max("slot.values")).cast("double").alias("fits"))
        .groupBy("doc_id", "item_id").agg(F.avg("fits").alias("slots_fit"))
    )
    return (
        alike.join(slots, ["doc_id", "item_id"], "left")
        .withColumn("slots_fit", F.coalesce("slots_fit", F.lit(1.0)))
        .withColumn("similarity", F.greatest("plain", F.when(F.col("slots_fit") >= SIMILARITY, F.col("template"))))
        .where(F.col("similarity") >= SIMILARITY)
        .select("doc_id", "item_id", "similarity", "slots_fit")
    )


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
