"""Fill-in-the-middle samples: a text cut into prefix, middle and suffix at line ends, and put in another order.

Cuts are found on the UTF-8 bytes of many texts at once, eight bytes per machine
word.  Arithmetic on a word marks its line ends, and a population count per
word, summed up, tells how many line ends precede any word.  The end of line k
is then a search in those sums, followed by a selection inside one word.  The
same index over bytes that continue a character turns byte positions into
characters.

The cuts of a text depend on its id and the seed alone, so a repeated run, a
retried task or another partitioning gives the same samples.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are indexed at a time; a longer text is indexed alone.
BLOCK_BYTES = 4 << 20

EACH = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)
LOW = ~HIGH


def line_end_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    x = words ^ EACH * np.uint64(ord("\n"))
    return ~((x & LOW) + LOW | x | LOW)


def continuation_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that continues a character (10xxxxxx)."""
    return words & ~(words << np.uint64(1)) & HIGH


class Marks:
    """Rank and selection over marked bytes; the last word must be free of marks."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.before[1:])

    def rank(self, position: np.ndarray) -> np.ndarray:
        """Marked bytes before each position."""
        word = position >> 3
        below = (np.uint64(1) << (position & 7).astype(np.uint64) * np.uint64(8)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def after(self, k: np.ndarray) -> np.ndarray:
        """The position just after the k-th marked byte, counted from 1."""
        word = np.searchsorted(self.before, k) - 1
        left = (k - self.before[word]).astype(np.uint64)
        # byte i of the product counts the marks in bytes 0 to i; those short of k lie before the marked byte
        counts = (self.marks[word] >> np.uint64(7)) * EACH
        reached = (counts | HIGH) - left * EACH & HIGH
        return 8 * word + 9 - np.bitwise_count(reached)


def cut_lines(data: np.ndarray, edges: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """For texts that lie at ``edges`` of ``data``: lines, and characters before and between two cuts.

    The numbers ``first`` and ``second`` of a text, modulo its lines plus one, are the lines before its cuts.
    """
    padded = np.zeros(len(data) // 8 + 2, dtype="<u8")
    padded.view(np.uint8)[: len(data)] = data
    ends, continued = Marks(line_end_marks(padded)), Marks(continuation_marks(padded))
    start, stop = edges[:-1], edges[1:]
    before = ends.rank(start)
    full = ends.rank(stop) - before
    open_line = (stop > start) & (data[np.maximum(stop, 1) - 1] != ord("\n")) if len(data) else np.zeros(len(start), bool)
    lines = full + open_line
    cuts = np.sort(np.stack([first % (lines + 1), second % (lines + 1)]), axis=0)
    inside = (cuts > 0) & (cuts <= full)
    position = np.where(cuts > 0, stop, start)
    position[inside] = ends.after((before + cuts)[inside])
    position = np.vstack([start, position])
    characters = np.diff(position - continued.rank(position), axis=0)
    return lines, characters[0], characters[1]


def _cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    numbers = [side.to_numpy(zero_copy_only=False).astype(np.int64) for side in (first, second)]
    found, row = [], 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(edges, edges[row] + BLOCK_BYTES, "right")) - 1)
        block = data[edges[row] : edges[end]]
        found.append(cut_lines(block, edges[row : end + 1] - edges[row], *(side[row:end] for side in numbers)))
        row = end
    columns = [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "prefix_chars", "middle_chars"])


def fill_in_middle(documents: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and output of every row of (doc_id, text).

    ``rate`` percent of the texts are cut, ``suffix_first`` percent of those get
    the form ``spm`` (suffix, prefix, middle), the others ``psm``.  Empty and
    null texts, and texts that hold one of the three marks, stay ``plain``: the
    output is the text, and the two lengths are null.  A null doc_id counts as
    an empty one; repeated rows stay; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when(plain | (h[2] % 100 >= rate), "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = F.arrow_udf(_cut_texts, "n long, prefix_chars long, middle_chars long")
    rows = documents.select("doc_id", text.alias("text"), form.alias("form"), cut("text", h[0], h[1]).alias("cut"))

    a, b = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), a), F.substring("text", a + 1, b)
    suffix = F.substring("text", a + b + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    cut_only = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(cut_only, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(cut_only, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of all documents as checksums of the output and of the text rebuilt from it."""
    samples = fill_in_middle(read_table(spark, folder, "documents"))
    return samples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
