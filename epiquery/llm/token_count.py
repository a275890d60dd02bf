"""Token counts without token ids.

Counts the tokens that a byte-pair tokenizer with word ends gives for a text.
Each distinct word is split into symbols and merged with a heap and a linked
list (``merging.merge_pairs``): every merge removes one symbol, so its token
count is its symbols minus its merges.  The tokenizer's own file states the
normalisation, the split pattern and the merge ranks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.llm.merging import SHIFT, merge_pairs
from epiquery.llm.vocabulary import Known, broadcast_file, held, tokenizer_file
from epiquery.sources.tables import read_table


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordPieces:
    """Cuts a text without special tokens into normalised pieces, as a tokenizer file for lower-case words states."""

    def __init__(self, config: dict):
        split = next(p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find = regex.compile(split["pattern"]["Regex"]).findall

    def __call__(self, text: str) -> list[str]:
        # letters are lowered one by one, so a sigma never takes its word-end form
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if text.isalpha():
            return [text]
        if text[:-1].isalpha() and text[-1] in ".,!":
            return [text[:-1], text[-1]]
        return self.find(text)


class TokenCounter:
    """Counts tokens as a tokenizer file (JSON, byte-level BPE with word ends, lower case) defines them."""

    def __init__(self, file: bytes):
        config = json.loads(file)
        model = config["model"]
        end = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # symbols are numbered: the bytes, the bytes at a word's end, then each merge's result by its rank
        numbers = {s: b for b, s in enumerate(byte_symbols())}
        numbers |= {s + end: b + 256 for s, b in list(numbers.items())}
        numbers |= {left + right: 512 + rank for rank, (left, right) in enumerate(merges)}
        self.rank = {numbers[left] << SHIFT | numbers[right]: rank for rank, (left, right) in enumerate(merges)}.get
        self.special = [t["content"] for t in config["added_tokens"]]
        if any(t.split() != [t] for t in self.special):
            raise ValueError("special tokens with white space are not supported")
        self.special_split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces = WordPieces(config)
        self.known = Known(self.count_chunk)
        self.known_pieces = Known(self.count_piece)

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece: its symbols minus the merges made."""
        symbols = list(piece.encode())
        symbols[-1] += 256
        return len(symbols) - merge_pairs(symbols, self.rank, 512)

    def count_chunk(self, chunk: bytes) -> int:
        """Tokens of a stretch without ASCII white space; a special string in it is one token."""
        text = chunk.decode()
        if "<" not in text:
            return self.count_plain(text)
        specials = len(self.special_split.findall(text))
        return specials + sum(map(self.count_plain, self.special_split.split(text)))

    def count_plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        known = self.known_pieces
        return sum([known[piece] for piece in self.pieces(text)])

    def count(self, text: str | None) -> int:
        known = self.known
        return sum([known[chunk] for chunk in (text or "").encode().split()])


def count_tokens(spark: SparkSession, text: Column, path: str) -> Column:
    """The number of tokens of each text, without special tokens added; a null text has none."""
    file = broadcast_file(spark, path)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = held(TokenCounter, file.value).count
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counted(text)


def measure_documents(documents: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text has more than ``limit`` tokens, per row.

    A null text counts as empty, repeated rows stay, other columns are ignored.
    """
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(documents.sparkSession, F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, by the word-end tokenizer."""
    return measure_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
