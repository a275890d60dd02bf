"""Byte-level BPE encoding by tree reduction, and decoding.

A piece of text is encoded by halves: each half is encoded on its own, then the
two token lists are joined.  Joining re-encodes a window of tokens around the
seam and widens it until the tokens outside are provably those of the whole.

Why that can be proved locally: merging picks pairs by rank, so two neighbouring
tokens of a finished encoding are also what their joined bytes give on their
own.  The other way round, a token list in which every neighbouring pair has
this property is the encoding: the first merge across one of its seams would
also happen in that pair alone.  Both halves have the property inside, so only
the two seams of the window need a check.

Joining is associative, hence a monoid: long runs reduce as a balanced tree and
never in quadratic time, and the encodings of the pieces that the split pattern
gives are simply concatenated.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.llm.merging import SHIFT, merge_pairs
from epiquery.llm.vocabulary import Known, broadcast_file, held, in_parts, tokenizer_file
from epiquery.sources.tables import read_table

#: Splits a text into the pieces that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Halves up to this many bytes are remembered, as words share them.
SHORT = 8


class TreeEncoder:
    """Encodes and decodes by a rank file: one line per token, its bytes in base 64 and its rank."""

    def __init__(self, file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines() or [])}
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.pieces = regex.compile(SPLIT).findall
        self.pair_rank = Known(self._pair_rank, limit=100_000)
        self.pair_window = Known(self._pair_window, limit=100_000)
        self.window = Known(self._merged, limit=20_000)
        self.short = Known(self._tree, limit=100_000)
        self.known_pieces = Known(self._encode_piece, limit=100_000)
        self.known = Known(self._encode_unit)

    def _pair_rank(self, pair: int) -> int | None:
        return self.ranks.get(self.bytes_of[pair >> SHIFT] + self.bytes_of[pair & (1 << SHIFT) - 1])

    def _merged(self, data: bytes) -> list[int]:
        """The encoding of a window, merged from its bytes."""
        symbols = [self.single[b] for b in data]
        merge_pairs(symbols, self.pair_rank.__getitem__)
        return [s for s in symbols if s >= 0]

    def _pair_window(self, pair: int) -> list[int] | None:
        """The encoding of two tokens' joined bytes; None if it is the two tokens."""
        left, right = pair >> SHIFT, pair & (1 << SHIFT) - 1
        merged = self._merged(self.bytes_of[left] + self.bytes_of[right])
        return None if merged == [left, right] else merged

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the joined bytes of two encodings."""
        pairs = self.pair_window
        if not left or not right:
            return left + right
        window = pairs[left[-1] << SHIFT | right[0]]
        if window is None:
            return left + right
        a = b = 1
        while True:
            left_holds = a >= len(left) or pairs[left[-a - 1] << SHIFT | window[0]] is None
            right_holds = b >= len(right) or pairs[window[-1] << SHIFT | right[b]] is None
            if left_holds and right_holds:
                return left[:-a] + window + right[b:]
            a = a if left_holds else 2 * a
            b = b if right_holds else 2 * b
            data = b"".join([self.bytes_of[t] for t in left[-a:] + right[:b]])
            window = self.window[data] if len(data) <= 8 * SHORT else self._merged(data)

    def _tree(self, data: bytes) -> list[int]:
        if len(data) == 1:
            return [self.single[data[0]]]
        middle = len(data) // 2
        return self.join(self.tree(data[:middle]), self.tree(data[middle:]))

    def tree(self, data: bytes) -> list[int]:
        """Encode by halves."""
        return self.short[data] if len(data) <= SHORT else self._tree(data)

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        whole = self.ranks.get(data)
        return self.tree(data) if whole is None else [whole]

    def encode_plain(self, text: str) -> list[int]:
        return [token for piece in self.pieces(text) for token in self.encode_piece(piece)]

    def _encode_piece(self, piece: str) -> bytes:
        return array("i", self.encode_piece(piece)).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word after one space; a plain word with one mark behind it needs no search for pieces."""
        known = self.known_pieces
        if word.isalpha():
            return self._encode_piece(" " + word)
        if word[:-1].isalpha() and word[-1] in ".,!":
            return known[" " + word[:-1]] + known[word[-1]]
        return array("i", self.encode_plain(" " + word)).tobytes()

    def _encode_unit(self, word: str) -> bytes | None:
        """Ids of a word after one space; None if white space at its ends may join that around it."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self._encode_word(word)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a null text has none.

        No piece reaches over a single space between two words, so a text is
        looked up word by word; texts with longer white space are split as a whole.
        """
        if not text:
            return np.zeros(0, dtype="i4")
        first, *words = text.split(" ")
        known = self.known
        units = [known[word] for word in words]
        if None in units or not first or first[-1].isspace():
            return np.array(self.encode_plain(text), dtype="i4")
        return np.frombuffer(array("i", self.encode_plain(first)).tobytes() + b"".join(units), dtype="i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids; parts decode on their own, so joining them is concatenation."""
        bytes_of = self.bytes_of
        return b"".join([bytes_of[i] for i in ids.tolist()])


def encode_text(spark: SparkSession, text: Column, path: str) -> Column:
    """Token ids (array of int) of each text by the rank file at ``path``; none for a null or empty text."""
    file = broadcast_file(spark, path)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encode = held(TreeEncoder, file.value).encode
        return pd.Series([encode(t) for t in texts], dtype=object)

    return encoded(text)


def decode_ids(spark: SparkSession, ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; null ids give empty bytes."""
    file = broadcast_file(spark, path)

    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        decode = held(TreeEncoder, file.value).decode
        return pd.Series([b"" if r is None else decode(np.asarray(r)) for r in rows], dtype=object)

    return decoded(ids)


def encode_checked(spark: SparkSession, text: Column, path: str) -> Column:
    """A struct of ``ids`` as by ``encode_text`` and ``decodes``: whether decoding them gives back the text."""
    file = broadcast_file(spark, path)

    @F.pandas_udf("ids array<int>, decodes boolean")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = held(TreeEncoder, file.value)
        for texts in (part for batch in batches for part in in_parts(batch)):
            ids = [encoder.encode(t) for t in texts]
            same = [encoder.decode(i) == (t or "").encode() for i, t in zip(ids, texts)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decodes": pd.Series(same, dtype=bool)})

    return checked(text)


def digest_ids(spark: SparkSession, ids: Column, path: str) -> Column:
    """A struct of n_tokens and the SHA-256 of the ids (decimal, joined by commas) and of the bytes decoded from them.

    On ``encode_text`` itself, Spark runs both functions in one Python task, so
    that the ids of whole texts are never sent around.
    """
    file = broadcast_file(spark, path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(rows: pd.Series) -> pd.DataFrame:
        encoder = held(TreeEncoder, file.value)
        decimal = [b"%d" % i for i in range(len(encoder.bytes_of))]
        found = []
        for row in rows:
            ids = np.asarray(row)
            listed = b",".join([decimal[i] for i in ids.tolist()])
            found.append((len(ids), sha256(listed).hexdigest(), sha256(encoder.decode(ids)).hexdigest()))
        return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(ids)


def digest_encodings(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, token count and checksums of the ids and of their decoded bytes, for every row of (doc_id, text).

    Null and empty texts have no ids, repeated rows stay, other columns are ignored.
    """
    spark = documents.sparkSession
    digests = digest_ids(spark, encode_text(spark, F.col("text"), path), path)
    return documents.select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the many-language vocabulary, decode them, and return checksums of both."""
    return digest_encodings(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
