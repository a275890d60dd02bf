"""Token ids in files that give access to any single token.

Ids are stored as directly addressable codes.  Every id is cut into bytes: the
first level holds the lowest byte of every id, the second the next byte of
those ids that have one, and so on.  A bitmap per level says which ids go on,
and a directory of running counts over the bitmap tells where they go on.  So
token i is read with one look per level, without decoding what is before it,
and small ids take one byte.

Layout of a codes value, all numbers little-endian: the number of ids (8 bytes)
and of levels (4), then for each level its length (8 bytes), its bytes, its bitmap
padded to whole stretches of 512 bits, and the count of set bits before each
stretch (4 bytes each).

A token file set is a folder with two Parquet tables.  ``blocks`` has rows of
consecutive documents: ``part`` (file part, in order of doc_id), ``first`` (ids
in the part before the block), ``tokens``, ``doc_ids``, ``doc_tokens`` and
``codes``.  ``parts`` gives the ids before each part.  Parquet brings atomic
commits and storage on any file system; its statistics lead to the block.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiquery.llm.token_count import WordPieces, byte_symbols
from epiquery.llm.vocabulary import Known, broadcast_file, held, tokenizer_file
from epiquery.session import new_output_dir
from epiquery.sources.tables import read_table

END_ID = 2
#: Bits between two entries of a rank directory.
STRETCH = 512
#: A block is closed once it has this many ids.
BLOCK_TOKENS = 1 << 19


def pack_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned ids."""
    levels, rest = [], np.asarray(ids, dtype=np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.zeros(-(-len(rest) // STRETCH) * STRETCH, dtype=bool)
        bits[: len(rest)] = more
        counts = np.cumsum(bits.reshape(-1, STRETCH).sum(axis=1))
        before = np.concatenate([[0], counts[:-1]]).astype("<u4")[: len(counts)]
        size = np.array([len(rest)], dtype="<u8").tobytes()
        levels.append(size + rest.astype(np.uint8).tobytes() + np.packbits(bits, bitorder="little").tobytes() + before.tobytes())
        rest = rest[more] >> 8
    return len(ids).to_bytes(8, "little") + len(levels).to_bytes(4, "little") + b"".join(levels)


class Codes:
    """Reads packed codes: ``codes[i]`` gives one id, ``codes.ids()`` all of them."""

    def __init__(self, data: bytes):
        self.size = int.from_bytes(data[:8], "little")
        self.levels, at = [], 12
        for _ in range(int.from_bytes(data[8:12], "little")):
            n = int.from_bytes(data[at : at + 8], "little")
            stretches = -(-n // STRETCH)
            ends = np.cumsum([at + 8, n, stretches * STRETCH // 8, 4 * stretches])
            low, bits, before = (np.frombuffer(data, np.uint8, int(b - a), int(a)) for a, b in zip(ends, ends[1:]))
            self.levels.append((low, bits, before.view("<u4") if before.ctypes.data % 4 == 0 else np.frombuffer(before.tobytes(), "<u4")))
            at = int(ends[-1])

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (low, bits, before) in enumerate(self.levels):
            value |= int(low[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            start = i // STRETCH * STRETCH
            own = np.unpackbits(bits[start // 8 : i // 8 + 1], bitorder="little")[: i - start]
            i = int(before[i // STRETCH]) + int(own.sum())
        return value

    def ids(self) -> np.ndarray:
        value = np.zeros(0, dtype=np.uint32)
        for low, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, bitorder="little")[: len(low)].astype(bool)
            here = low.astype(np.uint32)
            here[more] |= value << 8
            value = here
        return value


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space; its model encodes each distinct word once."""

    def __init__(self, file: bytes):
        config = json.loads(file)
        self.tokenizer = Tokenizer.from_str(file.decode())
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in config["added_tokens"]]
        self.pieces = WordPieces(config)
        self.symbols = dict(enumerate(byte_symbols()))
        self.known_pieces = Known(self._encode_piece, limit=400_000)
        self.known = Known(self._encode_word, limit=400_000)

    def _encode_piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self.symbols)
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if "<" in text and any(special in text for special in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        known = self.known_pieces
        return b"".join([known[piece] for piece in self.pieces(text)])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids without special tokens added; none for a null or blank text."""
        known = self.known
        return np.frombuffer(b"".join([known[word] for word in (text or "").encode().split()]), dtype="u4")


def write_token_files(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Encode (doc_id, text) rows, end each with ``END_ID``, and write them in order of doc_id to ``path``.

    Null texts count as empty and give the end id alone.  Rows with a null
    doc_id come first, repeated rows stay in any order.  Other columns are ignored.
    """
    spark = documents.sparkSession
    file = broadcast_file(spark, tokenizer)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = held(WordEncoder, file.value).encode
        end = np.array([END_ID], dtype=np.uint32)
        part, first, docs, ids = TaskContext.get().partitionId(), 0, [], []
        size = 0

        def block() -> pd.DataFrame:
            lengths = [len(i) + 1 for i in ids]
            codes = pack_codes(np.concatenate([piece for i in ids for piece in (i, end)]))
            row = (part, first, size, list(docs), lengths, codes)
            return pd.DataFrame([row], columns=["part", "first", "tokens", "doc_ids", "doc_tokens", "codes"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                docs.append(None if doc_id == "" else int(doc_id))
                ids.append(encode(text))
                size += len(ids[-1]) + 1
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size = first + size, 0
                    docs.clear()
                    ids.clear()
        if docs:
            yield block()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # as text, since ids with nulls among them would arrive as floats
    ordered.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text").mapInPandas(
        blocks, "part int, first long, tokens long, doc_ids array<long>, doc_tokens array<long>, codes binary"
    ).write.parquet(os.path.join(path, "blocks"))
    totals = spark.read.parquet(os.path.join(path, "blocks")).groupBy("part").agg(F.sum("tokens").alias("n"))
    rows, start = [], 0
    for row in totals.orderBy("part").collect():  # one row per file part
        rows.append((row["part"], start))
        start += row["n"]
    spark.createDataFrame(rows, "part int, start long").coalesce(1).write.parquet(os.path.join(path, "parts"))


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, the ids of all documents before them."""
    parts = spark.read.parquet(os.path.join(path, "parts"))
    return (
        spark.read.parquet(os.path.join(path, "blocks"))
        .join(F.broadcast(parts), "part")
        .withColumn("start", F.col("start") + F.col("first"))
    )


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole token file set."""
    block = _blocks(spark, path).where((F.col("start") <= position) & (F.col("start") + F.col("tokens") > position))
    row = block.select("start", "codes").first()
    if row is None:
        raise IndexError(position)
    return Codes(bytes(row["codes"]))[position - row["start"]]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and the checksum (CRC-32) of its ids as 32-bit numbers."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data = memoryview(Codes(row.codes).ids().astype("<u4").tobytes())
                lengths = np.asarray(row.doc_tokens, dtype=np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], dtype="Int64"),
                        "start": row.start + ends - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())],
                    }
                )

    return _blocks(spark, path).select("start", "doc_ids", "doc_tokens", "codes").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder and return what they hold, read back."""
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return read_documents(spark, path)
