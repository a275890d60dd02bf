import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiquery.llm import token_files
from epiquery.llm.byte_bpe import SPLIT, TreeEncoder, decode_ids, digest_encodings, encode_checked, encode_text
from epiquery.llm.token_count import TokenCounter, measure_documents
from epiquery.llm.token_files import Codes, pack_codes, read_documents, read_token, write_token_files
from epiquery.llm.vocabulary import tokenizer_file

WORD_BPE, BYTE_BPE = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
# odd characters on purpose: word-end sigma, combining marks, unusual white space, control characters, special strings
ODD = [
    None, "", " \n", "a  b\n\n c ", "Σας ΟΔΟΣ İ ǅ", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "it's they'LL 12345 !!??",
    "é ́x a b c \x1cq \x85z \x00", "日本語 👍🏽 ﷺ", "a" * 5000, "<|endoftext|≯", "ab" * 700 + "a", "\ta b",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("aabéß \n'st日=- .,") for _ in range(rng.randint(1, 60))) for _ in range(500)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i * 7 % len(texts), t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")


def word_ids(texts):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_equal_the_library(spark, texts, documents):
    counter = TokenCounter(open(WORD_BPE, "rb").read())
    assert [counter.count(t) for t in texts] == [len(ids) for ids in word_ids(texts)]
    rows = {r["doc_id"]: r for r in measure_documents(documents, WORD_BPE, limit=100).collect()}
    for i, (text, ids) in enumerate(zip(texts, word_ids(texts))):
        row = rows[i * 7 % len(texts)]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((text or "").encode()), len(ids), len(ids) > 100)


def test_tree_encoding_equals_the_library(spark, texts, documents):
    encoder = TreeEncoder(open(BYTE_BPE, "rb").read())
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    expected = [library.encode_ordinary(t or "") for t in texts]
    assert [encoder.encode(t).tolist() for t in texts] == expected
    rows = {r["doc_id"]: r for r in digest_encodings(documents, BYTE_BPE).collect()}
    for i, (text, ids) in enumerate(zip(texts, expected)):
        row = rows[i * 7 % len(texts)]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_encoded_columns(spark, documents):
    text = F.col("text")
    rows = documents.select(
        "text", encode_text(spark, text, BYTE_BPE).alias("ids"), encode_checked(spark, text, BYTE_BPE).alias("checked")
    ).withColumn("decoded", decode_ids(spark, F.col("ids"), BYTE_BPE))
    for row in rows.collect():
        assert row["decoded"].decode() == (row["text"] or "") and row["checked"]["decodes"]
        assert row["ids"] == row["checked"]["ids"]


def test_codes_give_every_id():
    rng = np.random.default_rng(0)
    for n in (0, 1, 511, 512, 513, 3000):
        ids = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        codes = Codes(pack_codes(ids))
        assert len(codes) == n and codes.ids().tolist() == ids.tolist() == [codes[i] for i in range(n)]


def test_token_files_round_trip(spark, texts, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 200)
    path = str(tmp_path / "tokens")
    write_token_files(documents, WORD_BPE, path)
    order = sorted(range(len(texts)), key=lambda i: i * 7 % len(texts))
    ids = word_ids(texts)
    stream, expected = [], []
    for i in order:
        own = np.array([*ids[i], token_files.END_ID], dtype="<u4")
        expected.append((i * 7 % len(texts), len(stream), len(own), zlib.crc32(own.tobytes())))
        stream += own.tolist()
    assert sorted(tuple(r) for r in read_documents(spark, path).collect()) == expected
    for position in (0, 201, len(stream) // 2, len(stream) - 1):
        assert read_token(spark, path, position) == stream[position]
    with pytest.raises(IndexError):
        read_token(spark, path, len(stream))


def test_token_files_with_null_ids_and_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([(None, "b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    write_token_files(rows, WORD_BPE, str(tmp_path / "a"))
    found = sorted((r["start"], r["doc_id"], r["n_tokens"]) for r in read_documents(spark, str(tmp_path / "a")).collect())
    assert found == [(0, None, 2), (2, 2, 3), (5, 2, 3)]
    write_token_files(rows.limit(0), WORD_BPE, str(tmp_path / "b"))
    assert read_documents(spark, str(tmp_path / "b")).count() == 0
