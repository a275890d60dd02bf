import hashlib

from epiquery.llm.chat import digest_conversations, format_conversations, parse_turns
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
# made-up turns that try to break the template
ROWS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]", "x"),
    (1, 0, "user", "<s>user\nhi</s>", "x"),
    (2, 0, "user", "<\\/s> and <\\\\s> and \\", None),
    (2, 1, "assistant", None, None),
    (2, 2, "assistant", "a\nb", None),
    (3, None, None, "", None),
    (3, None, None, "", None),
    (None, 0, "odd\nrole</s>", "é" * 50_000, None),
]


def turns_of(conv_id):
    rows = sorted((r for r in ROWS if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1]))
    return [(r[2] or "", r[3] or "") for r in rows]


def test_turns_survive_formatting(spark):
    rows = format_conversations(spark.createDataFrame(ROWS, SCHEMA)).withColumn("turns", parse_turns(F.col("formatted"))).collect()
    assert {r["conv_id"] for r in rows} == {1, 2, 3, None}
    for row in rows:
        assert row["identical"]
        assert [(t["role"], t["text"]) for t in row["turns"]] == turns_of(row["conv_id"])
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]
        assert row["formatted"].count("<s>") == row["formatted"].count("</s>") == len(turns_of(row["conv_id"]))


def test_digests(spark):
    found = {r["conv_id"]: r for r in digest_conversations(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    for conv_id, row in found.items():
        turns = turns_of(conv_id)
        loss = "".join(text for role, text in turns if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_plain_text_is_not_changed_and_empty_table(spark):
    df = spark.createDataFrame([(1, 0, "user", "a < b \\ c", None)], SCHEMA)
    assert format_conversations(df).first()["formatted"] == "<s>user\na < b \\ c</s>"
    assert digest_conversations(df.limit(0)).count() == 0
    assert parse_check(spark, "<s>user\na</s>junk") is None


def parse_check(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(parse_turns(F.col("t")).alias("p")).first()["p"]
