import hashlib
import random
import re

import numpy as np
import pytest

from epiquery.llm import fill_in_middle as fim
from epiquery.llm.fill_in_middle import Marks, fill_in_middle, line_end_marks, restore_text


def slow_sample(doc_id, text, rate, suffix_first):
    """The same sample, cut line by line."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_marks_are_found_in_any_position():
    rng = np.random.default_rng(0)
    data = rng.choice(np.array([9, 10, 11, 138, 255, 0], dtype=np.uint8), 800)
    words = np.concatenate([data, np.zeros(8, np.uint8)]).view("<u8")
    marks, places = Marks(line_end_marks(words)), np.flatnonzero(data == 10)
    assert marks.after(np.arange(1, len(places) + 1)).tolist() == (places + 1).tolist()
    assert marks.rank(np.arange(801)).tolist() == [int(np.sum(places < p)) for p in range(801)]


@pytest.mark.parametrize("block", [1, 64, 4 << 20])
def test_samples_equal_slow_ones_and_restore(spark, monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK_BYTES", block)
    rng = random.Random(5)
    # odd texts on purpose: marks inside, parts of marks at cuts, only line ends, characters of one to four bytes
    texts = [None, "", "\n", "\n\n\n", "a", "a\n", "<\nP>\n<", "x <P> y\nz", "<M>", "S>\n<\n<\nP", "é\n日本\n👍🏽\nß", "\r\n \x00\n", "long " * 9000 + "\nend"]
    texts += ["".join(rng.choice("ab<>PSMé日👍\n\n") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [(None if i == 20 else i // 2, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    for rate, suffix_first in ((100, 50), (40, 10)):
        found = fill_in_middle(df, rate=rate, suffix_first=suffix_first)
        found = found.withColumn("restored", restore_text(found["output"], found["form"])).collect()
        wanted = [(i, *slow_sample(i, t, rate, suffix_first), t or "") for i, t, _ in rows]
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
    assert fill_in_middle(df.limit(0)).count() == 0
