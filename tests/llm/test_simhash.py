import numpy as np
import xxhash

from epiquery.llm import simhash
from epiquery.llm.simhash import close_pairs, fingerprint, near_duplicate_groups, near_links
from epiquery.operators.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def slow_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [words[i : i + size] for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_definition():
    for text in (None, "", " \t", "One", "a b c", "a b c d", "a b c d e a b c d", "É Ü ß  x\ny z q r"):
        assert fingerprint(text, 4) % 2**64 == slow_fingerprint(text, 4)


def near_set(seed, n, copies):
    """Random fingerprints with neighbours that differ in up to seven bits."""
    rng = np.random.default_rng(seed)
    values = [int(v) for v in rng.integers(0, 2**64, n, dtype=np.uint64)]
    for value in values[: n // 3]:
        for _ in range(copies):
            values.append(value ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 8), replace=False)))
    return np.unique(np.array(values, dtype=np.uint64))


def distances(values):
    return np.bitwise_count(values[:, None] ^ values[None, :])


def test_close_pairs_finds_exactly_the_close_ones():
    values = near_set(1, 300, 4)
    for limit in (0, 1, 4, 9):
        i, j = close_pairs(values.view(np.int64), limit)
        a, b = np.nonzero(np.tril(distances(values) <= limit, -1))
        assert set(zip(i.tolist(), j.tolist())) == set(zip(a.tolist(), b.tolist()))


def test_links_connect_all_close_fingerprints_also_in_split_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 16)
    values = near_set(2, 200, 5)
    signed = [(int(v),) for v in values.view(np.int64)]
    found = connected_components(near_links(spark.createDataFrame(signed, "fingerprint long"), 4)).collect()
    label = {r["node"]: r["component"] for r in found}
    a, b = np.nonzero(np.tril(distances(values) <= 4, -1))
    assert len(a) > 100
    for i, j in zip(a, b):
        assert label[signed[i][0]] == label[signed[j][0]]
    expected = simhash.reachable(len(values), a, b)
    assert len(set(label.values())) == len({e for i, e in enumerate(expected) if np.sum(expected == e) > 1})


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 200)] + [(7, 7), (3, 4), (4, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 300)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents(spark):
    text = " ".join(WORDS)
    rows = [(5, text), (3, text + " "), (9, text.upper()), (7, " ".join(WORDS[::-1])), (8, None), (2, ""), (8, None), (None, text)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = [tuple(r) for r in near_duplicate_groups(df).collect()]
    assert len(found) == len(rows)
    assert {(i, c) for i, _, c in found} == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 2), (2, 2), (None, 3)}
    assert {f for i, f, _ in found if i in (2, 8)} == {"0" * 16}
    assert near_duplicate_groups(df.limit(0)).count() == 0
