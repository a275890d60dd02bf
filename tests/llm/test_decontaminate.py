import random

from epiquery.llm.decontaminate import _windows, contaminated_documents, rarest_windows
from epiquery.session import materialize

# made-up benchmark questions and documents that hold them
ITEMS = [
    (1, "Tom has 12 apples and gives 5 apples to Ann. Later he buys 12 more apples for 3 dollars at the old market. How many apples does he have now?"),
    (2, "The quick brown fox jumps over the lazy dog while seven sleepy cats watch from the warm garden wall."),
    (3, "Too short."),
    (4, None),
    (None, "The quick brown fox jumps over the lazy dog while seven sleepy cats watch from the warm garden wall."),
]
FILL = "some other words that nobody asked about were written here long ago by a patient clerk"
CHANGED = ITEMS[0][1].replace("12", "30").replace("Ann", "Eve").replace("Tom", "Max").replace("5", "7").replace("dollars", "euros")
UNEVEN = ITEMS[0][1].replace("12 apples", "30 apples").replace("12 more", "41 more")


def find(spark, rows, items=ITEMS):
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r for r in contaminated_documents(documents, benchmark).collect()}


def test_finds_items_also_with_other_values(spark):
    text = ITEMS[1][1]
    rows = [
        (10, f"{FILL}. {ITEMS[0][1]} {FILL}"),
        (11, f"{FILL} {CHANGED} {FILL}"),
        (12, f"{FILL}\n{text.upper()}*** {FILL}"),
        (13, " | ".join(text.split())),
        (14, FILL),
        (15, " ".join(text.split()[:9])),
        (16, None),
        (17, ""),
        (18, f"{text} {FILL} {text}"),
        (18, f"{text} {FILL} {text}"),
        (None, text),
        (19, " ".join([FILL] * 3000 + [text])),
    ]
    assert set(find(spark, rows)) == {(10, 1), (11, 1), (12, 2), (13, 2), (18, 2), (19, 2)}


def test_equal_values_must_stay_equal(spark):
    found = find(spark, [(1, UNEVEN), (2, CHANGED)])
    assert found[2, 1]["slots_fit"] == 1
    assert (1, 1) not in found or found[1, 1]["slots_fit"] < 1


def test_names_that_begin_sentences_can_change(spark):
    # made-up word problems
    item = "Tom has 12 apples and 3 pears. Tom gives 5 apples to his sister. Tom buys 7 more apples. How many apples does he have left?"
    short = "Compute 12 plus 35 * 7"
    rows = [
        (1, f"{FILL}. {item.replace('Tom', 'Max')} {FILL}"),
        (2, f"{FILL} {item.replace('Tom', 'Will').replace('12', '15')}"),
        (3, item.replace("How", "So how").replace("5", "6")),
        (4, item.replace("apples", "books").replace("gives", "lends").replace("buys", "finds")),
        (5, f"{FILL}. {short.replace('12', '14')}"),
    ]
    assert set(find(spark, rows, [(1, item), (2, short)])) == {(1, 1), (2, 1), (3, 1), (5, 2)}


def test_plain_copies_are_always_found(spark):
    # made-up benchmark items without enough plain words for templates, and documents
    items = [
        (1, "Compute 12 + 35 * 17 - 4 / 2 + 9"),
        (2, "What is the capital city of Australia?"),
        (3, "Ann, Bob, Eve, Tom, Max and Kim met Joe, Sue, Pat, Lee and Amy in Rome."),
        (4, "2 + 2"),
        (5, "Name three rivers."),
    ]
    rows = [(10 + i, f"{FILL}. {text} {FILL}") for i, text in items]
    rows += [(20 + i, f"A Heading\n{text.lower()}\n{FILL}") for i, text in items]
    rows += [(31, f"Geography\n{items[1][1]}"), (32, f"{FILL} 2, 2 {FILL} 2 * 2, name three"), (33, "rivers"), (34, items[4][1])]
    expected = {(tens + i, i) for tens in (10, 20) for i, _ in items} | {(31, 2), (34, 5)}
    assert set(find(spark, rows, items)) == expected


def test_a_sentence_shared_by_all_items_and_documents(spark):
    # made-up items that begin with the same instruction
    same = "Read the following question with care and choose the best of the four answers below."
    spell = str.maketrans("0123456789", "abcdefghij")
    own = [" ".join(c + str(i).translate(spell) for c in "pqrstuvwxyz" for i in (n, n * 7 % 1009, 0)) for n in range(1000)]
    items = [(n, f"{same} {text}") for n, text in enumerate(own)]
    rows = [(n, f"{FILL} {same} {FILL} {n}") for n in range(1000)] + [(2000 + n, f"{FILL} {items[n][1]}") for n in range(0, 1000, 100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = materialize(_windows(spark.createDataFrame(items, "item_id long, text string"), "item_id").withColumnRenamed("place", "item_place"), "items")
    met = rarest_windows(benchmark).groupBy("hash").count().agg({"count": "max"}).first()[0]
    assert met < 10
    found = contaminated_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} >= {(2000 + n, n) for n in range(0, 1000, 100)}


def slow_matches(documents, items):
    """Documents with at least 0.8 of an item's plain five-word windows."""
    cut = lambda text: {tuple(words[i : i + 5]) for words in [text.split()] for i in range(len(words) - 4)}
    return {(d, i) for d, a in documents for i, b in items if len(cut(a) & cut(b)) >= 0.8 * len(cut(b))}


def test_plain_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = [a + b for a in "bdfgklmnprst" for b in ("ov", "ul", "im", "arn", "esk")]
    shared = [" ".join(rng.choices(words, k=12)) for _ in range(3)]
    items = [(i, f"{rng.choice(shared)} {' '.join(rng.choices(words, k=rng.randint(2, 25)))}") for i in range(40)]
    documents = []
    for d in range(120):
        text = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        documents.append((d, f"{rng.choice(words)} {' '.join(text)} {rng.choice(shared)}"))
    expected = slow_matches(documents, items)
    assert 20 < len(expected) and set(find(spark, documents, items)) == expected


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, ITEMS[1][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contaminated_documents(documents.limit(0), benchmark).count() == 0
    assert contaminated_documents(documents, benchmark.limit(0)).count() == 0
