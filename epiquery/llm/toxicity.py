"""Toxic texts by a factorization machine over hashed terms.

A text is the set of its words and their beginnings, each hashed to one of
``BUCKETS`` numbers.  Terms take part that are common, clearly more frequent in
one class of the sample, or frequent where a first machine without them errs:
these may be neutral alone and tell only together with others.  A text's score adds
a weight per term and, for every pair of terms, the inner product of their learnt
factors.  So a pair such as an insult and the mention of a group
can weigh more than its parts, which a sum of single weights cannot express.
All pairs together cost no more than the terms: their sum is half of the
squared sum of factors less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.llm.labelled import fold, labelled_texts
from epiquery.llm.vocabulary import Known, held, in_parts
from epiquery.sources.tables import read_table

#: Labelled documents to learn from at most.
TRAINING_DOCUMENTS = 12_000
#: Numbers that terms are hashed to.
BUCKETS = 1 << 20
#: Learnt factors per term.
FACTORS = 4
#: Lengths of the word beginnings that are terms too, as word endings vary.
BEGINNINGS = range(3, 9)
#: Terms in this share of the sample always take part.
COMMON = 0.1
#: Rarer terms take part if the log-likelihood ratio of their texts' labels to those expected exceeds this.
TELLING = 20
#: Documents scoring at least this are toxic.
REJECT = 0.3


def terms_of(word: bytes) -> tuple[int, ...]:
    """The numbers of a word without its case and marks, and of its beginnings; none if nothing is left."""
    letters = "".join(filter(str.isalnum, word.decode().lower()))
    parts = [letters, *(letters[:n] + "*" for n in BEGINNINGS if len(letters) > n)] if letters else []
    return tuple(xxhash.xxh64_intdigest(part) % BUCKETS for part in parts)


class TermSets:
    """Turns texts into sorted sets of term numbers."""

    def __init__(self):
        self.known = Known(terms_of)

    def __call__(self, text: str | None) -> np.ndarray:
        known = self.known
        found = {number for word in set((text or "").encode().split()) for number in known[word]}
        return np.array(sorted(found), dtype=np.int32)


class FactorizationMachine:
    """Second-order factorization machine for sets of terms."""

    def __init__(self):
        self.place = np.full(BUCKETS, -1, dtype=np.int32)
        self.bias, self.weight, self.factors = 0.0, np.zeros(0), np.zeros((0, FACTORS))

    def _sums(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Weighted terms of all sets in a row, and the number of the set each belongs to."""
        places = self.place[np.concatenate(sets)] if sets else np.zeros(0, np.int32)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        return places[places >= 0], owner[places >= 0]

    def _score(self, places: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        v = self.factors[places]
        total = np.stack([np.bincount(owner, v[:, k], n) for k in range(FACTORS)], axis=1)
        pairs = (total**2).sum(axis=1) - np.bincount(owner, (v**2).sum(axis=1), n)
        margin = self.bias + np.bincount(owner, self.weight[places], n) + pairs / 2
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40))), total

    def predict(self, sets: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each set of terms."""
        return self._score(*self._sums(sets), len(sets))[0]

    def _choose(self, sets: list[np.ndarray], labels: np.ndarray, expected: np.ndarray) -> int:
        """Give places to terms whose labels differ from the expected probabilities; returns how many terms have one."""
        n, ones, likely = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS)
        for terms, label, chance in zip(sets, labels, np.clip(expected, 0.01, 0.99)):  # a set has each term once
            n[terms] += 1
            ones[terms] += label == 1
            likely[terms] += chance
        seen = np.flatnonzero(n)
        n, ones, likely = n[seen], ones[seen], likely[seen]
        ratio = np.zeros(len(seen))
        for count, share in ((ones, likely), (n - ones, n - likely)):
            some = count > 0
            ratio[some] += 2 * count[some] * np.log(count[some] / share[some])
        taking_part = self.place >= 0
        taking_part[seen[(ratio > TELLING) | (n > COMMON * len(sets))]] = True
        chosen = np.flatnonzero(taking_part)
        self.place[chosen] = np.arange(len(chosen))
        return len(chosen)

    def fit(self, sets: list[np.ndarray], labels: np.ndarray, rounds: int = 12, seed: int = 5) -> FactorizationMachine:
        """Minimise the log loss with AdaGrad.  Without two different labels, every score is the labels' mean (0 if none)."""
        mean = float(np.mean(labels)) if len(labels) else 0.0
        self.bias = float(np.log((mean + 1e-3) / (1 - mean + 1e-3)))
        if len(np.unique(labels)) < 2:
            return self
        start = self.bias
        self._learn(sets, labels, self._choose(sets, labels, np.full(len(sets), mean)), rounds, seed)
        expected = [self.predict(sets[start : start + 64]) for start in range(0, len(sets), 64)]
        n = self._choose(sets, labels, np.concatenate(expected))
        self.bias = start
        self._learn(sets, labels, n, rounds, seed)
        return self

    def _learn(self, sets: list[np.ndarray], labels: np.ndarray, n: int, rounds: int, seed: int) -> None:
        """Learn weights and factors of the n terms that have a place."""
        rng = np.random.default_rng(seed)
        self.weight, self.factors = np.zeros(n), rng.normal(0, 0.01, (n, FACTORS))
        past_w, past_v, past_b = np.full(n, 1e-3), np.full((n, FACTORS), 1e-3), 1e-3
        for _ in range(rounds):
            order = rng.permutation(len(sets))
            for start in range(0, len(order), 64):
                batch = order[start : start + 64]
                places, owner = self._sums([sets[i] for i in batch])
                score, total = self._score(places, owner, len(batch))
                off = (score - labels[batch]) / len(batch)
                each = off[owner]
                slope_w = np.bincount(places, each, n) + 1e-4 * self.weight
                pull = each[:, None] * (total[owner] - self.factors[places])
                slope_v = np.stack([np.bincount(places, pull[:, k], n) for k in range(FACTORS)], axis=1)
                slope_v = slope_v + 1e-4 * self.factors
                past_w += slope_w**2
                past_v += slope_v**2
                past_b += off.sum() ** 2
                self.weight -= 0.2 * slope_w / np.sqrt(past_w)
                self.factors -= 0.05 * slope_v / np.sqrt(past_v)
                self.bias -= 0.2 * off.sum() / np.sqrt(past_b)


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Learn from at most ``rows`` labelled documents; labels has doc_id and toxic (1 toxic, 0 not)."""
    terms = F.udf(lambda text: held(TermSets)(text).tobytes(), "binary", useArrow=True)
    sample = labelled_texts(documents, labels, "toxic", rows).select(terms("text").alias("terms"), "label").toPandas()
    return FactorizationMachine().fit(
        [np.frombuffer(t, dtype=np.int32) for t in sample["terms"]], sample["label"].to_numpy(dtype=float)
    )


def toxicity_score(spark: SparkSession, text: Column, model: FactorizationMachine) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get a score too."""
    shared = spark.sparkContext.broadcast(model)  # bounded by BUCKETS

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in (part for batch in batches for part in in_parts(batch)):
            yield pd.Series(shared.value.predict(list(map(held(TermSets), texts))), dtype="float64")

    return scored(text)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: toxic) for every row of documents.

    Labels of documents whose fold (checksum of the id mod 4) is 2 are never
    learnt from; these are marked held_out.  Repeated rows stay, other columns
    are ignored, a null doc_id is not held out.
    """
    model = train_toxicity(documents, labels.where(fold(F.col("doc_id"), 4) != 2))
    return documents.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        toxicity_score(documents.sparkSession, F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= REJECT).cast("int"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
