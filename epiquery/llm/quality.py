"""Text quality by attention over passages.

A document is a bag of passages of which only the document has a label.  Every
passage is encoded from what its characters and words look like; gated
attention learns which passages decide; the attention-weighted sum of the
encodings is scored.  So a page with one broken part and a long page that is
fine are told apart without labels for passages.

Training takes a bounded, documented sample and runs on the Spark driver;
scoring runs over whole texts in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiquery.llm.labelled import fold, labelled_texts
from epiquery.sources.tables import read_table

#: Labelled documents to learn from at most.
TRAINING_DOCUMENTS = 4000
#: Words in a passage.
PASSAGE = 64
#: Documents scoring at least this are kept.
KEEP = 0.3
#: Characters with a count of their own; the others count by kind.
MARKS = b".,;:!?'\"-_()[]{}<>|/\\#*$%&@=+~^`"
KINDS = len(MARKS) + 5
FEATURES = KINDS + 3


def _kinds() -> bytes:
    """The kind of each byte: its place in MARKS, or after these lower case, upper case, digit, beyond ASCII, other."""
    first = len(MARKS)
    kinds = bytearray(first + (3 if b > 127 else 4) for b in range(256))
    for start, end, kind in ((97, 122, 0), (65, 90, 1), (48, 57, 2)):
        kinds[start : end + 1] = bytes([first + kind]) * (end + 1 - start)
    for i, mark in enumerate(MARKS):
        kinds[mark] = i
    return bytes(kinds)


_KINDS = _kinds()


def passage_features(text: str | None) -> np.ndarray:
    """One row of features for each passage of a text: shares of characters, variety, word length, length.

    A null, empty or blank text is one passage of zeros.
    """
    words = (text or "").encode().split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE)), FEATURES), dtype=np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE)):
        passage = words[start : start + PASSAGE]
        letters = b"".join(passage)
        row[:KINDS] = np.bincount(np.frombuffer(letters.translate(_KINDS), dtype=np.uint8), minlength=KINDS)
        row[:KINDS] /= len(letters)
        row[KINDS:] = len(set(passage)) / len(passage), len(letters) / len(passage) / 10, len(passage) / PASSAGE
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class PassageAttention:
    """Gated attention over encoded passages (multiple-instance learning)."""

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, hidden), "tanh": (hidden, gates), "gate": (hidden, gates), "attend": (gates,), "score": (hidden,)}
        self.weights = {k: rng.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()} | {"bias": np.zeros(1)}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> dict:
        w = self.weights
        x = np.clip((passages - self.mean) / self.spread, -8, 8)
        x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
        h = np.tanh(x @ w["encode"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        logits = (t * g) @ w["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        e = np.exp(logits - np.maximum.reduceat(logits, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "p": _sigmoid(z @ w["score"] + w["bias"])}

    def predict(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        if not bags:
            return np.zeros(0)
        starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
        return self._forward(np.concatenate(bags), starts)["p"]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 200, rate: float = 0.03) -> PassageAttention:
        """Minimise the log loss with Adam.  Without two different labels, every score is the labels' mean (0.5 if none)."""
        if len(np.unique(labels)) < 2:
            mean = float(np.mean(labels)) if len(labels) else 0.5
            self.weights["score"][:] = 0
            self.weights["bias"][:] = np.log((mean + 1e-3) / (1 - mean + 1e-3))
            return self
        passages = np.concatenate(bags)
        starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
        self.mean, self.spread = passages.mean(axis=0), passages.std(axis=0) + 1e-3
        w = self.weights
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        for step in range(1, steps + 1):
            f = self._forward(passages, starts)
            x, h, t, g, a, z, bag = (f[k] for k in ("x", "h", "t", "g", "a", "z", "bag"))
            off = (f["p"] - labels) / len(labels)
            dz = off[:, None] * w["score"]
            da = np.einsum("ij,ij->i", dz[bag], h)
            dlogit = a * (da - np.add.reduceat(a * da, starts)[bag])
            dt = dlogit[:, None] * w["attend"] * g * (1 - t * t)
            dg = dlogit[:, None] * w["attend"] * t * g * (1 - g)
            dh = (a[:, None] * dz[bag] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
            slopes = {"encode": x.T @ dh, "tanh": h.T @ dt, "gate": h.T @ dg, "attend": (t * g).T @ dlogit, "score": z.T @ off, "bias": off.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + 1e-5 * w[k]
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> PassageAttention:
    """Learn from at most ``rows`` labelled documents; labels has doc_id and quality (1 good, 0 bad)."""
    features = F.udf(lambda text: passage_features(text).tobytes(), "binary", useArrow=True)
    sample = labelled_texts(documents, labels, "quality", rows).select(features("text").alias("bag"), "label").toPandas()
    bags = [np.frombuffer(b, dtype=np.float32).reshape(-1, FEATURES) for b in sample["bag"]]
    return PassageAttention().fit(bags, sample["label"].to_numpy(dtype=float))


def quality_score(text: Column, model: PassageAttention) -> Column:
    """Probability (0 to 1) that a text is good; null and empty texts get a score too."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict([passage_features(t) for t in texts]), dtype="float64")

    return scored(text)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: keep) for every row of documents.

    Labels of documents whose fold (checksum of the id mod 5) is 0 are never
    learnt from; these are marked held_out.  Repeated rows stay, other columns
    are ignored, a null doc_id is not held out.
    """
    model = train_quality(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return documents.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP).cast("int"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
