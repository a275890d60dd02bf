"""Lists of vectors: their centroids, search in some of them, and exact search that leaves lists out."""

import numpy as np
import pandas as pd
import pytest
from epiquery.operators.vectors import learn_ranges


def frame(spark, x, names=("vec_id", "embedding")):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, f"{names[0]} long, {names[1]} array<float>").repartition(3)


def clustered(n=600, dim=12, topics=10, spread=0.05):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(topics, dim))
    x = centres[rng.integers(0, topics, n)] / np.sqrt(dim) + rng.normal(size=(n, dim)) * spread
    x[5], x[7] = x[6], 0  # a tie and a vector without direction
    return x.astype("float32").astype(float)


def slow_topk(x, k):
    """(query, item) pairs of the k best other rows, ties to the smaller one."""
    found = {}
    for q, row in enumerate(x):
        scores = x @ row
        found[q] = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-round(scores[i], 9), i))[:k]
    return found


def test_ranges_over_all_partitions(spark):
    x = clustered()
    ranges = learn_ranges(frame(spark, x))
    assert np.allclose(ranges.lo, x.min(axis=0)) and np.allclose(ranges.hi, x.max(axis=0))
