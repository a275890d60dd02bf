"""Vector validation and 8-bit scalar quantization (SQ8).

Quantization ranges are per-dimension minima and maxima over the whole table.
Every task keeps one running minimum and maximum array while it reads its rows,
so only these few arrays move.  The resulting ranges (2 x dim doubles) are the
only thing brought to the Spark driver, and are applied as array literals inside
JVM-side ``transform`` expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIM = 384


def is_valid(col: str = "embedding", dim: int = DIM) -> Column:
    e = F.col(col)
    bad_element = F.exists(e, lambda x: x.isNull() | F.isnan(x))
    return e.isNotNull() & (F.size(e) == dim) & ~bad_element


def valid_vectors(df: DataFrame, col: str = "embedding", dim: int = DIM) -> DataFrame:
    return df.where(is_valid(col, dim))


def rejected_vectors(df: DataFrame, key: str = "vec_id", col: str = "embedding", dim: int = DIM) -> DataFrame:
    """Rows that cannot enter a ``dim``-dimension table, with length and reason."""
    e = F.col(col)
    reason = (
        F.when(e.isNull(), F.lit("null_vector"))
        .when(F.size(e) != dim, F.lit("wrong_length"))
        .otherwise(F.lit("bad_element"))
    )
    return df.where(~F.coalesce(is_valid(col, dim), F.lit(False))).select(
        key, F.when(e.isNotNull(), F.size(e)).cast("int").alias("length"), reason.alias("reason")
    )


@dataclass(frozen=True)
class Ranges:
    lo: list[float]
    hi: list[float]

    def widened(self, other: Ranges) -> Ranges:
        """Ranges that hold both; ``other`` may come from no vectors and be empty."""
        if not other.lo:
            return self
        return Ranges(list(map(min, self.lo, other.lo)), list(map(max, self.hi, other.hi)))


def learn_ranges(valid: DataFrame, col: str = "embedding") -> Ranges:
    """Per-dimension min and max over all rows, read once."""

    def extremes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lo = hi = None
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"])
                lo = x.min(axis=0) if lo is None else np.minimum(lo, x.min(axis=0))
                hi = x.max(axis=0) if hi is None else np.maximum(hi, x.max(axis=0))
        if lo is not None:
            yield pd.DataFrame({"d": np.arange(len(lo)), "lo": lo, "hi": hi})

    found = valid.select(F.col(col).alias("v")).mapInPandas(extremes, "d int, lo double, hi double")
    rows = found.groupBy("d").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).orderBy("d").collect()
    return Ranges([r["lo"] for r in rows], [r["hi"] for r in rows])


def ranges_frame(spark, ranges: Ranges) -> DataFrame:
    return spark.createDataFrame([(ranges.lo, ranges.hi)], "lo array<double>, hi array<double>")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def encode_sq8(col: Column | str, ranges: Ranges) -> Column:
    """Codes c - 128 with c = clamp(floor(255 (x - lo) / (hi - lo) + 0.5), 0, 255), 0 when hi = lo."""
    lo = F.lit(ranges.lo)
    hi = F.lit(ranges.hi)

    def code(x, i):
        l, h = lo[i], hi[i]
        raw = F.floor(F.lit(255.0) * (x.cast("double") - l) / (h - l) + F.lit(0.5))
        c = F.when(h == l, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(255)))
        return (c - F.lit(128)).cast("tinyint")

    return F.transform(_c(col), code)


def decode_sq8(col: Column | str, ranges: Ranges) -> Column:
    """decoded_d = lo_d + (c_d + 128) (hi_d - lo_d) / 255, in double."""
    lo = F.lit(ranges.lo)
    hi = F.lit(ranges.hi)
    return F.transform(
        _c(col), lambda c, i: lo[i] + (c.cast("double") + F.lit(128.0)) * (hi[i] - lo[i]) / F.lit(255.0)
    )
