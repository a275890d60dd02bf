"""Ordered-series operators: previous-row values, row positions, forward fill.

(key, order) must be unique, as after merging versions: a window then holds at
most one row per key and day, so no key can overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    names: Sequence[str],
    index: str | None = None,
) -> DataFrame:
    """Add, per row, each column's value on the previous row of its key.

    ``names`` are the output names of the previous values; the first row of a
    key gets null.  ``index`` optionally adds the zero-based position in
    ``order`` within the key.
    """
    series = Window.partitionBy(*keys).orderBy(order)
    added = {name: F.lag(c).over(series) for c, name in zip(columns, names)}
    if index:
        added[index] = (F.row_number().over(series) - 1).cast("bigint")
    return df.withColumns(added)


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Replace each null with the key's latest earlier non-null value.

    Leading nulls stay null, no rows are added and gaps have no length limit;
    non-null values are never changed, so filling twice equals filling once.
    """
    sofar = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(sofar) for c in columns})


def stride_positions(df: DataFrame, keys: Sequence[str], index: str, points: int = 10) -> DataFrame:
    """Keep about ``points`` evenly spaced rows per key, skipping position 0.

    With n rows in a key and s = max(1, n div points), keep positions p >= 1
    with (p - 1) mod s = 0.  The per-key count is a grouped aggregate joined
    back, so no key is gathered into one task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    stride = F.greatest(F.floor(F.col("_n") / points), F.lit(1))
    pos = F.col(index)
    return (
        df.join(counts, list(keys))
        .where((pos >= 1) & (((pos - 1) % stride) == 0))
        .drop("_n")
    )
