"""Keep the latest version of each key, and report keys with several versions.

Both are plain grouped aggregations, so Spark combines map-side before the
shuffle: a key with millions of re-ingested copies costs one partial row per
input partition, not one row per copy in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    A later version replaces the earlier row whole, nulls included.  Rows equal
    in keys and version must be copies of each other, so the choice among them
    does not matter.  ``columns`` limits the carried columns (keys and version
    are always kept): the row is packed into a struct for ``max_by``, which
    Spark cannot prune afterwards, so callers name what they need.  Keys come
    from the grouping columns, so filters on them reach the scan.
    """
    wanted = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    carried = [c for c in wanted if c not in keys and c != version] + [version]
    row = F.struct(*[F.col(c) for c in carried])
    out = df.groupBy(*keys).agg(F.max_by(row, F.col(version)).alias("_row"))
    order = [c for c in df.columns if c in set(keys) | set(carried)]
    return out.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in order])


def version_conflicts(df: DataFrame, keys: Sequence[str], version: str, carry: dict[str, str]) -> DataFrame:
    """Keys that were ingested in two or more distinct versions.

    Rows equal in keys and version are copies, so the number of distinct rows of
    a key is the number of distinct versions.  ``carry`` maps output names to
    columns that are constant within a key.
    """
    return (
        df.groupBy(*keys)
        .agg(
            *[F.first(src).alias(dst) for dst, src in carry.items()],
            F.count_distinct(version).alias("versions"),
            F.min(version).alias(f"first_{version}"),
            F.max(version).alias(f"last_{version}"),
        )
        .where(F.col("versions") >= 2)
    )
