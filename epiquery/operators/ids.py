"""Stable, exactly unique 64-bit row ids that do not depend on partitioning.

A row's id is its rank (0, 1, 2, ...) in a total order of the rows by content:
two independent hashes of the whole row, then a random salt.  Rows with equal
content are interchangeable, so they may swap ids between runs, but the
multiset of (row, id) pairs is a function of the data alone, however it is
split into files or partitions.  Ranks are unique by construction, so no hash
collision can produce a duplicate id.

The ranks are computed without a single-task sort: rows are range-partitioned
by the sort key (the salt spreads a group of identical rows, even one holding
a third of the table, over many partitions), sorted within each partition, and
numbered by their position plus the row count of all earlier partitions.  The
per-partition counts are one row per partition, the only values brought to the
Spark driver.  The numbered rows are written to the shared folder once, so the
counts and the ids come from the same materialised partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiquery.session import materialize


def content_hashes(columns: Sequence[str]):
    """Two independent hashes of the row; the JSON form tells (NULL, 'a') from ('a', NULL)."""
    text = F.to_json(F.struct(*[F.col(c) for c in columns]))
    return F.xxhash64(text), F.xxhash64(F.lit("second"), text)


def with_row_ids(df: DataFrame, columns: Sequence[str], id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: the row's rank by content, unique and dense from 0."""
    spark = df.sparkSession
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    h1, h2 = content_hashes(columns)
    keyed = df.withColumns({"_h1": h1, "_h2": h2, "_salt": F.xxhash64(F.rand(17))})
    ordered = (
        keyed.repartitionByRange(parts, "_h1", "_h2", "_salt")
        .sortWithinPartitions("_h1", "_h2", "_salt")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    stored = materialize(ordered, "row-ids")
    counts = {r["_pid"]: r["n"] for r in stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in (offsets or [0])]), F.col("_pid") + 1)
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return stored.withColumn(id_col, (offset + local).cast("long")).drop("_h1", "_h2", "_salt", "_pid", "_pos")
