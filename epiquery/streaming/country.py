"""Country-day rows as a stream: keep the current table and its derived tables up to date.

Each micro-batch of ingested rows (revisions and late rows included) is merged
into the current table by latest ``ingested_at``.  Only the areas in the batch
are rewritten, with their daily changes and filled map frames, so a revision
also corrects the next row's change and the filled values after it.

Nothing is written in place.  A batch writes its areas' rows under a new version,
and last of all a small table that names the version holding each area.
A run stopped at any step therefore leaves the tables as they were, and the
stream repeats the batch.  Merging is idempotent (the latest version wins and
copies collapse), so a repeated batch changes nothing.  Rows of versions that no
area points to any more stay on disk until they are cleared away.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiquery.plans.country import KEY, current_rows, daily_deltas, map_frames
from epiquery.streaming.files import publish, published


def _read(spark: SparkSession, root: str, table: str, areas: DataFrame | None = None) -> DataFrame:
    """The rows of each area from the version that holds them, of some areas only if given."""
    every = published(spark, os.path.join(root, "areas"))
    holders = every if areas is None else every.join(areas, KEY, "left_semi")
    versions = [r["version"] for r in holders.select("version").distinct().collect()]
    versions = versions or [every.first()["version"]]  # for the columns, when all areas are new
    folder = os.path.join(root, table)
    rows = spark.read.option("basePath", folder).parquet(*[f"{folder}/version={v}" for v in versions])
    return rows.join(holders, [KEY, "version"], "left_semi").drop("version")


def merge_batch(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Merge one batch of ingested rows and refresh the derived tables of its areas."""
    version = f"v{uuid.uuid4().hex}"
    areas = batch.select(KEY).distinct()
    holders = published(spark, os.path.join(root, "areas"))
    merged = batch
    if holders is not None:
        merged = _read(spark, root, "current", areas).unionByName(batch)

    def write(df: DataFrame, table: str) -> str:
        path = os.path.join(root, table, f"version={version}")
        df.write.parquet(path)
        return path

    current = spark.read.parquet(write(current_rows(merged), "current"))
    write(daily_deltas(current, keep_key=True), "deltas")
    write(map_frames(current, keep_key=True), "frames")

    changed = current.select(KEY).distinct().withColumn("version", F.lit(version))
    if holders is not None:
        changed = holders.join(changed, KEY, "left_anti").unionByName(changed)
    publish(changed, os.path.join(root, "areas"))


def run_country_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, files: int = 1) -> None:
    """Process every file that has arrived in ``source`` (oldest first, ``files`` per batch), then stop.

    A batch rewrites all areas that it has rows of, so a release in many files is best taken as one batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_batch(spark, batch, root)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(source)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "_stream"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_daily_deltas(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "deltas").drop(KEY)


def streamed_map_frames(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "frames").drop(KEY)


def streamed_current_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The merged current table, with columns in the order of the ingested rows."""
    return _read(spark, root, "current").select(*columns)
