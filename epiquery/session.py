"""Session settings and shared folders.

The jobs never create their own cluster settings beyond what they need for
correct plans; they read the session they are given.  Written tables that cut
lineage go to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Per-query top-k above this size would otherwise lose Spark's partial
# (pre-shuffle) WindowGroupLimit; the search jobs allow k up to 16,384.
TOPK_WINDOW_LIMIT = 20000


def build_session(app: str = "epiquery", master: str | None = None, cores: int = 8) -> SparkSession:
    """A session: AQE on, UI off, UTC clock; on a local master also ``cores`` partitions and driver memory.

    Without ``master`` the cluster's own sizes hold, as under spark-submit.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if (master or "").startswith("local"):
        builder = (
            builder.config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.default.parallelism", str(cores))
            .config("spark.driver.memory", "16g")
        )
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.optimizer.windowGroupLimitThreshold", str(TOPK_WINDOW_LIMIT))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> None:
    """Settings the search jobs rely on, applied to a session handed to us."""
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(TOPK_WINDOW_LIMIT))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only on a local master that names none
    (as in tests) a fresh local folder is created and registered; on a cluster
    executors would not see each other's files there, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="epiquery-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    if current.startswith("file:"):
        current = current[len("file:"):]
    return current


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def spread(df, after_shuffle: bool = False):
    """Spread ``df`` over all cores before per-row Python work such as text encoding.

    A plain scan of a single large file (or one Parquet row group) arrives as
    one partition; it is repartitioned only when it has fewer partitions than
    the cluster has cores, which costs nothing to find out for a scan.  After a
    shuffle (``after_shuffle=True``), adaptive execution sizes partitions by
    bytes and may merge a small but Python-heavy input into one task, and
    asking for the partition count would run the shuffle early; such inputs are
    always spread round-robin, over as many partitions as the session's shuffles
    have and at least one per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if after_shuffle:
        return df.repartition(max(cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder under the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, so expensive inputs (Python
    encoders, k-means training data) are computed once and survive lost
    executors, but unlike a checkpoint later reads prune columns and push
    filters into the scan.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
