"""Session settings and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the audits are tuned for. Shuffle partitions are a starting point
# only: adaptive execution coalesces small partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Full outer sort-merge joins followed by wide projections hit a code
    # generation failure in this Spark line; the join runs interpreted and
    # the projections above it keep their own generated code.
    "spark.sql.codegen.join.fullOuterSortMergeJoin.enabled": "false",
    # Generated methods above 8000 bytes are never JIT-compiled by the JVM;
    # such stages run faster as split per-expression code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def tune_session(spark: SparkSession) -> None:
    """Apply the runtime settings the audits rely on for speed (not for
    correctness) to a session built elsewhere."""
    for key in ("spark.sql.codegen.join.fullOuterSortMergeJoin.enabled", "spark.sql.codegen.hugeMethodLimit"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def build_session(master: str | None = None, app_name: str = "reconcilia",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``. Only a session that runs in
    one local process gets a fresh local folder when it has none; on a cluster
    every executor would write to its own disk, so a missing folder is an error.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="reconcilia-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a lost
    executor costs only its own tasks.
    """
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
