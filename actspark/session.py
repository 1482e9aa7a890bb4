"""Session-level helpers: checkpoint folder, output folder and bounded broadcasts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "actspark.output.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by the session; only a
    local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="actspark-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage before running iterative jobs"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``actspark.output.dir`` wins; otherwise the session's warehouse folder is used,
    which is where Spark keeps managed tables.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/actspark"


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def bounded_broadcast(df: DataFrame, max_rows: int, n_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned, so Spark plans a shuffle join
    (with AQE's skew handling) instead of shipping an unbounded table to every task.
    """
    n = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n <= max_rows else df


def source_tag(path: str) -> str:
    """Short stable tag naming an input folder, used to keep outputs of inputs apart."""
    import hashlib

    norm = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(norm.encode()).hexdigest()[:12]
