"""Session settings and the shared folders jobs write to.

Jobs never rely on session settings for correctness; the settings below only
tune performance (adaptive execution re-plans joins from measured sizes and
splits skewed partitions at run time).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import DEFAULT_AS_OF

# Session option naming the root folder for tables that jobs publish.
OUTPUT_DIR_CONF = "spark.shoplake.output.dir"
# Session option with the ISO time after which order dates count as future-dated.
AS_OF_CONF = "spark.shoplake.as.of"

# Narrow rows that small_side broadcasts at most: some ten MB.
SMALL_ROWS = 1_000_000

TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of DataFrames this session no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(app_name: str = "shoplake", master: str | None = None,
                   shuffle_partitions: int | None = None,
                   extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the tuning the jobs are planned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in TUNING.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the cluster.

    Read from the running context or from ``spark.checkpoint.dir``. Only a
    local session without one gets a private folder of its own; a cluster
    session without a shared folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Materialise a table of a few numbers per row, marked for broadcast if it has at most ``max_rows`` rows.

    Joined with such a table, a large one stays where it is. More rows come
    back unmarked, and the join shuffles both sides.
    """
    table = reliable_checkpoint(df)
    return F.broadcast(table) if table.count() <= max_rows else table


def as_of(spark: SparkSession) -> dt.datetime:
    """The time that jobs take as now: ``spark.shoplake.as.of`` if set, else the default."""
    configured = spark.conf.get(AS_OF_CONF, None)
    return dt.datetime.fromisoformat(configured) if configured else DEFAULT_AS_OF


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder under which jobs publish tables derived from ``data_dir``.

    ``spark.shoplake.output.dir`` wins; otherwise a folder beside the
    checkpoints. Each input folder gets its own subfolder so runs over
    different inputs never overwrite each other.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0] + "/shoplake-output"
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{base.rstrip('/')}/{name}-{tag}"
