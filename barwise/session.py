"""Session helpers: building a session for local use and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``stored_copy`` has made inside the current ``temporary_copies`` block.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)

SCALE_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions, and broadcast only sides whose measured size is under the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits and Arrow batches that fit comfortably in a task's memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    # Timestamps are naive wall-clock values.
    "spark.sql.session.timeZone": "UTC",
}


def apply_settings(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    """``builder`` with :data:`SCALE_SETTINGS` and the given shuffle partition count.

    On a cluster, size ``shuffle_partitions`` to the largest shuffle of a job divided by
    about 128 MB (adaptive execution coalesces downwards, never up).
    """
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


def local_session(app_name: str = "barwise", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the library's settings, the web UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    return apply_settings(builder, shuffle_partitions).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage, keep streaming checkpoints or write intermediate tables put
    them under this folder, which every executor can reach.  On a cluster it is never
    invented here: a session without it is a configuration error.  A session with a
    ``local`` master runs every executor on this machine, so there an unset folder is
    replaced by a fresh one, set on the context for the rest of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/barwise/{label}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once as Parquet under a fresh folder of the checkpoint root and
    returns the stored table: its lineage is cut, and every later use reads the same
    rows instead of recomputing (and possibly re-partitioning) the plan."""
    path = scratch_path(df.sparkSession, label)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Removes every copy that :func:`stored_copy` makes inside the block once the block ends.

    Only for blocks that write their results elsewhere: no table used afterwards may still read
    such a copy.
    """
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
