"""Session helpers: time zone, shared work folders, checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Run in UTC so calendar fields follow the stored wall-clock values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    On a local session without one, a fresh temporary folder is made and set,
    as tests need. On a cluster the setting is required: a machine-local
    folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="triplake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


# Lookups are joined to trips by broadcast only when they are proven small.
DEFAULT_BROADCAST_ROWS = 1_000_000


def small_enough_to_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Check a lookup's size before broadcasting it.

    Counts at most `max_rows + 1` rows, so the check itself stays cheap even
    when the side turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


# What `materialize` has written for the `materialize_alone` at work, if any.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage of iterative jobs in one pass (an RDD checkpoint
    computes the data twice and stores serialized rows), and the files stay
    readable if the executor that wrote them is lost.
    """
    spark = df.sparkSession
    path, steps = new_work_dir(spark, label), _written.get()
    if steps is not None:
        steps.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame], label: str = "stage") -> DataFrame:
    """`materialize` what `build()` returns, then remove all that `materialize` wrote while it was built.

    Of a job with many steps only the result stays under the checkpoint
    folder, also when the job fails. Calls can be nested: what an inner one
    returns lasts until the outer one is done.
    """
    steps: list[str] = []
    try:
        outer = _written.set(steps)
        try:
            result = build()
        finally:
            _written.reset(outer)
        return materialize(result, label)
    finally:
        for path in steps:
            remove_own_folder(spark, path)
