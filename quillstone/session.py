"""Session factory and shared-folder helpers.

Every job in the library is a ``DataFrame -> DataFrame`` function; this module only
decides how a session is built and where jobs that persist data put their output.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``materialize`` has made since the innermost running ``settle`` began.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)
#: Lets Spark delete an action's shuffle files when the action ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quillstone", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow transfer switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All dates and hours in the library are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh private folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            configured = current
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="quillstone-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the shared root; Spark makes the folder."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _remove_shuffles(spark: SparkSession, value: str | None) -> str | None:
    """Set whether finished actions delete their shuffle files; returns the setting before."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.unset(CLEANUP) if value is None else spark.conf.set(CLEANUP, value)
    return before


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, as Parquet in the shared folder, and read it back.

    Used where several branches of one job read the same derived rows (so the work behind
    them runs once), and where row identities such as range-partition ids or generated row
    ids must be the same in every branch. The files survive lost executors, unlike a cache,
    and later steps read only the columns they need. The folder goes when the application ends.
    The shuffle files behind the rows go at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = work_dir(spark, "step")
    before = _remove_shuffles(spark, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        _remove_shuffles(spark, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settle(build: Callable[[], Sequence[DataFrame]]) -> list[DataFrame]:
    """Materialize the DataFrames that ``build`` returns, then delete what it materialized on the way."""
    steps: list[str] = []
    token = _steps.set(steps)
    try:
        results = build()
    finally:
        _steps.reset(token)
    stored = [materialize(df) for df in results]
    for path in steps:
        spark = stored[0].sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return stored
