"""Spark session settings and the shared work folder."""

from __future__ import annotations

import atexit
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Whether a query's shuffle files go as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "viewpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write staged tables, checkpoints and run outputs below it, so every
    executor sees them and they survive the loss of any one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/viewpulse-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that this program staged, unless its session is over."""
    context = spark.sparkContext
    if context._jsc is not None:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _stage(df, path: str) -> None:
    """Write ``df`` as Parquet and remove the shuffle files made on the way.

    Spark otherwise keeps them until the driver collects garbage, so a job of many
    staged steps would hold the shuffles of them all. The session's own setting is
    restored afterwards.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


def checkpointed(df):
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where a plan must be evaluated exactly once (sampled range bounds,
    frozen candidate sets, a step other steps build on) and must survive the
    loss of any executor. One write job; the read-back plan has no lineage to
    the inputs, so nothing upstream is ever recomputed. Results may depend on
    the copy for as long as the program runs; it is removed at the end.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/viewpulse-stage/{uuid.uuid4().hex}"
    atexit.register(_remove_staged, spark, path)
    _stage(df, path)
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """Staged tables of a computation in steps, each kept only as long as it is needed.

    A table put under a name replaces the earlier one of that name, whose files
    are deleted once the new one is written. So an iteration holds one copy of
    its state, however many rounds it takes. Whatever is left goes at the end of
    the program.
    """

    def __init__(self) -> None:
        self._paths: dict[str, str] = {}

    def put(self, name: str, df):
        """Write ``df``, read it back, and delete what had this name before."""
        spark = df.sparkSession
        path = f"{shared_dir(spark)}/viewpulse-stage/{uuid.uuid4().hex}"
        atexit.register(_remove_staged, spark, path)
        _stage(df, path)
        self.drop(spark, name)
        self._paths[name] = path
        return spark.read.schema(df.schema).parquet(path)

    def drop(self, spark: SparkSession, *names: str) -> None:
        """Delete the tables of these names, which nothing may read any more."""
        for name in names:
            if name in self._paths:
                _remove_staged(spark, self._paths.pop(name))


@contextmanager
def staged(df):
    """Freeze ``df`` for several consumers, then remove the staged copy.

    Inside the block every consumer reads the same written rows, even if the
    inputs change meanwhile (as when a job updates the table its candidates
    came from). The staged folder is this call's own and is removed on exit.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/viewpulse-stage/{uuid.uuid4().hex}"
    _stage(df, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _remove_staged(spark, path)

