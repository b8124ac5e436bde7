"""Where jobs keep their state: the session's shared checkpoint folder.

Streaming checkpoints, stored results and written tables must live on storage that every
executor and a restarted driver can reach. The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_SETTING = "spark.bazaar.state.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises ``RuntimeError`` if the session has none, because a local fallback would not
    survive the loss of an executor or of the driver.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps what its next run goes on from.

    The session setting ``spark.bazaar.state.dir`` names a shared folder that outlives the
    session; a job always uses the same folder below it. Without the setting every run starts
    afresh in a new run folder.
    """
    root = spark.conf.get(STATE_SETTING, None)
    return f"{root.rstrip('/')}/{job}" if root else new_run_folder(spark, job)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result once, as a reliable checkpoint that several later jobs read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, in one step where the storage can; fails if ``target`` exists."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    new.getFileSystem(conf).mkdirs(new.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    hadoop.FileContext.getFileContext(new.getFileSystem(conf).getUri(), conf).rename(old, new, options)


def matching_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Full address, size and modification time of every path that matches a glob, on any file system Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted((str(s.getPath()), s.getLen(), s.getModificationTime()) for s in system.globStatus(path) or [])
