"""Session settings and shared work folders.

Jobs that write intermediate tables or checkpoints put them below the shared
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must name
storage every executor can reach (HDFS, S3, ...).  Only a local-mode session
without the setting gets a private scratch folder, so tests and laptops work.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and work tables, read from the session.

    The session's ``spark.checkpoint.dir`` wins.  A local-mode session without
    it gets a fresh scratch folder; any other session must configure it.
    """
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder shared by all executors before running this job"
            )
        root = tempfile.mkdtemp(prefix="tablework-")
        spark.conf.set(_CONF_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tablework-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """What runs within is shuffled to ``n`` partitions; the session's number returns afterwards."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def checkpointed(df, eager: bool = True):
    """Cut a DataFrame's lineage with a reliable checkpoint under the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
