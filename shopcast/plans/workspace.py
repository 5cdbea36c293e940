"""Where jobs that write tables put them.

Jobs write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach.  Only when the session names none (a local run) does a job take a
fresh local folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="shopcast-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "shopcast", job, uuid.uuid4().hex)


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for tables that only the ``with`` block needs; it is removed at the block's end."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
