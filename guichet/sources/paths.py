"""Paths on the cluster's file system (local, HDFS, object stores).

Checks go through Hadoop's ``FileSystem`` in the JVM, so they see the same
storage as Spark's readers and writers. Working folders are made under the
shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CREATING = threading.Lock()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files in ``folder``; none if it doesn't exist."""
    fs, root = _hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isFile()] if fs.exists(root) else []
    return [name for name in names if not name.startswith((".", "_"))]


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``; none if it doesn't exist."""
    fs, root = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()] if fs.exists(root) else []


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if it is there already, whoever made it.

    One of several callers at once succeeds: threads take turns, and shared
    file systems such as HDFS create files atomically.
    """
    fs, target = _hadoop_path(spark, path)
    with _CREATING:
        try:
            return bool(fs.createNewFile(target))
        except Py4JJavaError:
            if fs.exists(target):
                return False
            raise


def finished_table(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed.

    Spark's committer marks a finished write with ``_SUCCESS``. Where the
    cluster turns that marker off
    (``mapreduce.fileoutputcommitter.marksuccessfuljobs=false``), a folder
    holding at least one data file counts as finished, since the committer
    moves files in only when the write commits.
    """
    fs, root = _hadoop_path(spark, folder)
    if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS")):
        return True
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if conf.getBoolean("mapreduce.fileoutputcommitter.marksuccessfuljobs", True) or not fs.exists(root):
        return False
    for status in fs.listStatus(root):
        if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
            return True
    return False


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables, from the session.

    It is ``spark.checkpoint.dir`` when set, else the directory given to
    ``SparkContext.setCheckpointDir``. A machine-local default would not
    survive the loss of an executor, so none is invented here.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder, for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/guichet/{label}-{stamp}-{uuid.uuid4().hex[:12]}"
