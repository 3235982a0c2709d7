"""Where jobs keep what they write.

Stored tables, serving tables, stream checkpoints and lineage cuts all live
under the shared folder the cluster names in ``spark.checkpoint.dir``. The
folder must be visible to every executor (HDFS, an object store, a shared
mount), so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    A cluster session must name it. A single-machine session (``local`` master)
    without one gets a fresh folder under the machine's temporary directory,
    which is then also used for ``DataFrame.checkpoint()``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by all executors "
                "(for example an HDFS or object-store path) before running jobs that store tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of the stored table ``name``."""
    return f"{shared_root(spark)}/tables/{name}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder for one run of a job (stream checkpoints, staging)."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current run (staging output).

    Never call this on a path that came from a caller, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def written(spark: SparkSession, path: str) -> bool:
    """True if a Spark write to the folder ``path`` was completed."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark spells the paths of files below it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [e.getPath().getName() for e in entries if e.isDirectory()]
