"""Where jobs keep intermediate and resumable tables.

Jobs that write tables put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be a store every executor can reach (HDFS, S3, ...). The
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROOT = "encore"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; raises if it is not set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{shared_dir(spark)}/{ROOT}/{job}/run-{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for a job's output over the given inputs, so reruns resume."""
    key = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/{ROOT}/{job}/{key}"


def version_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Like ``table_dir``, but for the inputs as they are now: the names, sizes and times
    of their files count too. When an input changes, the job starts a new table."""
    return table_dir(spark, job, *(x for path in inputs for x in (path, *sorted(_files(spark, path)))))


def _files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of each file at or below ``path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(root):
        return []
    found, files = [], system.listFiles(root, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return found


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def numbered(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the complete tables ``name=n`` in the folder ``path``, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []
    return sorted(int(f.split("=")[1]) for f in found if f.startswith(f"{name}=") and committed(spark, f"{path}/{f}"))


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that a job of the library wrote; empty if nothing was written yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
