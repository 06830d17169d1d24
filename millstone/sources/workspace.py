"""Where jobs keep the tables they write: splits, transforms, models, logs and checkpoints.

Everything lives under the shared folder the cluster names in ``spark.checkpoint.dir``, so
that written tables survive lost executors and a restarted driver finds its stream
checkpoints again. A dataset gets its own sub-folder, named by a digest of its path, so jobs
over different inputs never mix their outputs.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext.setCheckpointDir adds a per-application folder; keep its parent so
            # that tables and stream checkpoints outlive the application.
            root = posixpath.dirname(current.rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: millstone writes its tables and stream "
            "checkpoints under that shared folder"
        )
    return root.rstrip("/")


def use_session_checkpoint_dir(spark: SparkSession) -> None:
    """Points the context's reliable checkpoints at the session's ``spark.checkpoint.dir``
    when the setting was given after the context started."""
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)


def dataset_tag(source: str) -> str:
    """A short stable name for an input folder."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def workspace(spark: SparkSession, source: str, *parts: str) -> str:
    """Path of a job output for the dataset read from ``source``."""
    return posixpath.join(shared_root(spark), "millstone", dataset_tag(source), *parts)


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def input_fingerprint(spark: SparkSession, source: str, table: str) -> str:
    """Identifies a table's content as stored: its files' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(posixpath.join(source, f"{table}.parquet"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = []
    files = fs.listFiles(path, True)
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared folder and reads it back: later steps
    read the stored rows (columnar, prunable) instead of recomputing them, and lineage is cut
    so a lost executor never forces a recomputation from the source."""
    spark = df.sparkSession
    path = posixpath.join(shared_root(spark), "millstone", "materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
