"""Session-level helpers: the shared work folder and file-system operations.

Jobs that write intermediate tables, models or stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``; the library never invents a machine-local
folder. File operations go through the Hadoop FileSystem of the session so that they work
the same on local disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    # Spark adds a new subfolder for each application, where a later one finds nothing.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder of this library."""
    return "/".join([checkpoint_root(spark), "panelml", *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (never reused, so nothing needs clearing)."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and times of all files below ``paths``; it changes when their content does."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(found))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename (on file systems that support it); False when ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the same run (temporary output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one piece (used for commit markers)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
