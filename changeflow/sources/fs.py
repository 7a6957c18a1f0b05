"""File-system helpers over Hadoop's FileSystem API.

Jobs address tables by path. Going through Hadoop's FileSystem (reached via
the session's JVM) means the same code lists, creates and renames on local
disk, HDFS or an object store, just as Spark's own readers and writers do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) for each direct child; empty if the path is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of data files (not hidden) below a folder, recursively."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out.append(st.getPath().toString())
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet (written aside, then renamed into place)."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not move {tmp} to {path}")


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_once(df, folder: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``folder`` in one step, unless an earlier attempt already did.

    Used for outputs keyed by a stream batch id, which Spark may replay after
    a failure. Rows are written to a fresh hidden folder, which readers skip,
    and appear all at once when it takes its final name. A folder that has the
    final name but no ``_SUCCESS`` marker holds part of a write; it is given a
    hidden name first, so no row is seen twice. Nothing is deleted. Returns
    whether rows were written.
    """
    spark = df.sparkSession
    if committed(spark, folder):
        return False
    parent, name = folder.rstrip("/").rsplit("/", 1)
    pending = f"{parent}/.{name}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(pending)
    if exists(spark, folder) and not rename(spark, folder, f"{pending}-partial"):
        raise OSError(f"could not set aside the partial {folder}")
    if not rename(spark, pending, folder):
        raise OSError(f"could not publish {folder}")
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()



def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))
