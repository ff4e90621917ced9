"""Small marks and listings in the shared store, through Spark's own file systems."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _on(spark: SparkSession, path: str):
    """The path as the JVM sees it, and the file system that holds it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    where, fs = _on(spark, path)
    return fs.exists(where)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder in order; none when it does not exist."""
    where, fs = _on(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file that marks a step as done, replacing an earlier one."""
    where, fs = _on(spark, path)
    out = fs.create(where, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears at once and whole; one that exists already is an error."""
    where, fs = _on(spark, path)
    draft = f"{where.getParent()}/.{uuid.uuid4().hex}"
    touch(spark, draft, text)
    if fs.exists(where) or not fs.rename(_on(spark, draft)[0], where):
        raise FileExistsError(f"{path} was written by another run")


def text_of(spark: SparkSession, path: str) -> str | None:
    """Content of a small marker file, or None when there is none."""
    where, fs = _on(spark, path)
    if not fs.exists(where):
        return None
    source = fs.open(where)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, lengths and change times of the data files at ``path``."""
    where, fs = _on(spark, path)
    if not fs.exists(where):
        return "none"
    found, entries = [], fs.listFiles(where, True)
    while entries.hasNext():
        f = entries.next()
        found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return "|".join(sorted(found))


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a working folder that the calling run has written itself."""
    where, fs = _on(spark, folder)
    fs.delete(where, True)
