"""Sets of tables that are published together: readers see all of a load or none of it.

A load writes its tables to a new folder. Publishing adds one small file that names this folder to the set's log;
entries are numbered, and a number can be taken once only, so of two loads on the same state the second fails instead
of undoing the first. The last entry is the current state. A load that stops halfway has no entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG = "_published"


def _log(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{LOG}")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def current_state(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the last published load; 0 and None before the first."""
    path, fs, jvm = _log(spark, root)
    if not fs.exists(path):
        return 0, None
    numbers = sorted((int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit()), reverse=True)
    for number in numbers:
        entry = fs.open(jvm.org.apache.hadoop.fs.Path(path, f"{number:010d}"))
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(entry, "UTF-8")
        finally:
            entry.close()
        if text.endswith("\n"):  # else its writer stopped before the entry was whole
            return number, f"{root.rstrip('/')}/{text.strip()}"
    return 0, None


def publish(spark: SparkSession, root: str, folder: str, after: int) -> None:
    """Makes ``folder`` (a name below ``root``) the state that follows entry ``after``; fails if that has a successor."""
    if current_state(spark, root)[0] != after:
        raise RuntimeError(f"{root} has been changed by another load since this one began; run it again")
    path, fs, jvm = _log(spark, root)
    last = max([int(s.getPath().getName()) for s in fs.listStatus(path)], default=0) if fs.exists(path) else 0
    entry = fs.create(jvm.org.apache.hadoop.fs.Path(path, f"{last + 1:010d}"), False)
    try:
        entry.write(bytearray(f"{folder}\n".encode()))
    finally:
        entry.close()


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the last published load."""
    _, folder = current_state(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published in {root}")
    return spark.read.parquet(f"{folder}/{table}")
