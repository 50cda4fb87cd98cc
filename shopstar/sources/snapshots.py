"""Entity snapshots on storage: ``<name>_<entity>_<yyyyMMdd_HHmmss>.<format>`` directories of part files.

A snapshot directory counts as complete only once its ``_SUCCESS`` marker exists, which Spark's job commit writes
after every part file; readers skip directories without it.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "csv", "json")

# CSV as other tools write it: a header, doubled quotes inside quoted fields, blanks kept, quoted newlines allowed.
# Timestamps keep their microseconds in text formats.
TEXT_TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                     "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", **TEXT_TIME_OPTIONS}


def snapshot_name(name: str, entity: str, run_ts: dt.datetime, fmt: str) -> str:
    return f"{name}_{entity}_{run_ts.strftime('%Y%m%d_%H%M%S')}.{fmt}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Writes one table as CSV with a header, JSON lines or Parquet; returns the rows written.

    The count reads the committed files back (from Parquet footers when Parquet), so it reports what is on
    storage, not what was planned.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {', '.join(FORMATS)}")
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**TEXT_TIME_OPTIONS).json(path)
    else:
        writer.parquet(path)
    return int(read_table_file(df.sparkSession, path, fmt, df.schema).count())


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, name: str,
                   run_ts: dt.datetime, fmt: str = "parquet") -> DataFrame:
    """Writes every entity under one timestamp; one row per entity with its path and rows written."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {', '.join(FORMATS)}")
    rows = []
    for entity, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{snapshot_name(name, entity, run_ts, fmt)}"
        rows.append((entity, path, write_table(df, path, fmt)))
    return spark.createDataFrame(rows, "entity string, path string, rows bigint")


def read_table_file(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    """Reads one written table back in its format. CSV is read multi-line, so each file is one task."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    if fmt == "json":
        return reader.options(**TEXT_TIME_OPTIONS).json(path)
    return reader.parquet(path)


def list_snapshots(spark: SparkSession, directory: str, entity: str) -> list[tuple[str, str, str]]:
    """(timestamp, format, path) of the complete snapshot directories of ``entity``, via the Hadoop file system.

    Names are matched against the entity itself, so entity names that contain underscores stay unambiguous.
    """
    pattern = re.compile(rf"^.+_{re.escape(entity)}_(\d{{8}}_\d{{6}})\.([A-Za-z]+)$")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(directory)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    if not fs.exists(hpath):
        return out
    for status in fs.listStatus(hpath):
        p = status.getPath()
        m = pattern.match(p.getName())
        if not m or not fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            continue
        out.append((m.group(1), m.group(2).lower(), p.toString()))
    return out


def read_latest(spark: SparkSession, directory: str, entity: str, schema=None) -> DataFrame:
    """Reads the complete snapshot of ``entity`` whose timestamp sorts last; only that one is scanned."""
    found = sorted(list_snapshots(spark, directory, entity))
    if not found:
        raise FileNotFoundError(f"no complete snapshot of {entity} in {directory}")
    _, fmt, path = found[-1]
    return read_table_file(spark, path, fmt, schema)
