"""Files on storage: CSV, JSON and Parquet readers, mixed-format reads over files and directories, and a per-file
ingest report.

These use Spark's own file sources, so files split across tasks (CSV only when not multi-line), columns are pruned
and filters pushed into Parquet. The source path of every row comes from the hidden ``_metadata.file_path`` column.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options understood here, in the names a pandas user would pass, and their Spark equivalents.
CSV_OPTION_NAMES = {"sep": "sep", "delimiter": "sep", "encoding": "encoding", "header": "header",
                    "quotechar": "quote", "escapechar": "escape", "na_values": "nullValue",
                    "multiline": "multiLine", "comment": "comment", "date_format": "timestampNTZFormat"}
CORRUPT = "_corrupt_record"
REPORT_SCHEMA = "source_file string, size_bytes bigint, rows bigint, errors bigint, status string"


def _csv_options(options: dict) -> dict:
    unknown = set(options) - set(CSV_OPTION_NAMES)
    if unknown:
        raise ValueError(f"unknown CSV options: {', '.join(sorted(unknown))}")
    out = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    for name, value in options.items():
        out[CSV_OPTION_NAMES[name]] = str(value).lower() if isinstance(value, bool) else str(value)
    return out


def read_csv(spark: SparkSession, paths, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Delimited text with a header; quotes are doubled inside quoted fields. ``multiline=True`` allows quoted
    newlines at the cost of one task per file. Without a schema every column is text (no inference pass)."""
    reader = spark.read.options(**_csv_options(options))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def read_json(spark: SparkSession, paths, schema: T.StructType | str | None = None, lines: bool = True) -> DataFrame:
    """JSON lines, or (``lines=False``) files that each hold one array of records."""
    reader = spark.read.option("multiLine", str(not lines).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_parquet(spark: SparkSession, paths, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    return df.select(*columns) if columns else df


def file_format(path: str, configured: str | None = None) -> str:
    """The configured format, else the lower-cased extension; ``txt`` and anything unknown read as CSV."""
    fmt = (configured or os.path.splitext(path)[1].lstrip(".")).lower()
    if fmt in ("json", "jsonl", "ndjson"):
        return "json"
    if fmt in ("parquet", "pq"):
        return "parquet"
    return "csv"


@dataclass
class FileSpec:
    """One file or directory to read, with its own format and options."""
    path: str
    format: str | None = None
    glob: str = "*.*"
    options: dict = field(default_factory=dict)


def _read(spark: SparkSession, paths: str | list[str], fmt: str, options: dict) -> DataFrame:
    if fmt == "parquet":
        df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    elif fmt == "json":
        df = read_json(spark, paths, lines=options.get("lines", True))
    else:
        df = read_csv(spark, paths, **options)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def literal_path(path: str) -> str:
    """``path`` for readers that take some characters as patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _read_directory(spark: SparkSession, spec: FileSpec) -> list[DataFrame]:
    by_format: dict[str, list[str]] = {}
    for path, _ in _matching_files(spark, spec.path, spec.glob):
        if not os.path.basename(path).startswith(("_", ".")):
            by_format.setdefault(file_format(path, spec.format), []).append(literal_path(path))
    return [_read(spark, paths, fmt, {k: v for k, v in spec.options.items() if (k == "lines") == (fmt == "json")})
            for fmt, paths in by_format.items()]


def read_files(spark: SparkSession, files: list[FileSpec] = (), directories: list[FileSpec] = ()) -> DataFrame:
    """Explicit files and directory globs as one table, columns unioned by name, with each row's ``source_file``.

    Each file of a directory is read by its own extension, unless the spec names a format. Files whose names start
    with ``_`` or ``.`` are markers and are left out. When nothing matches at all, ``ValueError`` is raised.
    """
    frames = [_read(spark, s.path, file_format(s.path, s.format), s.options) for s in files]
    frames += [frame for s in directories for frame in _read_directory(spark, s)]
    if not frames:
        raise ValueError("nothing to read")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _matching_files(spark: SparkSession, path: str, glob: str) -> list[tuple[str, int]]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, glob)) or []
    return [(st.getPath().toString(), int(st.getLen())) for st in statuses if st.isFile()]


def _exists(spark: SparkSession, path: str) -> bool:
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(base)


def list_files(spark: SparkSession, path: str, glob: str = "*.*") -> DataFrame:
    """Paths and sizes of the matching files, empty ones included, from the file system's listing.

    Only names and sizes are listed (no contents), the same metadata Spark's file index gathers on the driver.
    """
    return spark.createDataFrame(_matching_files(spark, path, glob), "source_file string, size_bytes bigint")


def ingest_report(spark: SparkSession, spec: FileSpec, schema: T.StructType | str, out_dir: str) -> DataFrame:
    """Reads every matching file into ``out_dir/records`` and returns rows and malformed records per file.

    Records are parsed in PERMISSIVE mode with a corrupt-record column and written once, with their source file;
    the report is computed from that copy (Spark does not count corrupt records straight off a raw file scan). Counts
    are joined to the directory listing, so empty files still get their row; a bad file does not stop the run. A path
    that does not exist gives one row with status ``missing``, and no records are written.
    """
    if not _exists(spark, spec.path):
        return spark.createDataFrame([(spec.path, None, 0, 0, "missing")], REPORT_SCHEMA)
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.read.schema(with_corrupt).option("columnNameOfCorruptRecord", CORRUPT).option("mode", "PERMISSIVE")
    by_format: dict[str, list[str]] = {}
    for path, _ in _matching_files(spark, spec.path, spec.glob):
        by_format.setdefault(file_format(path, spec.format), []).append(literal_path(path))
    frames = [spark.createDataFrame([], with_corrupt).withColumn("source_file", F.lit(""))]
    for fmt, paths in by_format.items():
        if fmt == "parquet":
            frame = spark.read.schema(schema).parquet(*paths).withColumn(CORRUPT, F.lit(None).cast("string"))
        else:
            frame = reader.json(paths) if fmt == "json" else reader.options(**_csv_options(spec.options)).csv(paths)
        frames.append(frame.withColumn("source_file", F.col("_metadata.file_path")))
    reduce(DataFrame.unionByName, frames).write.mode("errorifexists").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    counts = records.groupBy("source_file").agg(F.count_if(F.col(CORRUPT).isNull()).alias("rows"),
                                                F.count_if(F.col(CORRUPT).isNotNull()).alias("errors"))
    listing = list_files(spark, spec.path, spec.glob)
    report = listing.join(counts, "source_file", "left").select(
        "source_file", "size_bytes", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"))
    return report.withColumn("status", F.when(F.col("size_bytes") == 0, F.lit("empty"))
                             .when(F.col("errors") > 0, F.lit("with_errors")).otherwise(F.lit("ok")))


def run_status(report: DataFrame) -> str:
    """completed, completed_with_errors, or warning when no file matched or the path is missing."""
    row = report.agg(F.count_if(F.col("status") != "missing").alias("n"), F.count_if(F.col("errors") > 0).alias("bad")).first()
    if not row["n"]:
        return "warning"
    return "completed_with_errors" if row["bad"] else "completed"
