"""Reading a configured list of files and directories of mixed formats, with one report.

All text files of all paths are read and parsed in one pass, each in its own format; a file is the unit of work. What
the paths share costs nothing twice: listing, parsing and counting happen once, and then each path's records become a
table. Malformed records and missing paths are reported and never stop the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.sources import landed
from shopstar.sources.files import FileSpec, file_format, literal_path

REPORT = "path string, files bigint, rows bigint, errors bigint, status string"


def _find(spark: SparkSession, spec: FileSpec) -> list[str] | None:
    """Addresses of the files a path stands for, or None if it does not exist; names with _ or . in front are markers."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(spec.path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    if fs.getFileStatus(path).isFile():
        return [fs.getFileStatus(path).getPath().toString()]
    inside = jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(literal_path(spec.path)), spec.glob)
    return [s.getPath().toString() for s in fs.globStatus(inside) or []
            if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def _address(spark: SparkSession, path: str) -> str:
    """How Spark's hidden metadata column writes the address of a file."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def _text_records(spark: SparkSession, found: list[tuple[int, str]]) -> DataFrame:
    """Records of text files; ``entity`` is the number of the configured path."""
    listing = spark.createDataFrame([(str(i), _address(spark, f)) for i, f in found], "entity string, file_path string")
    contents = (spark.read.text([literal_path(f) for f in sorted({f for _, f in found})], wholetext=True)
                .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("content")))
    return landed.parse_records(contents.join(listing, "file_path"))


def ingest_paths(spark: SparkSession, specs: list[FileSpec], out_dir: str) -> DataFrame:
    """Reads every configured path into a table ``out_dir/<its number, from 0>`` and returns one report row for each.

    A file's format is its extension, unless the spec names one for Parquet: Parquet, JSON lines, or else
    comma-separated text with a header. A path's files make one table: columns go by name, a column that only some files
    have is null elsewhere, and ``source_file`` names the file. Columns are text, except where all files are Parquet.
    Malformed records go to ``out_dir/_quarantine`` with file and raw text. ``status`` is missing, warning (no file
    matches), completed_with_errors or completed.
    """
    found = [_find(spark, spec) for spec in specs]
    texts = [(i, f) for i, files in enumerate(found) for f in files or [] if file_format(f, specs[i].format) != "parquet"]
    counts, columns, records = {}, {}, None
    if texts:
        _text_records(spark, texts).write.mode("errorifexists").parquet(f"{out_dir}/records")
        records = spark.read.parquet(f"{out_dir}/records")
        counts = {int(r["entity"]): (r["rows"], r["errors"]) for r in records.groupBy("entity").agg(
            F.count_if("ok").alias("rows"), F.count_if(~F.col("ok")).alias("errors")).collect()}
        columns = landed.entity_columns(records)
        records.where(~F.col("ok")).select("file_path", "record_no", "raw").write.mode("errorifexists").parquet(
            f"{out_dir}/_quarantine")
    report = []
    for i, (spec, files) in enumerate(zip(specs, found)):
        rows, errors = counts.get(i, (0, 0))
        tables = []
        if str(i) in columns:
            tables.append(records.where((F.col("entity") == str(i)) & F.col("ok")).select(
                *[F.col("record")[c].alias(c) for c in columns[str(i)]], F.col("file_path").alias("source_file")))
        binary = [f for f in files or [] if file_format(f, spec.format) == "parquet"]
        if binary:
            table = spark.read.option("mergeSchema", "true").parquet(*[literal_path(f) for f in binary])
            names = table.columns
            rows += table.count()
            tables.append(table.select(*[F.col(f"`{c}`").cast(T.StringType()).alias(c) if tables else F.col(f"`{c}`") for c in names],
                                       F.col("_metadata.file_path").alias("source_file")))
        if tables:
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).write.mode("errorifexists").parquet(
                f"{out_dir}/{i}")
        status = ("missing" if files is None else "warning" if not files else
                  "completed_with_errors" if errors else "completed")
        report.append((spec.path, len(files or []), rows, errors, status))
    return spark.createDataFrame(report, REPORT)
