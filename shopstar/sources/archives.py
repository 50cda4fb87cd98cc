"""Zip archives of landed files: expanded into rows tagged with archive and member.

Archives are loaded by Spark's ``binaryFile`` source (one row per archive) and opened with ``zipfile`` inside
``mapInArrow`` on the executors, so archives expand in parallel and no archive passes through the driver. Member
text then goes through the landed-file parser, so CSV and JSON members give the same records as landed files.
"""

from __future__ import annotations

import fnmatch
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import ship_package
from shopstar.sources import landed

MEMBER_SCHEMA = "archive string, member string, member_size bigint, content string, error string"
_MEMBERS = pa.schema([("archive", pa.string()), ("member", pa.string()), ("member_size", pa.int64()), ("content", pa.string()),
                      ("error", pa.string())])
#: Bytes of member texts that are passed on together.
CHUNK_BYTES = 16 << 20


def read_archive_members(spark: SparkSession, path: str, member_glob: str = "*",
                         archive_glob: str = "*.zip") -> DataFrame:
    """One row per archive member matching ``member_glob``: archive path, member name, size and text.

    A member that isn't UTF-8 text or can't be unpacked, and an archive that can't be opened, has no content but an
    ``error``; nothing is altered to make it readable. Members are passed on as they are read, a few at a time.
    """

    def members(archive: str, content: bytes) -> Iterator[dict]:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as file:
                for info in file.infolist():
                    if info.is_dir() or not fnmatch.fnmatch(info.filename, member_glob):
                        continue
                    row = {"archive": archive, "member": info.filename, "member_size": info.file_size}
                    try:
                        yield {**row, "content": file.read(info).decode("utf-8")}
                    except (UnicodeDecodeError, zipfile.BadZipFile, zlib.error, RuntimeError, NotImplementedError) as error:
                        yield {**row, "error": f"{type(error).__name__}: {error}"}
        except zipfile.BadZipFile as error:
            yield {"archive": archive, "error": f"BadZipFile: {error}"}

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                for row in members(archive.as_py(), content.as_py()):
                    rows.append(row)
                    size += row.get("member_size") or 0
                    if size > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _MEMBERS)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _MEMBERS)

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", archive_glob).load(path)
    return files.select("path", "content").mapInArrow(expand, MEMBER_SCHEMA)


def entity_of(member: F.Column) -> F.Column:
    """The entity a snapshot member holds, from its ``<name>_<entity>_<yyyyMMdd_HHmmss>.<ext>`` name."""
    base = F.regexp_extract(member, r"([^/]+)$", 1)
    return F.regexp_extract(base, r"^[^_]+_(.+)_\d{8}_\d{6}\.[^.]+$", 1)


def read_archives(spark: SparkSession, path: str, member_glob: str = "*", archive_glob: str = "*.zip") -> DataFrame:
    """Records of every matching member, tagged with archive and member name.

    A member or archive that could not be read is one record that is not ``ok``, with the error as its ``raw`` text.
    """
    members = read_archive_members(spark, path, member_glob, archive_glob)
    files = members.where("error IS NULL").select(F.concat_ws("!", "archive", "member").alias("file_path"),
                           F.col("member").alias("file_name"), entity_of(F.col("member")).alias("entity"),
                           "content")
    records = landed.parse_records(files)
    failed = members.where("error IS NOT NULL").select("archive", "member", entity_of(F.col("member")).alias("entity"),
                                                       F.lit(False).alias("ok"), F.col("error").alias("raw"))
    return records.select(
        F.split("file_path", "!").getItem(0).alias("archive"),
        F.element_at(F.split("file_path", "!"), -1).alias("member"),
        "entity", "record_no", "ok", "record", "raw").unionByName(failed, allowMissingColumns=True)
