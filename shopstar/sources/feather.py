"""Feather (Arrow IPC) files: a directory of them read in parallel as one table.

Spark has no Feather source, so files are listed and loaded by Spark's ``binaryFile`` source (one row per file) and
decoded by pyarrow inside ``mapInArrow`` on the executors: each file is one task's work, batches flow to the JVM
as Arrow without row conversion, and the driver sees only the schema.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.feather as feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from shopstar.session import ship_package


def _files(spark: SparkSession, directory: str, glob: str) -> DataFrame:
    ship_package(spark)
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(directory)


def _schema_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for content in batch.column("content").to_pylist():
            schema = pa.ipc.open_file(pa.BufferReader(content)).schema if content else None
            texts.append(None if schema is None else schema.serialize().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["schema"])


def infer_schema(spark: SparkSession, directory: str, glob: str = "*.feather") -> T.StructType:
    """The Spark schema of the first Feather file, read from its footer on an executor."""
    row = _files(spark, directory, glob).select("content").limit(1).mapInArrow(_schema_of, "schema binary").first()
    if row is None:
        raise FileNotFoundError(f"no Feather files matching {glob} in {directory}")
    arrow_schema = pa.ipc.read_schema(pa.py_buffer(row["schema"]))
    return from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)


def read_feather(spark: SparkSession, directory: str, schema: T.StructType | None = None,
                 glob: str = "*.feather") -> DataFrame:
    """All Feather files of a directory as one DataFrame; file order does not matter."""
    schema = schema or infer_schema(spark, directory, glob)
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                if not content:
                    continue
                table = feather.read_table(io.BytesIO(content)).select(names)
                yield from table.to_batches()

    return _files(spark, directory, glob).select("content").mapInArrow(decode, schema)
