"""Running a streaming aggregate into an upsert sink table, exactly once.

Every micro-batch's updated rows are written with ``foreachBatch`` into a changelog table partitioned by the
batch id, using dynamic partition overwrite: a batch replayed after a failure overwrites its own partition, so the
sink never double-counts, and the checkpoint makes a stopped stream resume where it left off. The current table is
the latest changelog row per key, one ``max_by`` aggregate; compaction can rewrite the changelog at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch_id"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state (seen keys, running aggregates) in RocksDB on local disk instead of the JVM heap.

    The state of a de-duplicating stream grows with the number of distinct keys, so it must not live on the heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def changelog_writer(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(sink_path))
    return write


def run_until_caught_up(aggregate: DataFrame, sink_path: str, checkpoint: str, name: str | None = None) -> None:
    """Processes everything available now, then stops; rerunning picks up only new input."""
    writer = (aggregate.writeStream.outputMode("update").foreachBatch(changelog_writer(sink_path))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def current_table(spark: SparkSession, sink_path: str, keys: Sequence[str], schema) -> DataFrame:
    """The sink's current rows: the latest changelog row of each key."""
    try:
        log = spark.read.parquet(sink_path)
    except AnalysisException as error:  # nothing has been written yet: an empty table with the output schema
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    cols = [c for c in log.columns if c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
