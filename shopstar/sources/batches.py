"""Tables partitioned by ``batch_id``: writing one batch in place of its earlier load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_batch(rows: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Writes ``rows`` (all of one ``batch_id``) to the table at ``path`` and returns the batch as the table has it.

    The batch replaces an earlier load of itself, also when it now has no rows: a dynamic overwrite would leave the
    old ones, so the batch's partition is then overwritten with an empty file. Other batches stay.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        rows.drop("batch_id").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    else:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(path))
    return spark.read.schema(rows.schema).parquet(path).where(F.col("batch_id") == batch_id)
