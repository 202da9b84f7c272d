"""The state of a stream as whole snapshots, one per micro-batch.

Two folders take turns, so the newest complete snapshot is never touched while the next one is
written, and the store holds two snapshots however long the stream runs. A batch that is repeated
after a failure finds the snapshot of the batch before it and writes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.sources import store as st


class Snapshots:
    """Snapshots under ``path`` with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.schema = schema

    def _complete(self) -> dict[int, str]:
        """Folder of each complete snapshot by its batch."""
        found = {}
        for turn in (0, 1):
            folder = f"{self.path}/turn={turn}"
            if st.is_complete(self.spark, folder):
                found |= {int(n.split("=")[1]): f"{folder}/{n}" for n in st.list_dirs(self.spark, folder)
                          if n.startswith("batch=")}
        return found

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The newest snapshot, or that of the last batch before ``batch_id``; empty if there is none."""
        found = {b: f for b, f in self._complete().items() if batch_id is None or b < batch_id}
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(f"{self.schema}, is_row boolean").parquet(found[max(found)])
                .where("is_row").drop("is_row"))

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the state after a batch and return it."""
        # One more row, so that an empty state leaves its folder too.
        mark = self.spark.range(1).select(F.lit(False).alias("is_row"))
        stored = rows.withColumn("is_row", F.lit(True)).unionByName(mark, allowMissingColumns=True)
        (stored.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite").partitionBy("batch")
         .parquet(f"{self.path}/turn={batch_id % 2}"))
        return self.before(batch_id + 1)
