"""Results of micro-batches that add up to a current table, with snapshots.

Each micro-batch writes its rows into its own ``batch_id=`` partition with dynamic partition overwrite, so a
replayed batch replaces itself. The current table combines all of them by key. Once enough batches pile up, it
is written as a snapshot; readers take the latest snapshot plus the partitions after it (partition pruning), so
a read stays small however long the stream runs. Old partitions are left in place, not deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.sources.literal import literal_rows
from tableworks.sources.parquet import read_if_stored


@dataclass(frozen=True)
class BatchLog:
    """The log ``name`` under ``state_dir``; ``combine`` turns rows of several batches into one row per key."""

    spark: SparkSession
    state_dir: str
    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.state_dir}/{self.name}")
        )

    def follow(self, stream: DataFrame, step: Callable[[DataFrame], DataFrame] = lambda batch: batch,
               output_mode: str = "append") -> None:
        """Write ``step`` of every micro-batch that ``stream`` has to offer now, continuing after the last run."""
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .foreachBatch(lambda batch, batch_id: self.write(step(batch), batch_id))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _snapshot(self) -> tuple[int | None, str | None]:
        """The last batch that the newest finished snapshot covers, and the snapshot's path."""
        finished = read_if_stored(self.spark, f"{self.state_dir}/finished_snapshots")
        found = finished and finished.agg(F.max(F.struct("upto", "path"))).first()[0]
        return found or (None, None)

    def _recent(self, upto: int | None) -> DataFrame | None:
        log = read_if_stored(self.spark, f"{self.state_dir}/{self.name}")
        return log if log is None or upto is None else log.where(F.col("batch_id") > upto)

    def current(self) -> DataFrame:
        """One row per key over all batches so far."""
        upto, path = self._snapshot()
        rows = literal_rows(self.spark, [], self.schema) if path is None else self.spark.read.schema(self.schema).parquet(path)
        recent = self._recent(upto)
        return self.combine(rows if recent is None else rows.unionByName(recent.drop("batch_id")))

    def compact(self, every: int) -> int | None:
        """Write a snapshot once ``every`` batches follow the last one.

        A snapshot counts only once it is recorded as finished; one that a stop left half written is
        ignored, and the next run writes another. Returns the batch the new snapshot covers, or
        ``None`` when none was due.
        """
        recent = self._recent(self._snapshot()[0])
        if recent is None:
            return None
        stats = recent.agg(F.count_distinct("batch_id").alias("n"), F.max("batch_id").alias("top")).first()
        if not stats["n"] or stats["n"] < every:
            return None
        path = f"{self.state_dir}/snapshots/{stats['top']}-{uuid.uuid4().hex[:8]}"
        self.current().write.parquet(path)
        record = literal_rows(self.spark, [(stats["top"], path)], "upto bigint, path string")
        record.write.mode("append").parquet(f"{self.state_dir}/finished_snapshots")
        return stats["top"]
