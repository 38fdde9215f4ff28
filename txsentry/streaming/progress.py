"""The progress of every running stream, in one table.

Spark reports each micro-batch to a listener in the driver: rows, durations and
the size of the state. These numbers are measured anyway, so recording them
needs no counting job. Each report becomes a small file named after its run and
micro-batch, in a folder that the whole cluster shares.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from txsentry.streaming.batches import path_exists, run_until_idle

_REPORT = (
    "query string, query_id string, run_id string, batch_id long, started_at string, "
    "input_rows long, duration_ms long, state_rows long, state_bytes long"
)


class ProgressRecorder(StreamingQueryListener):
    """Writes one report for every micro-batch of every query of the session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ended: set[str] = set()
        self.changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        durations = dict(progress.durationMs)
        if "addBatch" not in durations:
            return  # a report without a micro-batch
        report = {
            # Query names end in a part that is new for each start.
            "query": (progress.name or "").rpartition("-")[0] or progress.name,
            "query_id": str(progress.id),
            "run_id": str(progress.runId),
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "input_rows": progress.numInputRows,
            "duration_ms": durations.get("triggerExecution"),
            "state_rows": sum(s.numRowsTotal for s in progress.stateOperators),
            "state_bytes": sum(s.memoryUsedBytes for s in progress.stateOperators),
        }
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{progress.runId}-{progress.batchId}.json")
        out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
        out.writeBytes(json.dumps(report) + "\n")
        out.close()

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.ended.add(str(event.runId))
            self.changed.notify_all()

    def run_until_idle(self, queries: list[StreamingQuery], timeout_s: float = 60) -> None:
        """Process everything available, stop the queries, and wait until their last reports are written."""
        run_until_idle(queries)
        runs = {str(query.runId) for query in queries}
        with self.changed:
            if not self.changed.wait_for(lambda: runs <= self.ended, timeout_s):
                raise TimeoutError("the last reports of a stream did not arrive")


@contextmanager
def recorded_progress(spark: SparkSession, folder: str) -> Iterator[ProgressRecorder]:
    """Record the progress of all streams of the session while the block runs."""
    recorder = ProgressRecorder(spark, folder)
    spark.streams.addListener(recorder)
    try:
        yield recorder
    finally:
        spark.streams.removeListener(recorder)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stream and micro-batch: rows, duration and state size."""
    reports = spark.read.schema(_REPORT).json(folder) if path_exists(spark, folder) else spark.createDataFrame([], _REPORT)
    return reports.withColumn("started_at", F.to_timestamp("started_at"))
