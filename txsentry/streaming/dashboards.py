"""Partial results of the dashboards, kept up to date as the history grows."""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txsentry.operators.partials import PARTIAL, hourly_partials
from txsentry.runtime import query_name
from txsentry.schemas import HISTORY
from txsentry.streaming.batches import read_batches, write_batch


def update_partials(spark: SparkSession, source: dict[str, Any], root: str) -> DataFrame:
    """Sum up the history files that were added since the last call; return all partial results.

    ``source`` names a Parquet history that grows by new files. The checkpoint
    under ``root`` knows the files already summed up, and a repeated batch
    replaces its own results.
    """
    results = os.path.join(root, "partials")
    reader = spark.readStream.schema(HISTORY)
    if source.get("glob"):
        reader = reader.option("pathGlobFilter", source["glob"])
    query = (
        reader.parquet(source["path"])
        .writeStream.foreachBatch(lambda rows, batch_id: write_batch(hourly_partials(rows), results, batch_id))
        .option("checkpointLocation", os.path.join(root, "checkpoints", "partials"))
        .queryName(query_name("partials"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_batches(spark, results, PARTIAL).drop("batch_id")
