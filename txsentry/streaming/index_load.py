"""Loading a search index from the topic, with a result for every message."""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.functions.ordering import arrival_key
from txsentry.operators.ingest import score_messages
from txsentry.runtime import query_name
from txsentry.sources.search_index import BulkSender, bulk_line, refusal, send_documents
from txsentry.sources.topic import read_transaction_stream
from txsentry.streaming.batches import read_batches, write_batch

WRITE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_index_load(spark: SparkSession, source: dict[str, Any], root: str, sender: BulkSender | None = None):
    """Write every message to the index and record what became of it.

    A refused document is set aside with its reason, and the load goes on. A
    micro-batch that was broken off is sent again and replaces its own records.
    Without a ``sender`` only the checks made before sending apply.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        documents = score_messages(messages).withColumn("reason", refusal())
        if sender is not None:
            documents = send_documents(documents.select(*WRITE.fieldNames(), bulk_line().alias("line")), sender)
        write_batch(documents.select(*WRITE.fieldNames()), os.path.join(root, "index_load"), batch_id)

    return (
        read_transaction_stream(spark, source)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "checkpoints", "index_load"))
        .queryName(query_name("index_load"))
        .start()
    )


def read_load_results(spark: SparkSession, root: str) -> DataFrame:
    """Each message's ``result`` in arrival order: an id's first accepted write created its document, later ones updated it."""
    writes = read_batches(spark, os.path.join(root, "index_load"), WRITE)
    first = writes.filter("reason IS NULL").groupBy("transaction_id").agg(F.min(arrival_key()).alias("first"))
    # Joined by position as well, so that the writes of an id that was sent very often spread over all tasks.
    created = first.select("transaction_id", F.col("first.p").alias("partition"), F.col("first.o").alias("offset"), F.lit(True).alias("created"))
    result = F.when(F.col("reason").isNotNull(), "refused").when(F.col("created"), "created").otherwise("updated")
    joined = writes.join(created, ["transaction_id", "partition", "offset"], "left")
    return joined.select("partition", "offset", "transaction_id", result.alias("result"), "reason")
