"""Flagging a stream by rules that may change while it runs."""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txsentry.operators.ingest import decode_transactions
from txsentry.operators.rule_versions import RULE_VERSION, apply_rule_versions, load_rule_versions
from txsentry.runtime import query_name
from txsentry.sources.topic import read_transaction_stream
from txsentry.streaming.batches import read_batches, write_batch

FLAGGED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("fired", T.ArrayType(T.StringType())),
        T.StructField("flagged", T.BooleanType()),
    ]
)


def start_rule_stream(spark: SparkSession, source: dict[str, Any], rule_table: str, root: str):
    """Flag every message of the topic by the rules in force when it arrived.

    ``rule_table`` is a Parquet folder of rule versions. It is read again for
    each micro-batch, so a version added to it applies without a restart. Add a
    version before its start: then a replay gives the same flags.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        session = messages.sparkSession
        versions = load_rule_versions(session.read.schema(RULE_VERSION).parquet(rule_table))
        flagged = apply_rule_versions(decode_transactions(messages), versions)
        write_batch(flagged.select(*FLAGGED.fieldNames()), os.path.join(root, "flagged"), batch_id)

    return (
        read_transaction_stream(spark, source)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "checkpoints", "flagged"))
        .queryName(query_name("flagged"))
        .start()
    )


def read_flagged(spark: SparkSession, root: str) -> DataFrame:
    """Every message flagged so far."""
    return read_batches(spark, os.path.join(root, "flagged"), FLAGGED).drop("batch_id")
