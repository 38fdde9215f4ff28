"""Reading the monitoring tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txsentry import schemas

# Declared schema of each table; files are read with it and never inferred.
TABLE_SCHEMAS = {
    "tx_messages": schemas.TOPIC_MESSAGE,
    "tx_history": schemas.HISTORY,
    "index_log": schemas.INDEX_LOG,
    "webhook_attempts": schemas.WEBHOOK_ATTEMPT,
    "rule_defs": schemas.RULE_DEF,
    "fraud_outcomes": schemas.FRAUD_OUTCOME,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a base folder: ``<base>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table as a DataFrame, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
