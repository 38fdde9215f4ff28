"""The payment topic: reading it as a stream, and publishing messages to it.

Two kinds of source are supported, chosen by ``source["format"]``:

* ``"kafka"``: a Kafka topic (needs the Kafka connector on the classpath);
  options ``bootstrap_servers``, ``topic`` and ``starting_offsets``
  (default ``"latest"``, so a fresh start skips the backlog).
* ``"parquet"``: a folder of Parquet files holding topic rows (``topic``,
  ``partition``, ``offset``, ``timestamp``, ``timestampType``, ``key``,
  ``value``), for replays and offline runs; option ``glob`` picks files and
  ``max_files_per_trigger`` bounds a micro-batch.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.operators.ingest import JSON_WRITE_OPTIONS
from txsentry.schemas import TOPIC_MESSAGE, TRANSACTION_FIELDS


def read_transaction_stream(spark: SparkSession, source: dict[str, Any]) -> DataFrame:
    """A streaming DataFrame of topic messages with the topic source's columns."""
    kind = source.get("format", "kafka")
    if kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source["bootstrap_servers"])
            .option("subscribe", source.get("topic", "transactions"))
            .option("startingOffsets", source.get("starting_offsets", "latest"))
        )
        if source.get("max_offsets_per_trigger"):
            reader = reader.option("maxOffsetsPerTrigger", str(source["max_offsets_per_trigger"]))
        return reader.load()
    if kind == "parquet":
        reader = spark.readStream.schema(TOPIC_MESSAGE)
        if source.get("glob"):
            reader = reader.option("pathGlobFilter", source["glob"])
        if source.get("max_files_per_trigger"):
            reader = reader.option("maxFilesPerTrigger", str(source["max_files_per_trigger"]))
        return reader.parquet(source["path"])
    raise ValueError(f"unknown topic source format: {kind}")


def table_source(spark: SparkSession, base_dir: str, name: str = "tx_messages") -> dict[str, Any]:
    """A replay source over a stored topic table ``<base>/<name>.parquet``, a file or a folder of files."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return {"format": "parquet", "path": path}
    return {"format": "parquet", "path": base_dir, "glob": f"{name}.parquet"}


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def history_messages(history: DataFrame) -> DataFrame:
    """Stored history rows as keyed topic messages.

    The key is the transaction id's UTF-8 bytes; the value is the seven body
    fields as JSON with the stored decimal amount written as a double, so the
    ingest decoder reads back exactly the stored values.
    """
    body = F.struct(
        *[F.col(f).cast("double").alias(f) if f == "amount" else F.col(f) for f in TRANSACTION_FIELDS]
    )
    return history.select(
        "transaction_id",
        F.col("transaction_id").cast("binary").alias("key"),
        F.to_json(body, JSON_WRITE_OPTIONS).cast("binary").alias("value"),
    )


def publish_messages(messages: DataFrame, target: dict[str, Any]) -> None:
    """Send keyed messages to the topic, or write them as files with one message per line.

    Publishing twice sends every message twice; consumers deduplicate by id.
    """
    kind = target.get("format", "kafka")
    if kind == "kafka":
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target["bootstrap_servers"])
            .option("topic", target.get("topic", "transactions"))
            .save()
        )
        return
    if kind == "files":
        lines = messages.select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
        )
        lines.write.mode(target.get("mode", "errorifexists")).json(target["path"])
        return
    raise ValueError(f"unknown topic target format: {kind}")


def read_published_files(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by ``publish_messages`` to files, as binary key and value."""
    lines = spark.read.schema("key string, value string").json(path)
    return lines.select(
        F.col("key").alias("transaction_id"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


