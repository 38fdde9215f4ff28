"""Per-micro-batch tables: idempotent writes and reads of batch-partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, root: str, batch_id: int, options: dict[str, str] | None = None) -> None:
    """Write one micro-batch's rows as the ``batch_id`` partition of ``root``.

    Dynamic partition overwrite replaces only this batch's partition, and
    Spark's commit protocol makes the partition appear whole or not at all.
    A replayed batch therefore replaces its earlier output.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **(options or {}))
        .partitionBy("batch_id")
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches written under ``root`` (empty when none was written), with ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def last_commit(spark: SparkSession, mark: str) -> int:
    """The last micro-batch that a sink has finished, by its mark; -1 when there is none.

    A mark that was broken off counts as none: the sink then repeats one
    micro-batch, which replaces its own output.
    """
    if not path_exists(spark, mark):
        return -1
    line = spark.read.text(mark).first()
    return int(line[0]) if line and line[0].isdigit() else -1


def mark_commit(spark: SparkSession, mark: str, batch_id: int) -> None:
    """Record that a sink has finished a micro-batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(mark)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    out.writeBytes(str(int(batch_id)))
    out.close()


def latest_per_key(versions: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (an upsert log read as a table)."""
    cols = [c for c in versions.columns if c not in keys]
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return versions.groupBy(*keys).agg(pick.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_until_idle(queries) -> None:
    """Process everything currently available on every query, then stop them all.

    Used for replays and tests; a service instead waits with
    ``spark.streams.awaitAnyTermination()``.
    """
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


SNAPSHOTS = "_snapshots"


def _snapshot_root(root: str) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOTS}"


def newest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest complete snapshot of a batch log: (last batch it covers, folder)."""
    base = _snapshot_root(root)
    if not path_exists(spark, base):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("upto=") or not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        upto = int(name.split("=", 1)[1])
        if best is None or upto > best[0]:
            best = (upto, status.getPath().toString())
    return best


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A batch log as its newest snapshot plus every batch written after it."""
    batches = read_batches(spark, root, schema)
    snap = newest_snapshot(spark, root)
    if snap is None:
        return batches
    upto, folder = snap
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(folder).unionByName(batches.filter(F.col("batch_id") > upto))


def compact_log(
    spark: SparkSession, root: str, schema: T.StructType, keys: list[str], order: list[str], upto: int
) -> str:
    """Snapshot the current row per key of batches up to ``upto`` into a new folder.

    Readers then scan the snapshot and only the batches after it, instead of
    every batch ever written. Nothing is deleted: older batch folders stay
    until a retention policy removes them. Returns the snapshot folder.
    """
    current = latest_per_key(read_log(spark, root, schema).filter(F.col("batch_id") <= upto), keys, order)
    folder = f"{_snapshot_root(root)}/upto={int(upto)}"
    current.write.mode("errorifexists").parquet(folder)
    return folder


def maybe_compact(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    keys: list[str],
    order: list[str],
    batch_id: int,
    every: int | None,
) -> None:
    """Compact a log after every ``every``-th micro-batch (no-op when ``every`` is unset).

    A replayed batch finds its snapshot already written and leaves it.
    """
    if not every or (batch_id + 1) % every:
        return
    snap = newest_snapshot(spark, root)
    if snap is not None and snap[0] >= batch_id:
        return
    compact_log(spark, root, schema, keys, order, batch_id)
