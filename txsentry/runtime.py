"""Session helpers: a UTC session for command-line runs and per-run work folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app_name: str = "txsentry", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, streaming state on disk, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables and materialised intermediates go
    there, so that they survive the loss of any executor. On a cluster the
    setting is required. In local mode, where the driver's disk is the
    cluster's disk, a fresh temporary folder is used when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="txsentry-")
    return _LOCAL_FALLBACK[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the checkpoint root when the context has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "txsentry", "rdd-checkpoints"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(checkpoint_root(spark), "txsentry", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Set ``spark.sql.shuffle.partitions`` while a streaming query starts.

    A stateful query fixes its number of state partitions from this setting
    at its first start (later runs keep what the checkpoint recorded), so it
    is sized per query instead of by the session's general default.
    """
    if not n:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(int(n)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core of the cluster."""
    return max(1, int(spark.sparkContext.defaultParallelism))


def query_name(name: str) -> str:
    """A streaming query name unique in the session (two runs of one job may be active at once)."""
    return f"{name}-{uuid.uuid4().hex[:8]}"
