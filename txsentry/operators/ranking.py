"""Exact positions, ranks and percentiles without gathering a group into one task.

Spark's exact ``percentile`` aggregate and an unpartitioned ``row_number``
both put a whole group in one task. When one currency or one user holds a
large share of all rows, that task becomes the job. Here the rows are
range-partitioned and sorted across all tasks instead; each row's global
position is its number within its partition plus the sizes of all earlier
partitions (a table with one row per partition). Group starts come from a
grouped minimum, and percentiles read only the few rows at the positions they
need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.runtime import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``_pos``: the 0-based position of every row in ``order`` (which must be total).

    The sorted, numbered rows are checkpointed to the cluster's checkpoint
    folder before positions are derived, so a recomputation after a lost
    executor cannot shift any row's number.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id holds the partition index in its upper bits
    # and the row's number within the partition in the lower 33 bits.
    part = F.shiftright(F.col("_mid"), 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), on="_part")
        .withColumn("_pos", F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_part", "_offset", "_mid")
    )


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, in ``order``."""
    positioned = global_positions(df, [*[F.col(g) for g in groups], *order])
    starts = positioned.groupBy(*groups).agg(F.min("_pos").alias("_start"))
    joined = positioned.join(starts, on=list(groups)) if groups else positioned.withColumn("_start", F.lit(0))
    return joined.withColumn(name, (F.col("_pos") - F.col("_start") + 1).cast("int")).drop("_pos", "_start")


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Per group: percentiles of ``value`` with linear interpolation at position ``p * (n - 1)``.

    Null values are ignored; a group with no values is absent. The rows are
    sorted across all tasks and only those at the needed positions are read back.
    """
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    positioned = global_positions(values, [*[F.col(g) for g in groups], F.col("_v")])
    stats = positioned.groupBy(*groups).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = []
    for i, q in enumerate(quantiles):
        at = F.lit(float(q)) * (F.col("_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(0).alias("side"), (F.col("_start") + F.floor(at)).cast("long").alias("_pos")))
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(1).alias("side"), (F.col("_start") + F.ceil(at)).cast("long").alias("_pos")))
    targets = stats.select(*groups, "_n", F.inline(F.array(*wanted)))
    picked = targets.join(positioned.select("_pos", "_v"), on="_pos")
    aggs = []
    for i, q in enumerate(quantiles):
        lo = F.max(F.when((F.col("q") == i) & (F.col("side") == 0), F.col("_v")))
        hi = F.max(F.when((F.col("q") == i) & (F.col("side") == 1), F.col("_v")))
        at = F.lit(float(q)) * (F.first("_n") - 1)
        between = (F.ceil(at) - at) * lo + (at - F.floor(at)) * hi
        aggs.append(F.when(F.floor(at) == at, lo).otherwise(between).alias(names[i]))
    return picked.groupBy(*groups).agg(*aggs)


def next_in_group(df: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group in ``order`` (null for the last)."""
    return df.withColumn(name, F.lead(value).over(Window.partitionBy(group).orderBy(*order)))
