"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txsentry.runtime import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder of this run and read it back.

    This cuts the lineage: what follows reads files that outlive any executor,
    so a lost executor costs only its own unfinished tasks.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
