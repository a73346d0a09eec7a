"""Helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give a stage at least one partition per core.

    Large inputs already arrive in many scan partitions and pass through unchanged; a small
    input read from a single file would otherwise do all of its work in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
