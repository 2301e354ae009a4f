"""Parquet output, and intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.session import scratch_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet folder at ``path``, replacing earlier output there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    This cuts its lineage: later uses, and a lost executor, read the written files, not the sources.
    """
    return read_parquet(df.sparkSession, write_parquet(df, scratch_path(df.sparkSession, name)))
