"""Result tables kept current from ``foreachBatch``: each micro-batch adds only what it changed.

The new rows of all changed keys are written as one ``version`` (the batch id), and readers take every
key's rows of its newest version, so a write costs the same however large the result has grown. A
removed key leaves a marker row. Writing uses dynamic partition overwrite, so a batch replayed after a
restart replaces its own version instead of adding rows. ``compact`` copies the current rows to a new
table once old versions outweigh them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"
REMOVED = "removed"
COMPACTED = -1  # older than any batch, so that a replayed batch leaves the copied rows alone


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_result(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The current rows of a result table kept by ``key``, or None before the first batch."""
    table = read_if_written(spark, path)
    if table is None:
        return None
    newest = table.groupBy(key).agg(F.max(VERSION).alias(VERSION))
    current = table.join(newest, [key, VERSION]).where(~F.col(REMOVED))
    return current.select(*[c for c in table.columns if c not in (VERSION, REMOVED)])


def _write(rows: DataFrame, path: str, version: int) -> None:
    (rows.withColumn(VERSION, F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path))


def upsert(path: str, batch_id: int, key: str, changed: DataFrame, replaced_keys: DataFrame | None = None) -> None:
    """Replace the rows of the keys in ``replaced_keys`` (default: the keys of ``changed``) by ``changed``.

    Keys are not null. A key of ``replaced_keys`` without a row in ``changed`` is removed.
    """
    rows = changed.withColumn(REMOVED, F.lit(False))
    if replaced_keys is not None:
        gone = replaced_keys.select(key).distinct().join(changed.select(key), key, "left_anti")
        rows = rows.unionByName(gone.withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
    _write(rows, path, int(batch_id))


def compact(spark: SparkSession, path: str, key: str, new_path: str) -> None:
    """Copy the current rows to a new table, for the stopped stream to go on with."""
    current = read_result(spark, path, key)
    if current is not None:
        _write(current.withColumn(REMOVED, F.lit(False)), new_path, COMPACTED)
