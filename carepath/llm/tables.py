"""Small helpers shared by the text jobs: table access, Arrow batches and written intermediates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.session import scratch_path

# Bytes of text that a task turns into Python objects at a time.
CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``most`` bytes of text (one longer text stays whole)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def grouped(batches: Iterable[pa.RecordBatch], key: str, least: int) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` into ones of at least ``least`` rows that split no key."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys, start = held.column(key).to_numpy(), 0
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        while (at := np.searchsorted(ends, start + least)) < len(ends):
            yield held.slice(start, ends[at] - start)
            start = ends[at]
        held = held.slice(start)
    if held is not None and held.num_rows:
        yield held
