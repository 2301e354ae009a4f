"""Readers for the hospital tables: declared types, columns chosen by name.

A table ``name`` in a data folder is ``<dir>/<name>.parquet`` (a file or a folder of part files) or
``<dir>/<name>.csv.gz`` / ``<dir>/<name>.csv`` with a header row. CSV is read as text and then cast
by column name, so codes such as ``0389`` keep their leading zero and extra or reordered columns
are ignored. Gzip CSV cannot be split; large tables should be copied to Parquet once
(``load_hosp_tables`` does that).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.schemas import FULL, USED, MissingColumnsError


def _candidates(data_dir: str, table: str) -> list[tuple[str, str]]:
    base = data_dir.rstrip("/") + "/" + table
    return [(base + ".parquet", "parquet"), (base + ".csv.gz", "csv"), (base + ".csv", "csv"),
            (base, "parquet")]


CATALOG_PREFIX = "catalog:"


def read_raw(spark: SparkSession, data_dir: str, table: str, fmt: str | None = None) -> tuple[DataFrame, str, str]:
    """Open a table as stored (all its columns, stored types). Returns (frame, path, format).

    ``data_dir`` may also name a catalog database as ``catalog:<database>``; the table is then
    read by its qualified name ``<database>.<table>``.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        name = f"{data_dir[len(CATALOG_PREFIX):]}.{table}"
        return spark.table(name), name, "table"
    last_error: Exception | None = None
    for path, kind in _candidates(data_dir, table):
        if fmt and kind != fmt:
            continue
        try:
            if kind == "parquet":
                return spark.read.parquet(path), path, kind
            return (spark.read.option("header", True).option("inferSchema", False)
                    .option("mode", "FAILFAST").csv(path)), path, kind
        except AnalysisException as exc:
            last_error = exc
    raise FileNotFoundError(f"no readable source for table '{table}' under {data_dir}") from last_error


def read_source(spark: SparkSession, data_dir: str, table: str, columns: list[str] | None = None,
                fmt: str | None = None) -> DataFrame:
    """Read a table with its declared types, keeping only ``columns`` (default: the used set)."""
    raw, path, _ = read_raw(spark, data_dir, table, fmt)
    return _typed(raw, table, columns, path)


@dataclass
class HospTables:
    """Lazily opened tables of one data folder; each attribute read is a typed, pruned scan."""

    spark: SparkSession
    data_dir: str
    fmt: str | None = None
    overrides: dict[str, str] = field(default_factory=dict)

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        if name in self.overrides:
            raw, path, _ = _read_path(self.spark, self.overrides[name])
            return _typed(raw, name, columns, path)
        return read_source(self.spark, self.data_dir, name, columns, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in USED:
            return self.table(name)
        raise AttributeError(name)


def _read_path(spark: SparkSession, path: str):
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        return spark.read.option("header", True).option("mode", "FAILFAST").csv(path), path, "csv"
    return spark.read.parquet(path), path, "parquet"


def _typed(raw: DataFrame, table: str, columns: list[str] | None, path: str) -> DataFrame:
    wanted = list(columns or USED[table])
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise MissingColumnsError(table, missing, path)
    types = FULL[table]
    return raw.select([F.col(c).cast(types[c]).alias(c) if raw.schema[c].dataType != types[c]
                       else F.col(c) for c in wanted])


def open_tables(spark: SparkSession, data_dir: str, fmt: str | None = None,
                **paths: str) -> HospTables:
    """Open the tables of ``data_dir``; keyword paths override single tables (e.g. ``gem=...``)."""
    return HospTables(spark, data_dir, fmt, dict(paths))
