"""The labelled diabetic cohort, maintained while admissions and diagnoses stream in.

Both sources are read as file streams and joined into one stream of arrivals, so a single query with one
checkpoint sees them. Spark keeps each patient's stays, and which of them have a diabetes code, as
checkpointed state. A micro-batch reads and writes the state of the patients in it, nothing that arrived
before, and adds only the cohort rows that it changed to the result.

A stay enters once a matching diagnosis arrives, whichever came first, and the label of the stay before it
changes with it. An admission that arrives again replaces its earlier version, so a corrected discharge can
also take a stay out of the cohort.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carepath.functions.codes import diabetes_code_rule
from carepath.functions.time import from_micros, to_micros
from carepath.operators import cohort as cohort_ops
from carepath.sources.schemas import FULL, declared_schema
from carepath.streaming.last_labs import start_with_state_partitions
from carepath.streaming.snapshots import upsert

DETAILS = ["admitted", "discharged", "admission_type", "race", "insurance"]
UNKNOWN = 2 ** 62  # stands for a missing time, which sorts last
STATE = ("coded array<long>, stays array<long>, admitted array<long>, discharged array<long>, "
         "admission_type array<string>, race array<string>, insurance array<string>")
CHANGES = ("subject_id long, hadm_id long, kept boolean, admitted long, discharged long, admission_type string, "
           "race string, insurance string, next_admitted long")


def arrivals(spark: SparkSession, admissions_dir: str, diagnoses_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Admissions, and diagnoses with a diabetes code, as one stream.

    ``eligible`` tells whether an admission may be in the cohort; it is NULL for diagnoses.
    """
    def source(table: str, path: str) -> DataFrame:
        rows = (spark.readStream.schema(declared_schema(table, list(FULL[table])))
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))
        return rows.where("subject_id IS NOT NULL AND hadm_id IS NOT NULL")

    def micros(time: str):
        return F.coalesce(to_micros(time), F.lit(UNKNOWN))
    admissions = source("admissions", admissions_dir).select(
        "subject_id", "hadm_id", (~cohort_ops.death_or_expire() & ~cohort_ops.excluded_location()).alias("eligible"),
        micros("admittime").alias("admitted"), micros("dischtime").alias("discharged"), "admission_type", "race", "insurance")
    coded = source("diagnoses_icd", diagnoses_dir).where(diabetes_code_rule("icd_code", "icd_version")).select(
        "subject_id", "hadm_id", F.lit(None).cast("boolean").alias("eligible"),
        *[F.lit(UNKNOWN).alias(c) for c in DETAILS[:2]], *[F.lit(None).cast("string").alias(c) for c in DETAILS[2:]])
    return admissions.unionByName(coded)


def cohort_rows(stays: dict[int, tuple], coded: set[int]) -> dict[int, tuple]:
    """Details of each stay with a diabetes code, and the admit time of the next such stay."""
    order = sorted(coded & stays.keys(), key=lambda stay: (stays[stay][0], stay))
    following = [stays[stay][0] for stay in order[1:]] + [UNKNOWN]
    return {stay: (*stays[stay], admitted) for stay, admitted in zip(order, following)}


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    coded, stays = set(), {}
    if state.exists:
        known, ids, *details = state.get
        coded, stays = set(known), dict(zip(ids, zip(*details)))
    before = cohort_rows(stays, coded)
    for frame in frames:
        columns = [frame[c].tolist() for c in ["hadm_id", "eligible", *DETAILS]]
        for stay, eligible, *details in zip(*columns):
            if eligible is None:
                coded.add(stay)
            elif eligible:
                stays[stay] = tuple(details)
            else:
                stays.pop(stay, None)
    state.update((sorted(coded), list(stays), *([d[k] for d in stays.values()] for k in range(len(DETAILS)))))
    after = cohort_rows(stays, coded)
    rows = [(key[0], stay, True, *row) for stay, row in after.items() if before.get(stay) != row]
    rows += [(key[0], stay, False, *before[stay]) for stay in before.keys() - after.keys()]
    yield pd.DataFrame(rows, columns=["subject_id", "hadm_id", "kept", *DETAILS, "next_admitted"])


def cohort_changes(arriving: DataFrame) -> DataFrame:
    """Stream of changed cohort stays; ``kept`` is false for one that left the cohort."""
    return arriving.groupBy("subject_id").applyInPandasWithState(
        _update, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def publish(changes: DataFrame, batch_id: int, result_dir: str) -> None:
    """Write one micro-batch of changes, labelled as in the batch job, to the result kept by ``hadm_id``."""
    changes = changes.persist()  # read for the rows and for the keys that they replace
    try:
        times = {"admittime": "admitted", "dischtime": "discharged", "next_admittime": "next_admitted"}
        rows = changes.where("kept").withColumns(
            {name: F.when(F.col(c) != UNKNOWN, from_micros(c)) for name, c in times.items()})
        upsert(result_dir, batch_id, "hadm_id", cohort_ops.label_cohort(rows), replaced_keys=changes)
    finally:
        changes.unpersist()


def start_cohort_stream(spark: SparkSession, admissions_dir: str, diagnoses_dir: str, checkpoint_dir: str,
                        result_dir: str, available_now: bool = True, max_files_per_trigger: int = 1,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream; source progress and the patients' stays live in ``checkpoint_dir``.

    Read the result with ``read_result(spark, result_dir, "hadm_id")``. ``state_partitions`` sizes the state on
    the first start.
    """
    changes = cohort_changes(arrivals(spark, admissions_dir, diagnoses_dir, max_files_per_trigger))
    writer = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: publish(batch, batch_id, result_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_with_state_partitions(spark, writer, state_partitions)
