"""Alerts on cohort discharges while admissions arrive: the patient came back in time, or the time ran out.

Admissions arrive in order of their admit time, each with its diagnoses. Spark keeps every patient's
undecided discharges as checkpointed state. A further admission of the patient decides them, or else a timer
that runs out as soon as any admission past the last day has been seen. Decided discharges leave the state,
so each is reported once, and the state holds only the discharges of about a month.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from carepath.functions.codes import diabetes_code_rule
from carepath.functions.time import from_micros, to_micros
from carepath.operators.cohort import ADMISSION_COLUMNS, DEFAULT_HORIZON_DAYS, death_or_expire, excluded_location
from carepath.sources.schemas import declared_schema
from carepath.streaming.last_labs import start_with_state_partitions
from carepath.streaming.snapshots import upsert

DAY = 86_400_000_000  # microseconds
LATENESS_MS = 60_000  # admissions may arrive out of order by so much
OUTCOMES = ("hadm_id long, subject_id long, discharged long, outcome string, return_hadm_id long, decided long")


def landing_schema() -> StructType:
    """Admission columns, and the stay's diagnoses as an array of code and version."""
    diagnoses = ArrayType(declared_schema("diagnoses_icd", ["icd_code", "icd_version"]))
    return StructType([*declared_schema("admissions", ADMISSION_COLUMNS).fields, StructField("diagnoses", diagnoses)])


def decide(patient: int, admissions: list[tuple[int, int]], open_stays: list[tuple[int, int]], seen_until: int,
           horizon_days: int) -> tuple[list[tuple], list[tuple[int, int]]]:
    """Outcomes of a patient's open discharges, and those that stay open.

    ``admissions`` are new ones as (admit time, stay) in order, ``open_stays`` are (stay, discharge time), and
    ``seen_until`` is the latest admit time seen from any patient; all times are in microseconds.
    """
    decided, waiting = [], []
    for stay, discharged in open_stays:
        last = (discharged // DAY + horizon_days + 1) * DAY
        back = next(((time, other) for time, other in admissions if time >= discharged and other != stay), None)
        if back and back[0] < last:
            decided.append((stay, patient, discharged, "returned", back[1], back[0]))
        elif back or seen_until >= last:
            decided.append((stay, patient, discharged, "expired", None, last))
        else:
            waiting.append((stay, discharged))
    return decided, waiting


def return_outcomes(arriving: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Stream of outcomes: each cohort discharge as 'waiting' when it arrives, then once as decided."""
    coded = F.exists("diagnoses", lambda d: diabetes_code_rule(d["icd_code"], d["icd_version"]))
    followed = F.coalesce(coded & ~death_or_expire() & ~excluded_location() & (F.col("dischtime") >= F.col("admittime")), F.lit(False))
    rows = arriving.select("subject_id", "hadm_id", to_micros("admittime").alias("admitted"),
                           to_micros("dischtime").alias("discharged"), followed.alias("followed"))
    rows = rows.withColumn("arrived", F.timestamp_micros("admitted")).withWatermark("arrived", f"{LATENESS_MS} milliseconds")

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get)) if state.exists else []
        new, admissions = [], []
        if not state.hasTimedOut:
            for frame in frames:
                admissions += zip(frame["admitted"].tolist(), frame["hadm_id"].tolist())
                own = frame[frame["followed"]]
                new += zip(own["hadm_id"].tolist(), own["discharged"].astype("int64").tolist())
        seen_until = (state.getCurrentWatermarkMs() + LATENESS_MS) * 1000
        rows, waiting = decide(key[0], sorted(admissions), known + new, seen_until, horizon_days)
        if waiting:
            state.update(tuple(map(list, zip(*waiting))))
            next_end = min(discharged // DAY + horizon_days + 1 for _, discharged in waiting) * DAY
            # A timer runs out when the watermark has passed it.
            state.setTimeoutTimestamp(next_end // 1000 - LATENESS_MS - 1)
        elif state.exists:
            state.remove()
        fresh = set(new)
        rows += [(stay, key[0], discharged, "waiting", None, None) for stay, discharged in waiting if (stay, discharged) in fresh]
        frame = pd.DataFrame(rows, columns=["hadm_id", "subject_id", "discharged", "outcome", "return_hadm_id", "decided"])
        yield frame.astype({"return_hadm_id": "Int64", "decided": "Int64"})

    outcomes = rows.groupBy("subject_id").applyInPandasWithState(
        update, OUTCOMES, "stays array<long>, discharged array<long>", "update", GroupStateTimeout.EventTimeTimeout)
    return outcomes.select("hadm_id", "subject_id", from_micros("discharged").alias("dischtime"), "outcome",
                           "return_hadm_id", from_micros("decided").alias("decided_at"))


def start_return_alerts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, result_dir: str,
                        horizon_days: int = DEFAULT_HORIZON_DAYS, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Follow the admissions that land in ``landing_dir`` and keep the outcome of every discharge in ``result_dir``.

    Rows of ``result_dir`` are kept by ``hadm_id``. A batch replayed after a restart replaces its own rows,
    so no outcome is reported twice.
    """
    outcomes = return_outcomes(spark.readStream.schema(landing_schema()).parquet(landing_dir), horizon_days)
    writer = (outcomes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: upsert(result_dir, batch_id, "hadm_id", batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_with_state_partitions(spark, writer, state_partitions)
