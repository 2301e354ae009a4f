"""Last HbA1c, glucose and creatinine per cohort stay, kept current while lab results stream in.

Lab rows arrive as files (oldest first). Each micro-batch keeps candidate rows of the fixed
cohort (key analyte, a value, charted at or before discharge) and folds them into Spark's
checkpointed aggregation state: per stay and analyte the maximum of (charttime, valuenum). A late
row charted earlier than one already seen cannot win; a late row that is the latest does; a
re-sent row changes nothing because the maximum is idempotent. Each batch emits only the stays
whose aggregate changed (update mode) and upserts them into the result table by hadm_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepath.functions.concepts import LAST_LAB_ANALYTES
from carepath.operators.labs import all_item_ids, analyte_of
from carepath.sources.schemas import FULL, declared_schema
from carepath.streaming.snapshots import upsert


def lab_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of lab result files under ``landing_dir`` with the declared labevents schema."""
    schema = declared_schema("labevents", list(FULL["labevents"]))
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def last_lab_aggregate(labs: DataFrame, cohort_df: DataFrame,
                       analytes: dict[str, list[int]] | None = None) -> DataFrame:
    """Per stay: the latest (charttime, valuenum) per analyte; works on batch or stream input."""
    analytes = analytes or LAST_LAB_ANALYTES
    cand = (labs.where(F.col("itemid").isin(all_item_ids(analytes)) & F.col("valuenum").isNotNull()
                       & F.col("hadm_id").isNotNull())
            .select("hadm_id", analyte_of(analytes).alias("analyte"), "charttime", "valuenum")
            .join(cohort_df.where(F.col("dischtime").isNotNull()).select("hadm_id", "dischtime"), "hadm_id")
            .where(F.col("charttime") <= F.col("dischtime")))
    return cand.groupBy("hadm_id").agg(*[
        F.max(F.when(F.col("analyte") == a, F.struct("charttime", "valuenum"))).alias(a) for a in analytes])


def values_of(agg: DataFrame, analytes: dict[str, list[int]] | None = None) -> DataFrame:
    analytes = analytes or LAST_LAB_ANALYTES
    return agg.select("hadm_id", *[F.col(f"{a}.valuenum").alias(f"{a}_last") for a in analytes])


def start_last_lab_stream(spark: SparkSession, landing_dir: str, cohort_df: DataFrame,
                          checkpoint_dir: str, result_dir: str, available_now: bool = True,
                          max_files_per_trigger: int = 1, state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream; progress and aggregation state live in ``checkpoint_dir``.

    ``cohort_df`` needs hadm_id and dischtime. It is joined to every micro-batch, so pass a
    written table (for example the cohort Parquet written by the cohort job), not a plan that
    would be recomputed per batch. ``state_partitions`` sizes the aggregation state on the first
    start (about one part per core of the streaming job is a good start).
    """
    agg = last_lab_aggregate(lab_stream(spark, landing_dir, max_files_per_trigger), cohort_df)

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert(result_dir, batch_id, "hadm_id", values_of(batch))

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_with_state_partitions(spark, writer, state_partitions)


def start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose aggregation state is split into ``state_partitions`` parts.

    Spark fixes the number of state partitions when a query first starts (from the session's
    shuffle partition setting) and keeps it in the checkpoint; it is set only for the start call.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
