"""Return alerts on admissions made up for the test, which arrive in three parts with a restart after each."""

from __future__ import annotations

import datetime as dt
import tempfile

from carepath.streaming import read_result
from carepath.streaming.return_alerts import landing_schema, start_return_alerts


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2150, 1, 1, hour) + dt.timedelta(days=d - 1)


def stay(patient, hadm, admitted, discharged, coded=True, location="HOME"):
    diagnoses = [("E119", 10), ("E119", 10)] if coded else None
    return (patient, hadm, admitted, discharged, None, 0, location, "URGENT", "WHITE", "Medicare", diagnoses)


def test_each_discharge_is_decided_once(spark):
    base = tempfile.mkdtemp(prefix="alerts-")
    parts = [
        [stay(1, 10, day(1), day(5, 20)), stay(2, 20, day(1), day(2)), stay(3, 30, day(1), day(9)),
         stay(3, 31, day(8), day(12), coded=False), stay(4, 40, day(1), day(1)), stay(4, 41, day(1), day(1)),
         stay(5, 50, day(2), day(1)), stay(5, 51, day(3), None), stay(6, 60, day(3), day(4), location="Hospice")],
        [stay(3, 32, day(9), day(10), coded=False), stay(2, 21, day(33), day(34), coded=False)],
        [stay(1, 11, day(35, 23), day(36)), stay(7, 70, day(36), day(40)), stay(8, 80, day(67), day(68))]]
    expected_after = [
        {10: "waiting", 20: "waiting", 30: "waiting", 40: "returned", 41: "returned"},
        {10: "waiting", 20: "expired", 30: "returned", 40: "returned", 41: "returned"},
        {10: "returned", 20: "expired", 30: "returned", 40: "returned", 41: "returned", 11: "expired", 70: "waiting", 80: "waiting"}]
    for part, expected in zip(parts, expected_after):
        spark.createDataFrame(part, landing_schema()).write.mode("append").parquet(f"{base}/landing")
        start_return_alerts(spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/result", state_partitions=2).awaitTermination()
        assert {r.hadm_id: r.outcome for r in read_result(spark, f"{base}/result", "hadm_id").collect()} == expected
    rows = {r.hadm_id: (r.dischtime, r.return_hadm_id, r.decided_at) for r in read_result(spark, f"{base}/result", "hadm_id").collect()}
    assert rows[10] == (day(5, 20), 11, day(35, 23))  # the thirtieth day counts whole
    assert rows[20] == (day(2), None, day(33)) and rows[30] == (day(9), 32, day(9))
    assert rows[40] == (day(1), 41, day(1)) and rows[70] == (day(40), None, None)
    every = spark.read.parquet(f"{base}/result").where("outcome <> 'waiting'").groupBy("hadm_id").count().collect()
    assert len(every) == 6 and all(r["count"] == 1 for r in every)
