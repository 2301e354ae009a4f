"""Result tables of streaming jobs: upserts, removed keys, replayed batches and compaction."""

from __future__ import annotations

from carepath.session import scratch_path
from carepath.streaming.snapshots import compact, read_result, upsert


def test_removed_keys_stay_removed_and_replays_change_nothing(spark):
    path = scratch_path(spark, "result")

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k long, v string")

    def current(at=path):
        return sorted(tuple(r) for r in read_result(spark, at, "k").collect())

    assert read_result(spark, path, "k") is None
    upsert(path, 0, "k", rows((1, "a"), (2, "b"), (2, "bb")))
    for _ in range(2):  # the second pass replays the batch after a crash
        upsert(path, 1, "k", rows(), rows((1, "")))
        assert current() == [(2, "b"), (2, "bb")]
    upsert(path, 2, "k", rows((1, "c")))
    assert current() == [(1, "c"), (2, "b"), (2, "bb")]
    # A batch writes its own rows, not the table.
    assert spark.read.parquet(path).where("version = 2").count() == 1

    smaller = scratch_path(spark, "compacted")
    compact(spark, path, "k", smaller)
    assert current(smaller) == current() and spark.read.parquet(smaller).count() == 3
    upsert(smaller, 2, "k", rows((1, "c")))  # the last batch again, now on the copy
    assert current(smaller) == current()
