"""Lab results are compared by id in parts whose size does not grow with the table."""

from pyspark.sql import functions as F

from carepath.operators import labs


def test_each_result_once_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(labs, "ROWS_PER_PART", 100)
    # Made up: 2,000 results, the first 500 sent twice.
    once = spark.range(2000).select(F.col("id").alias("labevent_id"), (F.col("id") % 7).alias("itemid"))
    got = labs.distinct_lab_events(once.unionByName(once.where("labevent_id < 500")))
    sizes = [r["n"] for r in got.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == got.select("labevent_id").distinct().count() == 2000
    assert max(sizes) < 200
