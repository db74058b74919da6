"""Work that must not grow with the depth of a hierarchy or the age of a table."""

import re

from pyspark.sql.classic.dataframe import DataFrame

from tableworks.operators.merge import same_partitions
from tableworks.operators.relational import ancestors


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    levels = 260
    pairs = ancestors(spark, spark.range(levels).selectExpr("id AS child", "nullif(id - 1, -1) AS parent"))
    assert pairs.count() == levels * (levels - 1) // 2
    assert pairs.where("depth != node - ancestor").count() == 0
    assert len(rounds) <= 11


def test_only_the_batch_dates_are_read(spark, scratch):
    spark.range(100).selectExpr("id", "date_add(date'2025-01-01', int(id % 10)) AS day").write.partitionBy("day").parquet(scratch + "/t")
    new = spark.sql("SELECT date'2025-01-03' AS day UNION ALL SELECT date'2025-03-03' UNION ALL SELECT date'2025-01-03'")
    found = same_partitions(spark.read.parquet(scratch + "/t"), new, "day")
    assert found.count() == 10
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", found._jdf.queryExecution().executedPlan().toString())
    assert "day" in filters[1] and " IN " in filters[1]
