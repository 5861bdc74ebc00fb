"""Positions and running totals over many partitions."""

from pyspark.sql import functions as F

from carelake.operators.ranking import running_totals


def test_positions_are_complete_on_many_rows_with_carried_columns(spark):
    rows = spark.range(300_000).select(
        "id", (F.col("id") % 3).alias("site"), F.xxhash64("id").alias("score"), F.md5(F.col("id").cast("string")).alias("carried"),
        F.lit(2).alias("weight"))
    ranked = running_totals(rows, ["score", "id"], ["weight"], ["site"], group_totals=True)
    wrong = ranked.filter((F.col("cum_weight") != 2 * F.col("position")) | (F.col("group_rows") != 100_000))
    assert wrong.count() == 0
    found = ranked.groupBy("site").agg(F.countDistinct("position").alias("n"), F.min("position").alias("low"),
                                       F.max("position").alias("high")).collect()
    assert {tuple(r)[1:] for r in found} == {(100_000, 1, 100_000)} and len(found) == 3
