"""A table of encoded features that is kept up to date as deliveries of stays and events arrive.

Counts of events add up and the largest lab value is the larger of two, so a delivery's own features are merged
into those known before: no earlier event is read again. The table is cut into buckets of stays. A delivery writes new copies
of the buckets whose stays it touches; all others stay as they are. Each delivery has a folder that names it, and counts once
Spark has marked it as complete, so a delivery that was stopped is taken up again and one that is repeated changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import cut_lineage
from carelake.sources.store import SUCCESS_MARKER, list_dirs, new_run_id, path_exists, table_location

STATE_SCHEMA = "corr_id long, family string, feature string, value double, known boolean, bucket int"
#: Families whose values are the largest seen; those of all others add up.
LARGEST_COUNTS = ["lab", "onehot"]


class FeatureStore:
    """Features of all stays seen so far, those without a stay row included (``known`` is false until it arrives)."""

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, table_location(spark, name), buckets

    def deliveries(self) -> list[tuple[str, str]]:
        """(version, delivery) of everything taken in, in that order."""
        names = [d.split("=", 1)[1].rsplit("@", 1) for d in list_dirs(self.spark, self.root) if d.startswith("v=") and "@" in d]
        return [(v, d) for v, d in names if path_exists(self.spark, f"{self.root}/v={v}@{d}/{SUCCESS_MARKER}")]

    def _newest(self) -> dict[int, str]:
        """Folder that holds the newest copy of each bucket."""
        newest = {}
        for version, delivery in self.deliveries():
            folder = f"{self.root}/v={version}@{delivery}"
            newest |= {int(b.split("=")[1]): f"{folder}/{b}" for b in list_dirs(self.spark, folder) if b.startswith("bucket=")}
        return newest

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        # The bucket is computed again: folders of several versions have no common base.
        rows = self.spark.read.schema(STATE_SCHEMA.rsplit(",", 1)[0]).parquet(*folders.values())
        return rows.withColumn("bucket", self._bucket())

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("corr_id"), F.lit(self.buckets)).cast("int")

    def features(self) -> DataFrame:
        """``corr_id, family, feature, value`` of all stays whose stay row has arrived."""
        return self._read(self._newest()).filter("known").select("corr_id", "family", "feature", "value")

    def take_in(self, delivery: str, events: DataFrame, flags: DataFrame) -> bool:
        """Merge one delivery; false if that was done before.

        ``events`` has the delivery's own features of any stays, ``flags`` the one-hot features of the stay rows in it
        (both ``corr_id, family, feature, value``). ``delivery`` is a name of letters, digits, ``-`` and ``_``.
        """
        if not delivery.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"unusable name of a delivery: {delivery!r}")
        if any(d == delivery for _, d in self.deliveries()):
            return False
        new = cut_lineage(events.withColumn("known", F.lit(False)).unionByName(flags.withColumn("known", F.lit(True))).withColumn("bucket", self._bucket()))
        touched = {r["bucket"] for r in new.select("bucket").distinct().collect()}
        old = self._read({b: f for b, f in self._newest().items() if b in touched})
        stays = new.groupBy("corr_id").agg(F.max("known").alias("arrived"))
        value = F.when(F.col("family").isin(LARGEST_COUNTS), F.max("value")).otherwise(F.sum("value"))
        before = old.join(stays, "corr_id", "left_semi")
        merged = before.unionByName(new).groupBy("corr_id", "family", "feature", "bucket").agg(value.alias("value"))
        known = before.groupBy("corr_id").agg(F.max("known").alias("was_known"))
        merged = (merged.join(stays, "corr_id").join(known, "corr_id", "left")
                  .withColumn("known", F.col("arrived") | F.coalesce("was_known", F.lit(False))))
        rows = reduce(DataFrame.unionByName, [x.select("corr_id", "family", "feature", "value", "known", "bucket")
                                              for x in (merged, old.join(stays, "corr_id", "left_anti"))])
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/v={new_run_id()}@{delivery}")
        return True
