"""Repeatable training splits, shards and oversampling.

"Shuffled" means ordered by md5('seed:key') and then by the key: repeatable,
independent of partitioning and of the engine. Positions inside a hospital
come from the distributed running totals of :mod:`carelake.operators.ranking`,
so a hospital holding a large share of all stays is spread over many tasks.
Split sizes are exact; which rows land where depends only on the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.ranking import running_totals, shuffle_key


def _cut_labels(position, n, f: float):
    """'train' up to floor(f n), 'val' up to floor((1 - (1 - f) / 2) n), else 'test'."""
    train_end = F.floor(n.cast("double") * F.lit(float(f)))
    val_end = F.floor(n.cast("double") * F.lit(1.0 - 0.5 * (1.0 - float(f))))
    return (F.when(position <= train_end, F.lit("train"))
            .when(position <= val_end, F.lit("val")).otherwise(F.lit("test")))


def split_by_site(df: DataFrame, key: str = "corr_id", site: str = "hospital_id", f: float = 0.7,
                  seed: int = 42) -> DataFrame:
    """Within each site, cut shuffled rows into train, val and test."""
    keyed = df.withColumn("_h", shuffle_key(key, seed))
    ranked = running_totals(keyed, ["_h", key], group_cols=[site], group_totals=True)
    return ranked.withColumn("split", _cut_labels(F.col("position"), F.col("group_rows"), f)).drop(
        "_h", "position", "group_rows")


def split_patients_by_site(stays: DataFrame, f: float = 0.7, seed: int = 42) -> DataFrame:
    """Split patients per site; every stay takes its patient's split.

    A patient belongs to the site of their lowest stay id, even when some of
    their stays are at another site.
    """
    patients = stays.groupBy("patient_id").agg(
        F.min(F.struct("corr_id", "hospital_id"))["hospital_id"].alias("_site"))
    split = split_by_site(patients, key="patient_id", site="_site", f=f, seed=seed).select("patient_id", "split")
    return stays.join(split, "patient_id")


def stratified_halves(df: DataFrame, label: str, site: str = "hospital_id", key: str = "corr_id",
                      seed: int = 87) -> DataFrame:
    """Halve each site's rows into 'val' (even positions) and 'test' (odd).

    Rows are ordered by label, then shuffled, so each class splits evenly; a
    site where a class has a single row is ordered by the shuffle alone.
    """
    classes = df.groupBy(site).agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                   F.count_if(F.col(label) != 1).alias("_neg"))
    strat = classes.select(site, ((F.col("_pos") != 1) & (F.col("_neg") != 1)).alias("_strat"))
    keyed = (df.join(strat, site, "left")
             .withColumn("_k", F.when(F.col("_strat"), F.col(label)).otherwise(F.lit(0)))
             .withColumn("_h", shuffle_key(key, seed)))
    ranked = running_totals(keyed, ["_k", "_h", key], group_cols=[site])
    split = F.when((F.col("position") - 1) % 2 == 0, F.lit("val")).otherwise(F.lit("test"))
    return ranked.withColumn("split", split).drop("_strat", "_k", "_h", "position")


def leave_site_out(df: DataFrame, held_out: int, label: str, site: str = "hospital_id", key: str = "corr_id",
                   seed: int = 87) -> DataFrame:
    """Other sites 'train'; the held-out site halved into 'val' and 'test' by label."""
    train = df.filter(~F.col(site).eqNullSafe(held_out)).withColumn("split", F.lit("train"))
    held = stratified_halves(df.filter(F.col(site).eqNullSafe(held_out)), label, site, key, seed)
    return train.unionByName(held)


def holdout_split(df: DataFrame, key: str = "patient_id", f: float = 0.8, seed: int = 42) -> DataFrame:
    """One global split: the first floor(f P) shuffled keys 'train', the rest 'test'."""
    keys = df.select(key).distinct().withColumn("_h", shuffle_key(key, seed))
    ranked = running_totals(keys, ["_h", key], group_totals=True)
    split = F.when(F.col("position") <= F.floor(F.col("group_rows").cast("double") * F.lit(float(f))),
                   F.lit("train")).otherwise(F.lit("test"))
    return df.join(ranked.select(key, split.alias("split")), key)


def equal_shards(df: DataFrame, k: int = 10, key: str = "corr_id", seed: int = 42) -> DataFrame:
    """Deal shuffled rows into ``k`` shards of floor(n / k); the rest get none."""
    keyed = df.withColumn("_h", shuffle_key(key, seed))
    ranked = running_totals(keyed, ["_h", key], group_totals=True)
    size = F.floor(F.col("group_rows") / k)
    shard = F.floor((F.col("position") - 1) / size).cast("int")
    return (ranked.filter((size > 0) & (F.col("position") <= size * k))
            .withColumn("shard", shard).drop("_h", "position", "group_rows"))


def oversample_positives(df: DataFrame, label: str, key: str = "corr_id", seed: int = 42) -> DataFrame:
    """Original rows (copy 0) plus d = floor(n/2) - p positive copies (1..d).

    Copies are drawn with replacement: copy c takes the positive at
    md5-derived index (seed, c) mod p. Only the counts n and p reach the
    driver; the draws are generated and joined on the executors.
    """
    spark = df.sparkSession
    n, p = df.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1)).first()
    d = n // 2 - p
    base = df.withColumn("copy", F.lit(0))
    if p == 0 or d <= 0:
        return base
    positives = df.filter(F.col(label) == 1).withColumn("_h", shuffle_key(key, seed))
    ranked = running_totals(positives, ["_h", key]).withColumn("_idx", F.col("position") - 1).drop("_h", "position")
    draws = spark.range(1, d + 1).select(
        F.col("id").cast("int").alias("copy"),
        F.pmod(F.conv(F.substring(shuffle_key(F.col("id"), seed + 1), 1, 15), 16, 10).cast("long"),
               F.lit(p)).alias("_idx"))
    copies = draws.join(ranked, "_idx").drop("_idx")
    return base.unionByName(copies.select(*base.columns))


def drawn_copies(n: int, p: int) -> int:
    """Number of copies :func:`oversample_positives` adds."""
    d = n // 2 - p
    return d if p > 0 and d > 0 else 0


def split_counts(n: int, f: float = 0.7) -> tuple[int, int, int]:
    """(train, val, test) sizes of a site with n rows."""
    a = math.floor(n * f)
    b = math.floor(n * (1 - 0.5 * (1 - f)))
    return a, b - a, n - b
