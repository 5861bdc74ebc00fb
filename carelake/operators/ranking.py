"""Distributed positions, running totals and exact quantiles.

A running total over an ordered table is computed without a single-task
window: rows are range-partitioned on (group, order), each range partition
computes its local running totals, and every (partition, group) adds the
totals of the earlier partitions of its group. A hot group is spread over
many range partitions, so no task holds more than about one partition's share
of the data. The order keys should be unique within a group (add a unique
tie-breaker such as an id) for results that are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage


def running_totals(df: DataFrame, order_cols: Sequence[str | Column], sum_cols: Sequence[str] = (),
                   group_cols: Sequence[str] = (), descending: bool = False, partitions: int | None = None,
                   position_col: str = "position", group_totals: bool = False) -> DataFrame:
    """Add ``position`` (1-based) and ``cum_<c>`` (inclusive) per group.

    With ``group_totals`` also adds ``total_<c>`` and ``group_rows``, the
    whole-group sums.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    order = [k.desc() if descending else k.asc() for k in keys]
    vals = ["_one", *sum_cols]
    # Range boundaries are sampled anew in every plan, so the rows are saved with their
    # partition's number before local totals and offsets are computed from them.
    ranged = cut_lineage(df.withColumn("_one", F.lit(1).cast("long"))
                         .repartitionByRange(n_parts, *[F.col(g) for g in group_cols], *order)
                         .withColumn("_part", F.spark_partition_id()))
    w_local = (Window.partitionBy("_part", *group_cols).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(w_local).alias(f"_loc_{c}") for c in vals])
    totals = ranged.groupBy("_part", *group_cols).agg(*[F.sum(c).alias(f"_tot_{c}") for c in vals])
    w_prev = (Window.partitionBy(*group_cols).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    extra = []
    if group_totals:
        w_all = Window.partitionBy(*group_cols)
        extra = [F.sum(f"_tot_{c}").over(w_all).alias(f"_all_{c}") for c in vals]
    offsets = totals.select(
        F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_prev), F.lit(0)).alias(f"_off_{c}") for c in vals], *extra)
    cond = reduce(lambda a, b: a & b,
                  [local["_part"] == offsets["_o_part"]]
                  + [local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group_cols])
    joined = local.join(offsets, cond, "inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("_loc__one") + F.col("_off__one")).alias(position_col))
    out_cols += [(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols]
    if group_totals:
        out_cols.append(F.col("_all__one").alias("group_rows"))
        out_cols += [F.col(f"_all_{c}").alias(f"total_{c}") for c in sum_cols]
    return joined.select(*out_cols)


def shuffle_key(key: Column | str, seed: int) -> Column:
    """Repeatable pseudo-random sort key of a row: md5 of 'seed:key'.

    Independent of partitioning and of the engine; order by it, then by the
    key itself, for a seeded shuffle.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str, tie_col: str,
                    probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles per group, exactly and distributed.

    ``long_df`` holds (group, value, tie) rows; NULL values are skipped. For
    probability q over n values the 0-based position is h = (n - 1) q, and the
    quantile is x[floor h] + (h - floor h) (x[ceil h] - x[floor h]). Only the
    few order statistics needed are picked out of the ranked rows.
    Returns (group, q, value).
    """
    vals = long_df.filter(F.col(value_col).isNotNull()).select(group_col, value_col, tie_col)
    ranked = running_totals(vals, [value_col, tie_col], group_cols=[group_col], group_totals=True)
    sizes = ranked.select(group_col, "group_rows").distinct()
    wanted = (sizes.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs])))
              .withColumn("_h", (F.col("group_rows") - 1) * F.col("q"))
              .withColumn("_lo", F.floor("_h").cast("long") + 1)
              .withColumn("_hi", F.ceil("_h").cast("long") + 1))
    picks = (wanted.select(group_col, F.col("_lo").alias("_pos")).union(wanted.select(group_col, F.col("_hi")))
             .distinct())
    stats = ranked.join(picks, (ranked[group_col].eqNullSafe(picks[group_col])) & (ranked["position"] == picks["_pos"]),
                        "left_semi").select(group_col, "position", value_col)
    lo = stats.select(F.col(group_col).alias("_g1"), F.col("position").alias("_p1"), F.col(value_col).alias("_x_lo"))
    hi = stats.select(F.col(group_col).alias("_g2"), F.col("position").alias("_p2"), F.col(value_col).alias("_x_hi"))
    res = (wanted.join(lo, wanted[group_col].eqNullSafe(lo["_g1"]) & (wanted["_lo"] == lo["_p1"]))
           .join(hi, wanted[group_col].eqNullSafe(hi["_g2"]) & (wanted["_hi"] == hi["_p2"])))
    value = F.col("_x_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_x_hi") - F.col("_x_lo"))
    return res.select(F.col(group_col), F.col("q"), value.alias("value"))
