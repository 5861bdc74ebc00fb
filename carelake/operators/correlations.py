"""Correlation of stay columns with outcomes.

Pearson correlations come from MLlib's ``Correlation.corr`` over one
assembled vector per row: a single pass in which every task adds its rows to
a columns x columns cross-product matrix and a tree reduce adds the
matrices, so the cost per row is one small dense update on the JVM and the
only data that leaves the executors is that matrix. The matrix is bounded by
the number of columns, never by the rows, so it is read on the driver and
turned into (feature, target, r) rows.

Rank (Spearman) correlations replace each column by its mean ranks first.
Ranks come from the distinct values of a column and their counts, with
distributed running totals over the sorted distinct values, so a column with
a few very common values (0 for a missing value, a 0/1 flag) costs one row per
distinct value, not a sort of all rows in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.features import to_long
from carelake.operators.ranking import running_totals
from carelake.session import cut_lineage


def _pairs(features: list[str], targets: list[str]) -> list[tuple[str, str]]:
    return [(f, t) for t in targets for f in features if f != t]


def correlation_matrix(df: DataFrame, columns: list[str]) -> list[list[float | None]]:
    """Pearson correlation matrix of ``columns`` (NULL for a constant column).

    NULL inputs should be filled by the caller. With fewer than two rows
    every entry is NULL.
    """
    base = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    if base.limit(2).count() < 2:
        return [[None] * len(columns) for _ in columns]
    vec = VectorAssembler(inputCols=columns, outputCol="_v", handleInvalid="keep").transform(base)
    matrix = Correlation.corr(vec.select("_v"), "_v", "pearson").first()[0].toArray()
    return [[None if math.isnan(v) else float(v) for v in row] for row in matrix]


def pearson(df: DataFrame, features: list[str], targets: list[str]) -> DataFrame:
    """(feature, target, r) for every feature other than the target.

    r is the sample covariance over the product of the sample deviations;
    NULL when either column is constant (or has fewer than two rows).
    NULL inputs should be filled by the caller.
    """
    cols = list(dict.fromkeys([*features, *targets]))
    matrix = correlation_matrix(df, cols)
    at = {c: i for i, c in enumerate(cols)}
    rows = [(f, t, matrix[at[f]][at[t]]) for f, t in _pairs(features, targets)]
    return df.sparkSession.createDataFrame(rows, "feature string, target string, r double")


def mean_ranks(df: DataFrame, key: str, columns: list[str], gather: bool = False) -> DataFrame:
    """Wide table of mean ranks (1..n, ties sharing their mean) per column.

    With ``gather`` all ranks of a key move to one task once and become columns there; a pivot moves them by key and column
    first. The ranks are equal, but rows come in another order, which can change the last digits of sums over them.
    """
    long = to_long(df, key, columns)
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(counts, ["value"], sum_cols=["cnt"], group_cols=["feature"])
    ranks = ranked.select("feature", "value", "cnt",
                          (F.col("cum_cnt") - F.col("cnt") + (F.col("cnt") + 1) / 2.0).alias("rank"))
    joined = join_common_values(long, ranks, ["feature", "value"], df.count())
    if gather:
        return joined.repartition(key).groupBy(key).agg(*[F.max(F.when(F.col("feature") == c, F.col("rank"))).alias(c) for c in columns])
    return joined.groupBy(key).pivot("feature", columns).agg(F.first("rank"))


def join_common_values(rows: DataFrame, ranks: DataFrame, keys: list[str], n: int, share: float = 0.001) -> DataFrame:
    """``rows`` with their ``rank``; values that at least ``share`` of ``n`` rows have are sent to all tasks.

    There are at most 1 / ``share`` of them for each column. So a flag's 0 doesn't send most rows to one task.
    """
    common = F.col("cnt") >= share * n
    often = F.broadcast(cut_lineage(ranks.filter(common).select(*keys, "rank")))
    rare = rows.join(often.select(*keys), keys, "left_anti").join(ranks.filter(~common).select(*keys, "rank"), keys)
    return rows.join(often, keys).unionByName(rare)


def spearman(df: DataFrame, key: str, features: list[str], targets: list[str]) -> DataFrame:
    """(feature, target, r) of the Pearson correlation of mean ranks.

    The ranks are saved once, as the correlation reads them several times.
    """
    cols = list(dict.fromkeys([*features, *targets]))
    return pearson(cut_lineage(mean_ranks(df, key, cols, gather=True)), features, targets)


def top_correlated(corr: DataFrame, k: int = 200) -> DataFrame:
    """Per target, the k features of largest |r| (NULL last, ties by name)."""
    w = Window.partitionBy("target").orderBy(F.abs("r").desc_nulls_last(), F.col("feature").asc())
    ranked = corr.filter(F.col("feature") != F.col("target")).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("target", F.col("rank").cast("int"), "feature", "r")


def sparse_correlations(values: DataFrame, stays: DataFrame, targets: list[str], names: list[str], key: str = "corr_id") -> DataFrame:
    """Pearson and rank correlation of every feature with every target, where absent values are 0.

    ``values`` has ``key``, the columns ``names`` that name a feature, and ``value``, at most once for each stay and feature;
    ``stays`` has one row for each stay and the targets (NULL counts as 0). Zeros are never written out: the
    targets are centred, so a stay with value 0 adds nothing to a feature's covariance, and all zeros share one rank.
    Stays are first added up for each distinct value of a feature, so neither a common value nor a common feature meets in one task.

    Returns ``target``, ``names``, ``n_stays`` (stays that have the feature), ``pearson, spearman``, both
    NULL where the feature or the target has one value only.
    """
    stays = cut_lineage(stays.select(key, *[F.coalesce(F.col(t).cast("double"), F.lit(0.0)).alias(t) for t in targets]))
    n = stays.count()
    means = stays.agg(*[F.avg(t).alias(t) for t in targets]).first()
    middle = (n + 1) / 2
    ranks = mean_ranks(stays, key, targets).select(key, *[(F.col(t) - middle).alias(f"rank_{t}") for t in targets])
    centred = cut_lineage(stays.select(key, *[(F.col(t) - F.lit(means[t])).alias(f"value_{t}") for t in targets]).join(ranks, key))
    columns = [f"{kind}_{t}" for kind in ("value", "rank") for t in targets]
    spread = centred.agg(*[F.sum(F.col(c) * F.col(c)).alias(c) for c in columns], *[F.count_distinct(f"rank_{t}").alias(f"levels_{t}") for t in targets]).first()

    found = cut_lineage(values.join(centred, key).groupBy(*names, "value").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns]))
    absent = found.groupBy(*names).agg(F.lit(0.0).alias("value"), (F.lit(n) - F.sum("n")).alias("n"), F.sum("n").alias("n_stays"))
    levels = (found.unionByName(absent, allowMissingColumns=True).groupBy(*names, "value")
              .agg(F.sum("n").alias("n"), F.max("n_stays").alias("n_stays"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns]))
    ranked = cut_lineage(running_totals(levels.filter("n > 0 or n_stays is not null"), ["value"], sum_cols=["n"], group_cols=names)
                         .withColumn("rank", F.col("cum_n") - F.col("n") + (F.col("n") + 1) / 2))
    of_feature = ranked.groupBy(*names).agg(
        (F.sum(F.col("n") * F.col("value")) / n).alias("mean"), F.max(F.when(F.col("value") == 0, F.col("rank"))).alias("rank_0"),
        F.max("n_stays").alias("n_stays"), F.count_if(F.col("n") > 0).alias("levels"))

    def square(c: Column) -> Column:
        return F.sum(F.col("n") * c * c)

    sums = ranked.drop("n_stays").join(of_feature, names).groupBy(*names).agg(
        F.first("n_stays").alias("n_stays"), F.first("levels").alias("levels"),
        square(F.col("value") - F.col("mean")).alias("value"), square(F.col("rank") - middle).alias("rank"),
        *[F.sum(F.col("value") * F.col(f"value_{t}")).alias(f"value_{t}") for t in targets],
        *[F.sum((F.col("rank") - F.col("rank_0")) * F.col(f"rank_{t}")).alias(f"rank_{t}") for t in targets])

    def correlation(kind: str, t: str) -> Column:
        usable = (F.col("levels") > 1) & F.lit(spread[f"levels_{t}"] > 1)
        return F.when(usable, F.try_divide(F.col(f"{kind}_{t}"), F.sqrt(F.col(kind) * F.lit(spread[f"{kind}_{t}"]))))

    rows = [F.struct(F.lit(t).alias("target"), correlation("value", t).alias("pearson"), correlation("rank", t).alias("spearman")) for t in targets]
    return sums.select(*names, "n_stays", F.explode(F.array(*rows)).alias("r")).select("r.target", *names, "n_stays", "r.pearson", "r.spearman")
