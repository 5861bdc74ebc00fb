"""Feature encoding and preparation for model training.

Features are kept long — (stay, family, feature, value) — because the set of
observed codes grows with the data; a wide matrix is produced only at the
edge, from a saved vocabulary. Fitted statistics (vocabularies, medians and
ranges, target mean and deviation) are small tables that can be saved and
reused on new rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import clip
from carelake.operators.cohort import OUTCOMES
from carelake.operators.ranking import running_totals
from carelake.operators.severity import SEVERITY_FEATURES, TREATMENT_FEATURES

#: Categorical stay columns encoded one-hot.
ONE_HOT_COLUMNS = ["ethnicity", "hospitaldischargeyear", "unitadmitsource", "unittype", "unitstaytype"]
#: Numeric stay features filled and clipped before modelling.
BASE_FEATURES = ["age", "weight", "height", "bmi", "length_of_stay", "length_of_icu"]
#: Clip ranges of the two durations (hours).
ICU_HOURS_RANGE = (1.0, 1000.0)
STAY_HOURS_RANGE = (1.0, 5000.0)
#: Model features: filled base features, gender, then the 24 severity inputs.
MODEL_FEATURES = [*BASE_FEATURES, "gender", *SEVERITY_FEATURES]


def fit_one_hot(df: DataFrame, columns: list[str] = ONE_HOT_COLUMNS) -> DataFrame:
    """Vocabulary: every non-NULL (column, value) seen, as text."""
    parts = [df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.filter(F.col("value").isNotNull()).distinct()
            .withColumn("feature", F.concat(F.col("column"), F.lit("_"), F.col("value"))))


def one_hot(df: DataFrame, vocabulary: list[tuple[str, str]], key: str = "corr_id") -> DataFrame:
    """Long one-hot flags: one row per (row, vocabulary entry), flag 0 or 1.

    ``vocabulary`` is the collected (column, value) list of :func:`fit_one_hot`,
    a fitted model that is small by nature; flags are built JVM-side by one
    ``explode`` without any join. A NULL category gives 0 in all its flags.
    """
    items = [F.struct(F.lit(f"{c}_{v}").alias("feature"),
                      F.when(F.col(c).cast("string") == v, F.lit(1)).otherwise(F.lit(0)).alias("flag"))
             for c, v in vocabulary]
    return df.select(key, F.explode(F.array(*items)).alias("_f")).select(key, "_f.feature", "_f.flag")


def one_hot_present(df: DataFrame, columns: list[str] = ONE_HOT_COLUMNS, key: str = "corr_id") -> DataFrame:
    """Sparse one-hot: one row (value 1.0) per non-NULL category of a row."""
    items = [F.when(F.col(c).isNotNull(), F.concat(F.lit(c + "_"), F.col(c).cast("string"))) for c in columns]
    return (df.select(key, F.explode(F.array(*items)).alias("feature"))
            .filter(F.col("feature").isNotNull()).withColumn("value", F.lit(1.0)))


def fill_and_clip(df: DataFrame) -> DataFrame:
    """Missing base features become 0.0; durations are then clipped to range."""
    out = df
    for c in BASE_FEATURES:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return (out.withColumn("length_of_icu", clip(F.col("length_of_icu"), *ICU_HOURS_RANGE))
            .withColumn("length_of_stay", clip(F.col("length_of_stay"), *STAY_HOURS_RANGE)))


def to_long(df: DataFrame, key: str, columns: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    items = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]
    return df.select(key, F.explode(F.array(*items)).alias("_l")).select(key, f"_l.{name}", f"_l.{value}")


def union_aligned(tables: list[DataFrame], key: str = "corr_id", fill: float = 0.0) -> DataFrame:
    """Stack tables whose column sets differ, matching columns by name.

    A column absent from a table is ``fill`` for that table's rows. Column
    types must agree between tables that share a column.
    """
    if not tables:
        raise ValueError("no tables to stack")
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    values = [c for c in out.columns if c != key]
    return out.fillna(fill, subset=values)


def fit_robust_scaler(long: DataFrame, key: str = "corr_id") -> DataFrame:
    """Per feature: median, quartiles, range and whether it is scaled.

    Quartiles are exact and linearly interpolated; a range of 0 counts as 1;
    features with two or fewer distinct values are left unscaled.
    """
    counts = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["value"], sum_cols=["n"], group_cols=["feature"], group_totals=True)

    def quantile(q: float) -> Column:
        h = (F.col("total_n") - 1) * q
        low, high = (F.min(F.when(F.col("cum_n") > i, F.col("value"))) for i in (F.floor(h), F.ceil(h)))
        return low + F.max(h - F.floor(h)) * (high - low)

    fitted = ranked.groupBy("feature").agg(quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"),
                                           F.count(F.lit(1)).alias("distinct_values"))
    iqr = F.col("q3") - F.col("q1")
    return (fitted.withColumn("scale", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))
            .withColumn("scaled", F.col("distinct_values") > 2))


def fit_sparse_scaler(long: DataFrame, n_rows: int) -> DataFrame:
    """The statistics of :func:`fit_robust_scaler` where an absent (row, feature) means 0.

    ``n_rows`` is the number of rows that the features describe. Zeros are counted, not
    written out, so the work grows with the values present and not with rows times features.
    """
    seen = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    absent = long.groupBy("feature").agg(F.lit(0.0).alias("value"), (F.lit(n_rows) - F.count(F.lit(1))).alias("n"))
    counts = seen.unionByName(absent).groupBy("feature", "value").agg(F.sum("n").alias("n")).filter("n > 0")
    ranked = running_totals(counts, ["value"], sum_cols=["n"], group_cols=["feature"])

    def quantile(q: float) -> Column:
        h = (n_rows - 1) * q
        low, high = (F.min(F.when(F.col("cum_n") > int(i), F.col("value"))) for i in (np.floor(h), np.ceil(h)))
        return low + (high - low) * F.lit(h - np.floor(h))

    fitted = ranked.groupBy("feature").agg(quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"),
                                           F.count(F.lit(1)).alias("distinct_values"))
    iqr = F.col("q3") - F.col("q1")
    return (fitted.withColumn("scale", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))
            .withColumn("scaled", F.col("distinct_values") > 2))


def feature_arrays(long: DataFrame, features: list[str], absent: list[float], key: str = "corr_id") -> DataFrame:
    """``key`` and one array per row with the values of ``features``, or ``absent`` ones where it has none.

    ``features`` is a collected vocabulary. Rows without any of them are not in the result.
    """
    places = F.broadcast(long.sparkSession.createDataFrame(list(enumerate(features)), "place int, feature string"))
    packed = long.join(places, "feature").groupBy(key).agg(F.collect_list(F.struct("place", "value")).alias("found"))
    default = np.array(absent, float)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = part.column("found")
                pairs = found.flatten()
                wide = np.tile(default, (part.num_rows, 1))
                wide[found.value_parent_indices().to_numpy(), pairs.field("place").to_numpy()] = pairs.field("value").to_numpy()
                offsets = pa.array(np.arange(part.num_rows + 1) * len(default), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(key), pa.ListArray.from_arrays(offsets, wide.ravel())], [key, "features"])

    return packed.mapInArrow(spread, f"{key} long, features array<double>")


def apply_robust_scaler(long: DataFrame, stats: DataFrame) -> DataFrame:
    """(x - median) / range for scaled features; others unchanged.

    ``stats`` has one row per feature (a bounded table); adaptive execution
    broadcasts it.
    """
    s = stats.select("feature", "median", "scale", "scaled")
    scaled = F.when(F.col("scaled"), (F.col("value") - F.col("median")) / F.col("scale")).otherwise(F.col("value"))
    return long.join(s, "feature", "left").select(*[c for c in long.columns if c != "value"], scaled.alias("value"))


def fit_target_scaler(df: DataFrame, col: str) -> DataFrame:
    """Mean and population deviation of abs(col), one row."""
    a = F.abs(F.col(col).cast("double"))
    return df.agg(F.avg(a).alias("mean"), F.stddev_pop(a).alias("std"))


def scale_target(df: DataFrame, col: str, stats: dict, out: str = "z") -> DataFrame:
    """z = (|y| - mean) / deviation, with fitted ``stats`` {'mean', 'std'}."""
    std = stats["std"] if stats["std"] else 1.0
    return df.withColumn(out, (F.abs(F.col(col).cast("double")) - F.lit(stats["mean"])) / F.lit(std))


def unscale_target(c: Column, stats: dict) -> Column:
    std = stats["std"] if stats["std"] else 1.0
    return c * F.lit(std) + F.lit(stats["mean"])


def log_scale(long: DataFrame, stats: DataFrame) -> DataFrame:
    """Scale positive values by median and quartile range of their logarithms, and map them back.

    ``long`` has ``feature`` and ``value``; ``stats`` is :func:`fit_robust_scaler` of the logarithms. Adds ``z``, which doesn't
    depend on the unit of measurement, and ``restored``, which equals ``value``.
    """
    z = (F.log("value") - F.col("median")) / F.col("scale")
    return (long.join(stats.select("feature", "median", "scale"), "feature").withColumn("z", z)
            .withColumn("restored", F.exp(F.col("z") * F.col("scale") + F.col("median"))).drop("median", "scale"))


def rare_values(df: DataFrame, columns: list[str], max_levels: int = 20, min_share: float = 1e-4,
                key: str = "corr_id") -> DataFrame:
    """(column, value) pairs that are rare in a low-cardinality column.

    A column qualifies with fewer than ``max_levels`` distinct non-NULL values;
    a value is rare if its share of all rows is below ``min_share``. Shares
    are computed once, on the input.
    """
    n = F.lit(df.count())
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in columns])).alias("_p")).select("_p.*")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.groupBy("column").agg(F.count(F.lit(1)).alias("levels"))
    return (counts.join(levels, "column").filter(F.col("levels") < max_levels)
            .filter(F.col("n") / n < min_share).select("column", "value"))


def drop_rare_values(df: DataFrame, columns: list[str], max_levels: int = 20, min_share: float = 1e-4,
                     key: str = "corr_id") -> DataFrame:
    """Rows of ``df`` carrying no rare value (NULL is never rare)."""
    rare = rare_values(df, columns, max_levels, min_share, key)
    long = df.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                              for c in columns])).alias("_p")).select(key, "_p.*")
    hit = long.join(rare, ["column", "value"], "left_semi").select(key).distinct()
    return df.join(hit, key, "left_anti")


#: Column presets removed before a stage, absent names ignored.
LEAKAGE_PRESETS = {
    "model": ["corr_id", "patient_id", "health_system_id", "visits_current_stay", *OUTCOMES, *TREATMENT_FEATURES],
    "analysis": ["corr_id", "patient_id", "health_system_id", "hospitaldischargeyear", "unitstaytype",
                 "visits_current_stay"],
    "matrix": ["diagnoses", "labs", "history", "medications", "hospitaldischargestatus", "hospitaldischargeoffset",
               "unitdischargestatus", "unitdischargelocation", "unitdischargeoffset"],
}
#: Stay-type flags that define the unit-readmission target.
STAY_TYPE_FLAGS = ["unitstaytype_admit", "unitstaytype_readmit", "unitstaytype_transfer",
                   "unitstaytype_stepdown/other"]


def leakage_columns(preset: str, target: str | None = None) -> list[str]:
    names = list(LEAKAGE_PRESETS[preset])
    if target == "unit_readmission":
        names += STAY_TYPE_FLAGS
    return names


def drop_leakage(df: DataFrame, preset: str = "model", target: str | None = None) -> DataFrame:
    """Remove identifier, outcome and treatment columns; absent names are ignored."""
    return df.drop(*leakage_columns(preset, target))


def assemble_examples(df: DataFrame, features: list[str], label: str, key: str = "corr_id",
                      carry: list[str] | None = None) -> DataFrame:
    """Ordered feature array (NULL as 0), double label and two-column label."""
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])
    y = F.col(label).cast("double")
    return df.select(key, *(carry or []), arr.alias("features"), y.alias("label"),
                     F.array(y, F.lit(1.0) - y).alias("label2"))


def cumulative_counts(counts: DataFrame, stays: DataFrame) -> DataFrame:
    """Own event counts plus those of strictly earlier visits of the admission.

    ``counts`` holds (corr_id, feature, n); ``stays`` (corr_id,
    health_system_id, visit_number). Earlier visits are first summed per
    (admission, visit, feature), so the join pairs each stay only with the
    feature totals of earlier visits of its own admission.
    """
    c = counts.join(stays, "corr_id")
    per_visit = (c.groupBy("health_system_id", F.col("visit_number").alias("_v"), "feature")
                 .agg(F.sum("n").alias("_vn")))
    prior = (stays.join(per_visit, "health_system_id")
             .filter(F.col("_v") < F.col("visit_number"))
             .groupBy("corr_id", "feature").agg(F.sum("_vn").alias("_prior")))
    own = c.groupBy("corr_id", "feature").agg(F.sum("n").alias("_own"))
    both = own.join(prior, ["corr_id", "feature"], "full_outer")
    value = (F.coalesce(F.col("_own"), F.lit(0)) + F.coalesce(F.col("_prior"), F.lit(0))).cast("double")
    return both.select("corr_id", "feature", value.alias("value")).filter(F.col("value") > 0)

