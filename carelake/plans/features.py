"""Jobs encoding stays into features and preparing training data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators import events as ev
from carelake.operators import features as ft
from carelake.operators.cohort import CATEGORY_COLUMNS, COHORT_COLUMNS, build_cohort
from carelake.operators.profiles import largest_site
from carelake.operators.severity import SEVERITY_FEATURES
from carelake.plans.cohort import ATTACH_SEVERITY_SQL, STAY_COHORT_SQL, cohort, cohort_categories, cohort_with_severity
from carelake.plans.events import DIAGNOSIS_COUNTS_SQL, DRUG_COUNTS_SQL, HISTORY_COUNTS_SQL, LAB_MAXIMA_SQL
from carelake.session import cut_lineage
from carelake.sources.featurestore import FeatureStore
from carelake.sources.store import write_and_read, write_table
from carelake.sources.tables import load_table


def fill_and_clip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort base features with gaps filled by 0 and durations clipped."""
    return ft.fill_and_clip(cohort(spark, source_dir)).select("corr_id", *ft.BASE_FEATURES)


def one_hot_encode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long one-hot flags of the cohort's categories; the vocabulary is saved."""
    stays = cohort_categories(spark, source_dir)
    vocab_df = write_and_read(ft.fit_one_hot(stays), "one_hot_vocabulary")
    vocab = [(r["column"], r["value"]) for r in vocab_df.select("column", "value").orderBy("column", "value").collect()]
    return ft.one_hot(stays, vocab)


def event_features(diagnosis: DataFrame, medication: DataFrame, history: DataFrame, lab: DataFrame,
                   cutoff: int = ev.CUTOFF_MINUTES) -> DataFrame:
    """Long early-stay features of four event tables, for all stays in them."""
    fams = [
        ev.diagnosis_counts(diagnosis, cutoff).select("patientunitstayid", F.lit("diagnosis").alias("family"), "feature", F.col("n").alias("value")),
        ev.drug_counts(medication, cutoff).select("patientunitstayid", F.lit("drug").alias("family"), "feature", F.col("n").alias("value")),
        ev.history_counts(history).select("patientunitstayid", F.lit("history").alias("family"), "feature", F.col("n").alias("value")),
        ev.lab_maxima(lab, cutoff).select("patientunitstayid", F.lit("lab").alias("family"), F.col("labname").alias("feature"), F.col("max_value").alias("value")),
    ]
    return reduce(DataFrame.unionByName, [f.withColumn("value", F.col("value").cast("double")) for f in fams]).withColumnRenamed("patientunitstayid", "corr_id")


def category_features(stays: DataFrame) -> DataFrame:
    """Long one-hot features of stays with their raw categorical columns."""
    return ft.one_hot_present(stays).select("corr_id", F.lit("onehot").alias("family"), "feature", "value")


def feature_table(spark: SparkSession, source_dir: str, cutoff: int = ev.CUTOFF_MINUTES) -> DataFrame:
    """Long early-stay features of cohort stays in five families (lazy)."""
    stays = cohort_categories(spark, source_dir)
    events = event_features(*(load_table(spark, source_dir, t) for t in ("diagnosis", "medication", "past_history", "lab")), cutoff)
    return events.join(stays.select("corr_id"), "corr_id", "left_semi").unionByName(category_features(stays))


def refresh_features(store: FeatureStore, delivery: str, tables: dict[str, DataFrame]) -> bool:
    """Take a delivery of typed rows of ``patient`` and the four event tables into the feature table; false if it was there already."""
    events = event_features(*(tables[t] for t in ("diagnosis", "medication", "past_history", "lab")))
    return store.take_in(delivery, events, category_features(build_cohort(tables["patient"], carry=CATEGORY_COLUMNS)))


def fit_site_encoder(values: DataFrame, n_stays: int) -> DataFrame:
    """``family, feature, median, scale, scaled`` of every feature that a training stay has; absent ones count as 0.

    ``values`` has the features of ``n_stays`` training stays. Features that aren't scaled have median 0 and scale 1.
    """
    fitted = ft.fit_sparse_scaler(values.select(F.struct("family", "feature").alias("feature"), "value"), n_stays)
    own = F.when(F.col("scaled"), F.col("median")).otherwise(F.lit(0.0))
    return fitted.select("feature.*", own.alias("median"), F.when(F.col("scaled"), F.col("scale")).otherwise(F.lit(1.0)).alias("scale"), "scaled")


def encode_with(encoder: DataFrame, stays: DataFrame, values: DataFrame) -> DataFrame:
    """Features of new stays (``corr_id``) in the vocabulary and scale of a saved encoder.

    Where a stay lacks a feature whose median isn't 0, the value is that of 0. More than half of the training stays
    have such a feature, so there are at most twice as many as a stay has on average, and they can be spelled out.
    """
    known = values.join(encoder, ["family", "feature"]).select("corr_id", "family", "feature", ((F.col("value") - F.col("median")) / F.col("scale")).alias("value"))
    usual = encoder.filter("median <> 0").select("family", "feature", (-F.col("median") / F.col("scale")).alias("value")).collect()
    if not usual:
        return known
    absent = stays.select("corr_id", F.inline(F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in ("family", "feature", "value")]) for r in usual])))
    return known.unionByName(absent.join(known, ["corr_id", "family", "feature"], "left_anti"))


def encode_new_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the largest hospital's stays with what was learned from all others.

    Saves the encoder, the new hospital's features that it doesn't know, and the encoded stays.
    """
    stays = cut_lineage(cohort(spark, source_dir).select("corr_id", "hospital_id"))
    is_new = F.col("hospital_id").eqNullSafe(largest_site(stays))
    values = cut_lineage(feature_table(spark, source_dir))
    new, training = stays.filter(is_new), stays.filter(~is_new)
    encoder = write_and_read(fit_site_encoder(values.join(training, "corr_id", "left_semi"), training.count()), "site_encoder")
    own = values.join(new, "corr_id", "left_semi")
    write_table(own.select("family", "feature").distinct().join(encoder, ["family", "feature"], "left_anti"), "unknown_features")
    return write_and_read(encode_with(encoder, new, own), "encoded_new_site")


def site_feature_vocabulary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per early-stay event feature: how many hospitals and cohort stays carry it.

    Feature tables built per hospital hold different columns; this table shows
    which diagnosis codes, drug classes, history types and lab names are
    shared and how widely, before the tables are aligned for training across
    hospitals. Stays are counted per (feature, hospital) first, so the second
    grouping sees at most one row per hospital and feature.
    """
    stays = cohort(spark, source_dir).select("corr_id", "hospital_id")
    events = feature_table(spark, source_dir).filter(F.col("family") != "onehot").select("corr_id", "family", "feature")
    per_site = (events.join(stays, "corr_id")
                .groupBy("family", "feature", "hospital_id").agg(F.count(F.lit(1)).alias("n")))
    return per_site.groupBy("family", "feature").agg(F.count(F.lit(1)).alias("n_hospitals"),
                                                     F.sum("n").alias("n_stays"))


def feature_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the long feature table and its vocabulary; return the features."""
    path = write_table(feature_table(spark, source_dir), "feature_matrix")
    features = spark.read.parquet(path)
    write_table(features.select("family", "feature").distinct(), "feature_vocabulary")
    return features


def robust_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median/IQR-scaled base features; the fitted statistics are saved."""
    # The fit reads the filled stays several times; they are saved once.
    long = ft.to_long(cut_lineage(fill_and_clip_job(spark, source_dir)), "corr_id", ft.BASE_FEATURES)
    stats = write_and_read(ft.fit_robust_scaler(long), "robust_scaler")
    return ft.apply_robust_scaler(long, stats)


def scaled_base_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide robust-scaled base features per cohort stay (fitted on all stays)."""
    filled = cut_lineage(fill_and_clip_job(spark, source_dir))
    long = ft.to_long(filled, "corr_id", ft.BASE_FEATURES)
    scaled = ft.apply_robust_scaler(long, ft.fit_robust_scaler(long))
    return scaled.groupBy("corr_id").pivot("feature", ft.BASE_FEATURES).agg(F.first("value"))


def scale_target_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised absolute ICU hours and the values mapped back; fit saved."""
    filled = fill_and_clip_job(spark, source_dir)
    stats_df = write_and_read(ft.fit_target_scaler(filled, "length_of_icu"), "icu_hours_scaler")
    stats = stats_df.first().asDict()
    z = ft.scale_target(filled, "length_of_icu", stats)
    return z.select("corr_id", "z", ft.unscale_target(F.col("z"), stats).alias("restored"))


def log_scale_lengths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ICU and hospital hours on a log scale for regression on long-tailed stays, and mapped back; fit saved."""
    filled = cut_lineage(fill_and_clip_job(spark, source_dir).select("corr_id", "length_of_icu", "length_of_stay"))
    long = ft.to_long(filled, "corr_id", ["length_of_icu", "length_of_stay"])
    stats = write_and_read(ft.fit_robust_scaler(long.withColumn("value", F.log("value"))), "log_length_scaler")
    return ft.log_scale(long, stats).select("corr_id", F.col("feature").alias("target"), "z", "restored")


def drop_rare_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort stays carrying no very rare low-cardinality category."""
    stays = cohort_categories(spark, source_dir)
    cols = ["ethnicity", "unitadmitsource", "unittype", "unitstaytype", "hospital_id"]
    return ft.drop_rare_values(stays, cols).select("corr_id")


def model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort stays with filled base features, gender and severity (NULL as 0)."""
    stays = cohort_with_severity(spark, source_dir, absent=0.0)
    return ft.fill_and_clip(stays).fillna(0.0, subset=SEVERITY_FEATURES)


def assemble_examples_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature vectors with the death label and its two-column form."""
    return ft.assemble_examples(model_inputs(spark, source_dir), ft.MODEL_FEATURES, "will_die",
                                carry=["hospital_id"])


def drop_leakage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the stays without the columns of the 'model' preset; return the names of the columns left."""
    inputs = model_inputs(spark, source_dir).select(*COHORT_COLUMNS, *SEVERITY_FEATURES)
    kept = write_and_read(ft.drop_leakage(inputs, "model"), "model_columns").columns
    return spark.createDataFrame([(c,) for c in kept], "column string")


def cumulative_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event counts accumulated over the earlier visits of each admission."""
    stays = cohort(spark, source_dir).select("corr_id", "health_system_id", "visit_number")
    diag = ev.diagnosis_counts(load_table(spark, source_dir, "diagnosis"))
    drug = ev.drug_counts(load_table(spark, source_dir, "medication"))
    hist = ev.history_counts(load_table(spark, source_dir, "past_history"))
    counts = (diag.select("patientunitstayid", "feature", "n")
              .unionByName(drug.select("patientunitstayid", "feature", "n"))
              .unionByName(hist.select("patientunitstayid", "feature", "n"))
              .withColumnRenamed("patientunitstayid", "corr_id"))
    return ft.cumulative_counts(counts, stays)


def encoded_stays(stays: DataFrame, events: DataFrame, target: str) -> DataFrame:
    """Long ``corr_id, feature, value`` of each stay's own columns and early events, leakage removed; 0 is left out."""
    hidden = ft.leakage_columns("model", target)
    own = ft.to_long(stays, "corr_id", [c for c in ft.MODEL_FEATURES if c not in hidden])
    events = events.filter(~F.col("feature").isin(hidden)).select(
        "corr_id", F.concat_ws(":", "family", "feature").alias("feature"), "value")
    return own.unionByName(events).filter(F.col("value") != 0)


def prepare_training_data_job(spark: SparkSession, source_dir: str, target: str = "will_die", n_features: int = 100,
                              trees: int = 100, repeats: int = 10) -> DataFrame:
    """Training table from the encoded stays.

    Each stay has its filled and clipped columns, its severity inputs and all features of
    :func:`feature_table`. Patients are split per hospital. Everything fitted comes from training rows: medians and ranges, and the ``n_features`` features
    without which a forest of ``trees`` trees loses most accuracy, as the mean over ``repeats`` shuffles. All features take part,
    rare ones too; they stay sparse until the selection. Training positives are oversampled.

    Returns one row per example: corr_id, hospital_id, split, copy, label and the selected features
    in the order of the saved table ``selected_features``.
    """
    from carelake.operators import models as md
    from carelake.operators.splits import oversample_positives, split_patients_by_site

    wide = model_inputs(spark, source_dir)
    split = split_patients_by_site(wide.select("corr_id", "patient_id", "hospital_id")).select("corr_id", "split")
    stays = cut_lineage(wide.join(split, "corr_id"))
    encoded = cut_lineage(encoded_stays(stays, feature_table(spark, source_dir), target))

    train_ids = stays.filter(F.col("split") == "train").select("corr_id")
    n_train = train_ids.count()
    train_values = encoded.join(train_ids, "corr_id", "left_semi")
    scaler = write_and_read(ft.fit_sparse_scaler(train_values, n_train), "training_scaler")
    fitted = {r["feature"]: r for r in scaler.collect()}
    names = sorted(fitted)

    labels = stays.select("corr_id", "hospital_id", "split", F.col(target).cast("int").alias("label"))
    places = F.broadcast(spark.createDataFrame(list(enumerate(names)), "place int, feature string"))
    pairs = train_values.join(places, "feature").groupBy("corr_id").agg(F.collect_list(F.struct("place", "value")).alias("features"))
    none = F.array().cast("array<struct<place:int,value:double>>")
    # Trees split by order alone, so they need no scaled values.
    sparse = cut_lineage(labels.join(train_ids, "corr_id", "left_semi").join(pairs, "corr_id", "left")
                         .select("corr_id", "label", F.coalesce("features", none).alias("features")))
    # The forest reads its rows several times, so their vectors are made once.
    vectors = cut_lineage(md.sparse_vectors(sparse, len(names)))
    forest = md.fit_forest(vectors, num_trees=trees, seed=42)
    falls = md.permutation_importance(forest, sparse, names, repeats).groupBy("feature").agg(F.avg("importance").alias("importance"))
    # Equal falls: by the forest's own importances.
    own = md.impurity_importance(forest, names).select("feature", F.col("rank").alias("own_rank"))
    ranks = falls.join(own, "feature").withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "own_rank")))
    chosen = write_and_read(ranks.filter(F.col("rank") <= n_features).select("feature", "importance", "rank"), "selected_features")

    kept = [r["feature"] for r in chosen.orderBy("rank").collect()]
    absent = [-fitted[f]["median"] / fitted[f]["scale"] if fitted[f]["scaled"] else 0.0 for f in kept]
    values = encoded.join(F.broadcast(chosen.select("feature")), "feature", "left_semi")
    arrays = ft.feature_arrays(ft.apply_robust_scaler(values, scaler), kept, absent)
    selected = cut_lineage(labels.join(arrays, "corr_id", "left")
                           .withColumn("features", F.coalesce("features", F.array(*[F.lit(v) for v in absent]))))
    train = oversample_positives(selected.filter(F.col("split") == "train"), "label")
    rest = selected.filter(F.col("split") != "train").withColumn("copy", F.lit(0))
    return train.unionByName(rest).select("corr_id", "hospital_id", "split", "copy", "label", "features")


# Reference SQL (DuckDB).
FILL_AND_CLIP_SQL = f"""
WITH cohort AS ({STAY_COHORT_SQL})
SELECT corr_id, coalesce(CAST(age AS DOUBLE), 0.0) AS age, coalesce(weight, 0.0) AS weight,
       coalesce(height, 0.0) AS height, coalesce(bmi, 0.0) AS bmi,
       least(greatest(coalesce(length_of_stay, 0.0), 1.0), 5000.0) AS length_of_stay,
       least(greatest(coalesce(length_of_icu, 0.0), 1.0), 1000.0) AS length_of_icu
FROM cohort
"""

ROBUST_SCALE_SQL = f"""
WITH f AS ({FILL_AND_CLIP_SQL}),
long AS (UNPIVOT f ON age, weight, height, bmi, length_of_stay, length_of_icu INTO NAME feature VALUE value),
stats AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS med,
                 quantile_cont(value, 0.75) AS q3, count(DISTINCT value) AS nd FROM long GROUP BY 1)
SELECT l.corr_id, l.feature,
       CASE WHEN s.nd > 2 THEN (l.value - s.med) / CASE WHEN s.q3 - s.q1 = 0 THEN 1.0 ELSE s.q3 - s.q1 END
            ELSE l.value END AS value
FROM long l JOIN stats s USING (feature)
"""

SCALE_TARGET_SQL = f"""
WITH f AS ({FILL_AND_CLIP_SQL}),
s AS (SELECT avg(abs(length_of_icu)) AS m, stddev_pop(abs(length_of_icu)) AS sd FROM f)
SELECT corr_id, (abs(length_of_icu) - m) / sd AS z, abs(length_of_icu) AS restored FROM f, s
"""

LOG_SCALE_LENGTHS_SQL = f"""
WITH f AS ({FILL_AND_CLIP_SQL}),
hours AS (SELECT corr_id, length_of_icu, length_of_stay FROM f),
long AS (UNPIVOT hours ON length_of_icu, length_of_stay INTO NAME target VALUE value),
stats AS (SELECT target, quantile_cont(ln(value), 0.25) AS q1, median(ln(value)) AS med, quantile_cont(ln(value), 0.75) AS q3 FROM long GROUP BY 1)
SELECT corr_id, target, (ln(value) - med) / CASE WHEN q3 = q1 THEN 1.0 ELSE q3 - q1 END AS z, value AS restored
FROM long JOIN stats USING (target)
"""

SITE_FEATURE_VOCABULARY_SQL = f"""
WITH cohort AS ({STAY_COHORT_SQL}),
diag AS ({DIAGNOSIS_COUNTS_SQL}),
drug AS ({DRUG_COUNTS_SQL}),
hist AS ({HISTORY_COUNTS_SQL}),
lab AS ({LAB_MAXIMA_SQL}),
events AS (
  SELECT patientunitstayid, 'diagnosis' AS family, feature FROM diag
  UNION ALL SELECT patientunitstayid, 'drug', feature FROM drug
  UNION ALL SELECT patientunitstayid, 'history', feature FROM hist
  UNION ALL SELECT patientunitstayid, 'lab', labname FROM lab)
SELECT e.family, e.feature, count(DISTINCT c.hospital_id) AS n_hospitals, count(*) AS n_stays
FROM events e JOIN cohort c ON c.corr_id = e.patientunitstayid
GROUP BY 1, 2
"""

ONE_HOT_ENCODE_SQL = f"""
WITH cohort AS ({STAY_COHORT_SQL}),
s AS (SELECT c.corr_id, c.ethnicity, CAST(p.hospitaldischargeyear AS VARCHAR) AS hospitaldischargeyear,
             p.unitadmitsource, p.unittype, p.unitstaytype
      FROM cohort c JOIN patient p ON p.patientunitstayid = c.corr_id),
long AS (
  SELECT corr_id, 'ethnicity' AS col, ethnicity AS val FROM s
  UNION ALL SELECT corr_id, 'hospitaldischargeyear', hospitaldischargeyear FROM s
  UNION ALL SELECT corr_id, 'unitadmitsource', unitadmitsource FROM s
  UNION ALL SELECT corr_id, 'unittype', unittype FROM s
  UNION ALL SELECT corr_id, 'unitstaytype', unitstaytype FROM s),
vocab AS (SELECT DISTINCT col, val FROM long WHERE val IS NOT NULL)
SELECT l.corr_id, v.col || '_' || v.val AS feature, CASE WHEN l.val = v.val THEN 1 ELSE 0 END AS flag
FROM long l JOIN vocab v ON v.col = l.col
"""

CUMULATIVE_FEATURES_SQL = f"""
WITH cohort AS ({STAY_COHORT_SQL}),
counts AS (
  SELECT patientunitstayid AS corr_id, feature, n FROM ({DIAGNOSIS_COUNTS_SQL})
  UNION ALL SELECT patientunitstayid, feature, n FROM ({DRUG_COUNTS_SQL})
  UNION ALL SELECT patientunitstayid, feature, n FROM ({HISTORY_COUNTS_SQL})),
own AS (SELECT c.corr_id, c.health_system_id, c.visit_number, k.feature, k.n
        FROM counts k JOIN cohort c ON c.corr_id = k.corr_id)
SELECT c.corr_id, o.feature, CAST(sum(o.n) AS DOUBLE) AS value
FROM cohort c JOIN own o
  ON o.health_system_id = c.health_system_id AND (o.visit_number < c.visit_number OR o.corr_id = c.corr_id)
GROUP BY 1, 2
HAVING sum(o.n) > 0
"""

ASSEMBLE_EXAMPLES_SQL = f"""
WITH cohort AS ({STAY_COHORT_SQL}),
fc AS ({FILL_AND_CLIP_SQL}),
sev AS ({ATTACH_SEVERITY_SQL})
SELECT c.corr_id, c.hospital_id,
       [fc.age, fc.weight, fc.height, fc.bmi, fc.length_of_stay, fc.length_of_icu,
        coalesce(CAST(c.gender AS DOUBLE), 0.0),
        {", ".join(f"coalesce(sev.{f}, 0.0)" for f in SEVERITY_FEATURES)}] AS features,
       CAST(c.will_die AS DOUBLE) AS label,
       [CAST(c.will_die AS DOUBLE), 1.0 - CAST(c.will_die AS DOUBLE)] AS label2
FROM cohort c JOIN fc ON fc.corr_id = c.corr_id LEFT JOIN sev ON sev.corr_id = c.corr_id
"""

DROP_RARE_VALUES_SQL = f"""
WITH cohort AS ({STAY_COHORT_SQL}),
s AS (SELECT c.corr_id, c.ethnicity, p.unitadmitsource, p.unittype, p.unitstaytype,
             CAST(c.hospital_id AS VARCHAR) AS hospital_id
      FROM cohort c JOIN patient p ON p.patientunitstayid = c.corr_id),
long AS (
  SELECT corr_id, 'ethnicity' AS col, ethnicity AS val FROM s
  UNION ALL SELECT corr_id, 'unitadmitsource', unitadmitsource FROM s
  UNION ALL SELECT corr_id, 'unittype', unittype FROM s
  UNION ALL SELECT corr_id, 'unitstaytype', unitstaytype FROM s
  UNION ALL SELECT corr_id, 'hospital_id', hospital_id FROM s),
total AS (SELECT count(*) AS n FROM s),
levels AS (SELECT col FROM long WHERE val IS NOT NULL GROUP BY col HAVING count(DISTINCT val) < 20),
rare AS (SELECT l.col, l.val FROM long l JOIN levels v ON v.col = l.col WHERE l.val IS NOT NULL
         GROUP BY l.col, l.val HAVING count(*) < 1e-4 * (SELECT n FROM total))
SELECT corr_id FROM s
WHERE corr_id NOT IN (SELECT l.corr_id FROM long l JOIN rare r ON r.col = l.col AND r.val = l.val)
"""
