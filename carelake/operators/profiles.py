"""Hospital, admission and patient statistics over the stay cohort.

All statistics are grouped aggregates (partial aggregation before the
shuffle, so a hospital holding a large share of stays costs no more than any
other). Per-hospital results are bounded by the number of hospitals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.cohort import OUTCOMES
from carelake.operators.severity import SEVERITY_FEATURES
from carelake.sources.schemas import SEVERITY_COLUMNS

#: Body measures where 0 means "not recorded".
ZERO_MISSING_MEASURES = ["age", "bmi", "weight", "height"]
#: Ethnicity groups reported per hospital; 'Other/Unknown' and NULL count as 'Unknown'.
ETHNIC_GROUPS = ["Caucasian", "African American", "Hispanic", "Asian", "Native American", "Unknown"]
#: Severity inputs for which 0 also means "not measured".
ZERO_SENTINEL_SEVERITY = ["temperature", "respiratoryrate"]


def _explode_structs(df: DataFrame, keys: list[str], items: list[Column], name: str) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*items)).alias(name)).select(*keys, f"{name}.*")


def measure_value(measure: str) -> Column:
    """A cohort measure with its missing markers turned into NULL."""
    c = F.col(measure).cast("double")
    if measure in ZERO_MISSING_MEASURES:
        return F.nullif(c, F.lit(0.0))
    return c


MOMENT_MEASURES = ["gender", *ZERO_MISSING_MEASURES, *OUTCOMES]


def site_population(patient: DataFrame) -> DataFrame:
    """Distinct stays and patients per hospital id of the patient table."""
    return (patient.filter(F.col("hospitalid").isNotNull())
            .groupBy(F.col("hospitalid").alias("hospital_id"))
            .agg(F.count_distinct("patientunitstayid").alias("n_stays"),
                 F.count_distinct("uniquepid").alias("n_patients")))


def site_moments(cohort: DataFrame, group_col: str = "hospital_id") -> DataFrame:
    """Per (hospital, measure): n, mean, sample variance and deviation.

    Gender reports its mean only; body measures treat 0 as missing; outcomes
    count 0. Variance and deviation are NULL below two values.
    """
    aggs = []
    for m in MOMENT_MEASURES:
        v = measure_value(m)
        aggs += [F.count(v).alias(f"{m}__n"), F.avg(v).alias(f"{m}__mean")]
        if m == "gender":
            aggs += [F.lit(None).cast("double").alias(f"{m}__var"), F.lit(None).cast("double").alias(f"{m}__std")]
        else:
            aggs += [F.var_samp(v).alias(f"{m}__var"), F.stddev_samp(v).alias(f"{m}__std")]
    wide = cohort.groupBy(group_col).agg(*aggs)
    items = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("n"), F.col(f"{m}__mean").alias("mean"),
                      F.col(f"{m}__var").alias("var"), F.col(f"{m}__std").alias("std")) for m in MOMENT_MEASURES]
    return _explode_structs(wide, [group_col], items, "_m")


def ethnic_group(ethnicity: Column) -> Column:
    """Map ethnicity text onto the six reported groups (NULL: no group)."""
    return (F.when(ethnicity.isNull() | (ethnicity == "Other/Unknown") | (ethnicity == "Unknown"), F.lit("Unknown"))
            .when(ethnicity.isin(*ETHNIC_GROUPS[:-1]), ethnicity))


def site_ethnicity_mix(cohort: DataFrame) -> DataFrame:
    """Per (hospital, group): share of the hospital's cohort stays; all six groups."""
    g = ethnic_group(F.col("ethnicity"))
    aggs = [F.avg(F.when(g == grp, 1.0).otherwise(0.0)).alias(f"_s{i}") for i, grp in enumerate(ETHNIC_GROUPS)]
    wide = cohort.groupBy("hospital_id").agg(*aggs)
    items = [F.struct(F.lit(grp).alias("ethnic_group"), F.col(f"_s{i}").alias("share"))
             for i, grp in enumerate(ETHNIC_GROUPS)]
    return _explode_structs(wide, ["hospital_id"], items, "_e")


def severity_value(variable: str) -> Column:
    """A severity input with sentinels as NULL (-1 always; 0 for two inputs)."""
    c = F.col(f"aps_{variable}")
    keep = c != -1
    if variable in ZERO_SENTINEL_SEVERITY:
        keep = keep & (c != 0)
    return F.when(keep, c)


def site_severity_stats(stays: DataFrame, group_col: str = "hospital_id") -> DataFrame:
    """Per (hospital, variable): n, mean and sample deviation, sentinels excluded."""
    aggs = []
    for v in SEVERITY_COLUMNS:
        x = severity_value(v)
        aggs += [F.count(x).alias(f"{v}__n"), F.avg(x).alias(f"{v}__mean"), F.stddev_samp(x).alias(f"{v}__std")]
    wide = stays.groupBy(group_col).agg(*aggs)
    items = [F.struct(F.lit(v).alias("variable"), F.col(f"{v}__n").alias("n"), F.col(f"{v}__mean").alias("mean"),
                      F.col(f"{v}__std").alias("std")) for v in SEVERITY_COLUMNS]
    return _explode_structs(wide, [group_col], items, "_v")


def missing_flag(variable: str) -> Column:
    c = F.col(f"aps_{variable}")
    return F.when(c.isNull() | (c == -1), 1.0).otherwise(0.0)


def site_missingness(stays: DataFrame) -> DataFrame:
    """Per (hospital, variable): share of stays whose value is NULL or -1."""
    wide = stays.groupBy("hospital_id").agg(*[F.avg(missing_flag(v)).alias(v) for v in SEVERITY_COLUMNS])
    items = [F.struct(F.lit(v).alias("variable"), F.col(v).alias("missing_share")) for v in SEVERITY_COLUMNS]
    return _explode_structs(wide, ["hospital_id"], items, "_v")


def hospital_profile(stays: DataFrame) -> DataFrame:
    """One wide row per hospital plus a total row over all stays.

    ``stays`` is the cohort with severity inputs. Columns: stay and patient
    counts, demographic and outcome moments, ethnicity shares, severity means
    and deviations (sentinels excluded) and missing shares. The total row has
    ``scope`` 'total' and a NULL hospital id.
    """
    aggs = [F.count(F.lit(1)).alias("n_stays")]
    for m in MOMENT_MEASURES:
        v = measure_value(m)
        aggs.append(F.avg(v).alias(f"{m}_mean"))
        if m != "gender":
            aggs += [F.var_samp(v).alias(f"{m}_var"), F.stddev_samp(v).alias(f"{m}_std")]
    g = ethnic_group(F.col("ethnicity"))
    for grp in ETHNIC_GROUPS:
        aggs.append(F.avg(F.when(g == grp, 1.0).otherwise(0.0)).alias("ethnicity_" + grp.lower().replace(" ", "_")))
    for v in SEVERITY_COLUMNS:
        x = severity_value(v)
        aggs += [F.avg(x).alias(f"aps_{v}_mean"), F.stddev_samp(x).alias(f"aps_{v}_std"),
                 F.avg(missing_flag(v)).alias(f"aps_{v}_missing")]
    aggs.append(F.grouping("hospital_id").alias("_total"))
    out = stays.rollup("hospital_id").agg(*aggs)
    # Patients are counted by themselves; a distinct count beside the others would keep all of them per patient.
    patients = stays.select("hospital_id", "patient_id").rollup("hospital_id").agg(
        F.count_distinct("patient_id").alias("n_patients"), F.grouping("hospital_id").alias("_p_total")
    ).withColumnRenamed("hospital_id", "_p_site")
    joined = out.join(patients, out["hospital_id"].eqNullSafe(patients["_p_site"]) & (out["_total"] == patients["_p_total"]))
    return joined.select(F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.lit("hospital")).alias("scope"),
                         "hospital_id", "n_stays", "n_patients",
                         *[c for c in out.columns if c not in ("hospital_id", "n_stays", "_total")])


def between_site_stats(moments: DataFrame) -> DataFrame:
    """Spread across hospitals of each per-hospital mean, hospitals weighted equally."""
    means = moments.filter(F.col("mean").isNotNull())
    return means.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_sites"), F.avg("mean").alias("mean"),
        F.var_samp("mean").alias("var"), F.stddev_samp("mean").alias("std"))


def admission_visits(cohort: DataFrame) -> DataFrame:
    """Per admission: its hospital (of the lowest stay id) and largest visit count."""
    return cohort.groupBy("health_system_id").agg(
        F.min(F.struct("corr_id", "hospital_id"))["hospital_id"].alias("hospital_id"),
        F.max("visits_current_stay").alias("visits"))


def admission_visit_stats(cohort: DataFrame) -> DataFrame:
    """Per hospital: admissions, mean and sample deviation of visits per admission."""
    return admission_visits(cohort).groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("n_admissions"), F.avg("visits").alias("mean_visits"),
        F.stddev_samp("visits").alias("std_visits"))


def patient_outcome_means(cohort: DataFrame) -> DataFrame:
    """Per patient: stays and the mean of each outcome (NULL skipped)."""
    return cohort.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_stays"), *[F.avg(F.col(o).cast("double")).alias(o) for o in OUTCOMES])


def hospital_comparison(cohort: DataFrame, min_stays: int = 10) -> DataFrame:
    """Hospitals with more than ``min_stays`` stays: size, death and readmission
    rates and mean length of stay, ranked largest first (ties by lower id)."""
    per = (cohort.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("n_stays"), F.avg("will_die").alias("death_rate"),
        F.avg("will_readmit").alias("readmit_rate"), F.avg("length_of_stay").alias("mean_length_of_stay"))
        .filter(F.col("n_stays") > min_stays))
    w = Window.orderBy(F.desc("n_stays"), F.asc("hospital_id"))
    return per.withColumn("rank", F.row_number().over(w))


def site_sizes(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("site_stays"))


def largest_site(cohort: DataFrame) -> int:
    """Id of the hospital with most cohort stays (ties: lower id)."""
    row = site_sizes(cohort).orderBy(F.desc("site_stays"), F.asc("hospital_id")).first()
    return int(row["hospital_id"])


def min_site_size(cohort: DataFrame, n: int = 10) -> DataFrame:
    """Stays of hospitals with at least ``n`` cohort stays, with the count."""
    big = site_sizes(cohort).filter(F.col("site_stays") >= n)
    return cohort.join(big, "hospital_id").select("corr_id", "hospital_id", "site_stays")


def pick_sites(patient: DataFrame, n: int = 8, largest: bool = False) -> DataFrame:
    """Stays of the ``n`` smallest (or largest) hospitals; all when ``n`` < 0."""
    stays = patient.select("patientunitstayid", "hospitalid").distinct()
    if n < 0:
        return stays
    sizes = stays.groupBy("hospitalid").agg(F.count(F.lit(1)).alias("_n"))
    order = F.desc("_n") if largest else F.asc("_n")
    chosen = sizes.orderBy(order, F.asc("hospitalid")).limit(n).select("hospitalid")
    return stays.join(chosen, "hospitalid", "left_semi").select("patientunitstayid", "hospitalid")


def first_patients(cohort: DataFrame, n: int = 2000) -> DataFrame:
    """All stays of the first ``n`` patients, patients ordered by lowest stay id."""
    first = (cohort.groupBy("patient_id").agg(F.min("corr_id").alias("_first"))
             .orderBy("_first").limit(n).select("patient_id"))
    return cohort.join(first, "patient_id", "left_semi")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width counts of ``col`` from its minimum to maximum, last bin closed.

    The two bounds are one aggregate row read on the driver; the binning and
    counting run on the executors.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    lo, hi = vals.agg(F.min("_v"), F.max("_v")).first()
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return frame.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    b = (F.lit(0) if hi == lo else F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)))
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: Spark type, sum (numeric only), distinct non-NULL values, NULLs.

    Distinct counts use one long (column, value) table de-duplicated map-side,
    rather than one distinct aggregate per column.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if types[c].typeName() in ("integer", "long", "double", "float", "short", "byte")
               or types[c].typeName().startswith("decimal")]
    sums = [F.sum(F.col(c).cast("double")).alias(f"{c}__sum") if c in numeric else F.lit(None).cast("double").alias(f"{c}__sum")
            for c in columns]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in columns]
    wide = df.agg(*sums, *nulls)
    items = [F.struct(F.lit(c).alias("column"), F.lit(types[c].simpleString()).alias("type"),
                      F.col(f"{c}__sum").alias("sum"), F.col(f"{c}__nulls").alias("nulls")) for c in columns]
    basic = wide.select(F.explode(F.array(*items)).alias("_c")).select("_c.*")
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in columns])).alias("_p")).select("_p.*")
    distinct = (long.filter(F.col("value").isNotNull()).distinct()
                .groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (basic.join(distinct, "column", "left")
            .select("column", "type", "sum", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                    F.col("nulls").cast("long").alias("nulls")))


def attach_site_profile(stays: DataFrame, profile: DataFrame, prefix: str = "clinic_stats_") -> DataFrame:
    """Copy each hospital's profile statistics onto its stays as extra columns.

    The profile has one row per hospital (a bounded table), joined on
    hospital id; adaptive execution broadcasts it when small.
    """
    per_site = profile.filter(F.col("scope") == "hospital").drop("scope")
    renamed = per_site.select(F.col("hospital_id").alias("_site"),
                              *[F.col(c).alias(prefix + c) for c in per_site.columns if c != "hospital_id"])
    return stays.join(renamed, F.col("hospital_id") == F.col("_site"), "left").drop("_site")
