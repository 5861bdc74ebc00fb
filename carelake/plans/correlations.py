"""Jobs correlating stay measures, severity inputs and outcomes.

The correlation report asks, per outcome, which stay columns move with it.
Rows are the cohort stays with their severity inputs; missing values count
as 0 and the -1 'not measured' sentinel is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import correlations as corr
from carelake.operators.cohort import OUTCOMES
from carelake.operators.severity import SEVERITY_FEATURES
from carelake.plans.cohort import STAY_COHORT_SQL, SEVERITY_PER_STAY_SQL, cohort, cohort_with_severity
from carelake.plans.features import feature_table
from carelake.session import cut_lineage
from carelake.sources.store import write_and_read

#: Numeric stay columns correlated with the outcomes (outcomes included).
CORRELATION_COLUMNS = ["age", "gender", "weight", "height", "bmi", *SEVERITY_FEATURES, *OUTCOMES]


def correlation_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort stays with every correlation column filled with 0 where missing.

    Saved once (one row per stay): the correlation passes and the rank
    computation read it several times.
    """
    stays = cohort_with_severity(spark, source_dir)
    return cut_lineage(stays.select("corr_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                 for c in CORRELATION_COLUMNS]))


def pearson_correlations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of every stay column with each of the eight outcomes."""
    return corr.pearson(correlation_input(spark, source_dir), CORRELATION_COLUMNS, OUTCOMES)


def spearman_correlations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank correlation of every stay column with each outcome (ties share mean ranks)."""
    return corr.spearman(correlation_input(spark, source_dir), "corr_id", CORRELATION_COLUMNS, OUTCOMES)


def encoded_correlations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate every early event and category of the cohort stays with each outcome, by value and by rank; written as a table.

    Discharge year and kind of stay are left out, as they tell the outcome.
    """
    values = feature_table(spark, source_dir).filter(~F.col("feature").rlike("^(hospitaldischargeyear|unitstaytype)_") | (F.col("family") != "onehot"))
    found = corr.sparse_correlations(values, cohort(spark, source_dir), OUTCOMES, ["family", "feature"])
    return write_and_read(found, "encoded_correlations")


def outcome_correlations_job(spark: SparkSession, source_dir: str, k: int = 200) -> DataFrame:
    """Per outcome, the k columns of largest |r|, written as the correlation table."""
    top = corr.top_correlated(pearson_correlations_job(spark, source_dir), k)
    return write_and_read(top, "outcome_correlations")


# Reference SQL (DuckDB) of the correlations, used to test the Spark jobs.
_COLUMN_LIST = ", ".join(CORRELATION_COLUMNS)
_FILLED = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in CORRELATION_COLUMNS)
_SEV_SELECT = ", ".join(f"s.{c[4:]} AS {c}" for c in SEVERITY_FEATURES)
_WITH_INPUT = f"""WITH cohort AS ({STAY_COHORT_SQL}), sev AS ({SEVERITY_PER_STAY_SQL}),
stays AS (SELECT c.*, {_SEV_SELECT} FROM cohort c LEFT JOIN sev s ON s.patientunitstayid = c.corr_id),
base AS (SELECT corr_id, {_FILLED} FROM stays),
l AS (UNPIVOT base ON {_COLUMN_LIST} INTO NAME feature VALUE x),
t AS (UNPIVOT base ON {", ".join(OUTCOMES)} INTO NAME target VALUE y)
"""
_R = ("CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 "
      "THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END")

PEARSON_CORRELATIONS_SQL = _WITH_INPUT + f"""
SELECT feature, target, {_R} AS r FROM l JOIN t USING (corr_id) WHERE feature <> target GROUP BY feature, target
"""

SPEARMAN_CORRELATIONS_SQL = _WITH_INPUT + f""",
lr AS (SELECT corr_id, feature,
              rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS x
       FROM l),
tr AS (SELECT corr_id, target,
              rank() OVER (PARTITION BY target ORDER BY y) + (count(*) OVER (PARTITION BY target, y) - 1) / 2.0 AS y
       FROM t)
SELECT feature, target, {_R} AS r FROM lr JOIN tr USING (corr_id) WHERE feature <> target GROUP BY feature, target
"""

OUTCOME_CORRELATIONS_SQL = f"""
SELECT target, CAST(rn AS INTEGER) AS rank, feature, r FROM (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY abs(r) DESC NULLS LAST, feature) AS rn
  FROM ({PEARSON_CORRELATIONS_SQL})) WHERE rn <= 200
"""
