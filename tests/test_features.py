import pytest

from carelake.plans import features as pf
from tests.oracle import assert_matches_sql

FEATURE_CASES = [
    (pf.fill_and_clip_job, pf.FILL_AND_CLIP_SQL),
    (pf.robust_scale_job, pf.ROBUST_SCALE_SQL),
    (pf.scale_target_job, pf.SCALE_TARGET_SQL),
    (pf.site_feature_vocabulary_job, pf.SITE_FEATURE_VOCABULARY_SQL),
    (pf.one_hot_encode_job, pf.ONE_HOT_ENCODE_SQL),
    (pf.cumulative_features_job, pf.CUMULATIVE_FEATURES_SQL),
    (pf.assemble_examples_job, pf.ASSEMBLE_EXAMPLES_SQL),
    (pf.drop_rare_values_job, pf.DROP_RARE_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", FEATURE_CASES, ids=[j.__name__ for j, _ in FEATURE_CASES])
def test_feature_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_site_feature_vocabulary_matches_sql(spark, small):
    assert_matches_sql(pf.site_feature_vocabulary_job(spark, small), small, pf.SITE_FEATURE_VOCABULARY_SQL)
