import pytest

from adpulse.plans import preparation as prep
from tests.oracle import assert_same

CASES = [
    (prep.count_pairs_job, prep.COUNT_PAIRS_SQL),
    (prep.top_pairs_job, prep.TOP_PAIRS_SQL),
    (prep.keep_top_pairs_job, prep.KEEP_TOP_PAIRS_SQL),
    (prep.pair_rate_label_job, prep.PAIR_RATE_LABEL_SQL),
    (prep.join_query_tokens_job, prep.JOIN_QUERY_TOKENS_SQL),
    (prep.join_keyword_tokens_job, prep.JOIN_KEYWORD_TOKENS_SQL),
    (prep.join_title_tokens_job, prep.JOIN_TITLE_TOKENS_SQL),
    (prep.join_description_tokens_job, prep.JOIN_DESCRIPTION_TOKENS_SQL),
    (prep.join_user_profile_job, prep.JOIN_USER_PROFILE_SQL),
    (prep.enrich_log_job, prep.ENRICH_LOG_SQL),
    (prep.count_rows_job, prep.COUNT_ROWS_SQL),
    (prep.identifier_rate_features_job, prep.IDENTIFIER_RATE_FEATURES_SQL),
    (prep.rated_log_job, prep.RATED_LOG_SQL),
    (prep.identifier_click_totals_job, prep.IDENTIFIER_CLICK_TOTALS_SQL),
    (prep.pair_click_totals_job, prep.PAIR_CLICK_TOTALS_SQL),
    (prep.attach_key_rate_job, prep.ATTACH_KEY_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[10:13], ids=[c[0].__name__ for c in CASES[:4] + CASES[10:13]])
def test_matches_sql_at_small_scale(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_preview_is_ordered(spark, odd):
    assert_same(prep.preview_rows_job(spark, odd), odd, prep.PREVIEW_ROWS_SQL, ordered=True)
