import pytest

from adpulse.plans import report_jobs as rj
from tests.oracle import assert_same, duck

CASES = [
    (rj.position_ctr_table_job, rj.POSITION_CTR_TABLE_SQL),
    (rj.advertiser_ctr_report_job, rj.ADVERTISER_CTR_REPORT_SQL),
    (rj.top_ads_by_clicks_job, rj.TOP_ADS_BY_CLICKS_SQL),
    (rj.demographic_ctr_job, rj.DEMOGRAPHIC_CTR_SQL),
    (rj.user_activity_skew_job, rj.USER_ACTIVITY_SKEW_SQL),
    (rj.top_pairs_per_advertiser_job, rj.TOP_PAIRS_PER_ADVERTISER_SQL),
    (rj.unseen_category_rate_job, rj.UNSEEN_CATEGORY_RATE_SQL),
    (rj.lookup_coverage_job, rj.LOOKUP_COVERAGE_SQL),
    (rj.label_summary_job, rj.LABEL_SUMMARY_SQL),
    (rj.top_queries_with_tokens_job, rj.TOP_QUERIES_WITH_TOKENS_SQL),
    (rj.enrich_unlabelled_log_job, rj.ENRICH_UNLABELLED_LOG_SQL),
    (rj.log_quality_report_job, rj.LOG_QUALITY_REPORT_SQL),
    (rj.dedupe_log_rows_job, rj.DEDUPE_LOG_ROWS_SQL),
    (rj.lookup_key_audit_job, rj.LOOKUP_KEY_AUDIT_SQL),
    (rj.profile_conflicts_job, rj.PROFILE_CONFLICTS_SQL),
    (rj.file_arrival_report_job, rj.FILE_ARRIVAL_REPORT_SQL),
    (rj.approx_heavy_pairs_job, rj.APPROX_HEAVY_PAIRS_SQL),
    (rj.query_keyword_overlap_ctr_job, rj.QUERY_KEYWORD_OVERLAP_CTR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_small_scale(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_distinct_estimates_within_bound(spark, sf001):
    got = {r.target: r.distinct_estimate for r in rj.approx_distinct_counts_job(spark, sf001).collect()}
    cols = ["display_url", "ad_id", "advertiser_id", "query_id", "keyword_id", "title_id",
            "description_id", "user_id"]
    sql = " UNION ALL ".join(f"SELECT '{c}', count(DISTINCT {c}) FROM ad_log" for c in cols)
    sql += " UNION ALL SELECT 'ad_id,query_id', count(*) FROM (SELECT DISTINCT ad_id, query_id FROM ad_log WHERE ad_id IS NOT NULL AND query_id IS NOT NULL)"
    _, exact = duck(sf001, sql)
    assert set(got) == {t for t, _ in exact}
    for t, n in exact:
        bound = 2 if n < 100 else 0.02 * n
        assert abs(got[t] - n) <= bound, (t, got[t], n)


def test_reach_estimates_within_bound(spark, sf001):
    got = {r.ad_id: (r.rows, r.users_estimate) for r in rj.approx_users_per_ad_job(spark, sf001).collect()}
    _, exact = duck(sf001, "SELECT ad_id, count(*), count(DISTINCT user_id) FROM ad_log GROUP BY ad_id")
    assert len(got) == len(exact)
    for ad, rows, users in exact:
        assert got[ad][0] == rows
        bound = 2 if users < 50 else 0.05 * users
        assert abs(got[ad][1] - users) <= bound


def test_rate_quantiles_are_ranked_rates(spark, sf001):
    got = rj.approx_pair_rate_quantiles_job(spark, sf001).collect()
    _, rates = duck(sf001, "SELECT sum(click)::DOUBLE / NULLIF(sum(impression), 0) AS r FROM ad_log "
                           "GROUP BY ad_id, query_id HAVING r IS NOT NULL ORDER BY r")
    values = [r for (r,) in rates]
    m = len(values)
    assert [r.p for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.rate_estimate]
        assert ranks, r
        assert min(abs(k - r.p * m) for k in ranks) <= 0.01 * m + 1
