"""Physical-plan properties that matter at scale."""

from adpulse.operators import enrich as enr, pairs, rates
from adpulse.plans import preparation as prep, report_jobs as rj
from adpulse.sources.tables import read_ad_log, read_lookups


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pairs_are_broadcast_not_shuffled_with_the_log(spark, sf0001):
    plan = _plan(pairs.keep_top_pairs(read_ad_log(spark, sf0001), 500))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


def test_null_safe_joins_are_hash_joins(spark, sf0001):
    log = read_ad_log(spark, sf0001)
    df = rates.rate_rows(enr.enrich(pairs.keep_top_pairs(log, 500), read_lookups(spark, sf0001)))
    plan = _plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_wide_rows_stay_in_place_while_rates_are_joined(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        plan = _plan(rates.rate_rows(read_ad_log(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") >= 9 and "hashpartitioning" not in plan


def test_rates_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = _plan(rates.click_totals(read_ad_log(spark, sf0001), "user_id"))
    assert "partial_sum" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(prep.count_pairs_job(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<ad_id:string,query_id:string>" in scan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(rj.top_pairs_per_advertiser_job(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_report_uses_a_cartesian_product(spark, sf0001):
    for job in (rj.user_activity_skew_job, rj.advertiser_ctr_report_job, rj.log_quality_report_job,
                rj.lookup_coverage_job, rj.unseen_category_rate_job, rj.lookup_key_audit_job):
        plan = _plan(job(spark, sf0001))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__
