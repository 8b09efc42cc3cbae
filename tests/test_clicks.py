"""Click-rate jobs against SQL over the same tables, and the laws they promise."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.columns import LINES_SCHEMA
from adpulse.operators import attach, history, rates, similarity
from adpulse.operators.delivery import dated_train_lines
from adpulse.operators.slots import ad_and_slot_effects
from adpulse.sources.tables import read_ad_log, read_lookups


def _line(day, number, clicks, arrived, ad="a"):
    # an invented log line
    text = "\t".join([str(clicks), "10", "u", ad, "v", "2", "1", "q", "k", "t", "d", "0"])
    return (f"train/{day and 'day=' + day}/x.tsv", number, text, dt.datetime.fromisoformat(arrived))


def test_late_lines_count_from_the_day_after_they_arrived(spark):
    lines = spark.createDataFrame([
        _line("2026-03-01", 1, 4, "2026-03-02T00:00:00"), _line("2026-03-01", 2, 9, "2026-03-05T07:00:00"), _line("2026-03-02", 3, 0, "2026-03-02T09:00:00"),
        _line("2026-03-03", 4, 1, "2026-03-04T00:00:00"), _line("2026-03-05", 5, 1, "2026-03-06T00:00:00"), _line("2026-03-06", 6, 1, "2026-03-07T00:00:00"),
        _line("2026-03-06", 7, 1, "2026-03-07T00:00:00", ad="new"), _line("", 8, 5, "2026-03-01T00:00:00")], LINES_SCHEMA)
    found = history.point_in_time_rates(dated_train_lines(lines), ["ad_id"])
    assert {r.line_no: r.ad_id_prior_rate_norm for r in found.collect()} == {
        1: None, 2: None, 3: None, 4: pytest.approx(0.5 * 4 / 20), 5: pytest.approx(0.5 * 5 / 30), 6: pytest.approx(0.5 * 14 / 40), 7: None, 8: None}
    empty = dated_train_lines(lines.limit(0))
    assert history.point_in_time_rates(empty).collect() == []
    assert [tuple(r) for r in history.rate_drift(empty, "2026-03-15").collect()] == [(x, 0, 0, None, None, None) for x in history.IDENTIFIERS]


def test_large_values_move_wide_rows_once(spark, sf0001):
    rows = read_ad_log(spark, sf0001).withColumn("wide", F.lit("text"))
    targets = [("ad_rate", ["ad_id"]), ("user_rate", ["user_id"]), ("pair_rate", ["ad_id", "query_id"])]
    table = attach.value_table([(n, k, rates.click_totals(rows, k).select(*k, F.col("click_rate").alias("value"))) for n, k in targets])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = attach.attach_values(rows, table, targets, broadcast_bytes=0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 4 and plan.count("hashpartitioning(_row") == 2
        assert len([line for line in plan.splitlines() if "FileScan" in line and "wide#" in line]) == 1
        key = lambda r: str(tuple(r))
        assert sorted(shuffled.collect(), key=key) == sorted(attach.attach_values(rows, table, targets).collect(), key=key)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _slot_log(spark, rows):
    return spark.createDataFrame(rows, "ad_id string, depth int, position int, click int, impression int")


def test_expected_clicks_add_up_per_ad_and_slot(spark, sf0001):
    rows = ad_and_slot_effects(read_ad_log(spark, sf0001)).toPandas()
    assert (rows[["ad_rate", "slot_factor", "expected_clicks"]] >= 0).all(axis=None)
    for keys in (["ad_id"], ["depth", "position"]):
        sums = rows.groupby(keys, dropna=False)[["clicks", "expected_clicks"]].sum()
        assert np.allclose(sums.clicks, sums.expected_clicks, rtol=1e-3)
    assert (rows.impressions * rows.slot_factor).sum() == pytest.approx(rows.impressions.sum())


def test_planted_ad_and_slot_effects_come_back(spark):
    # made-up clicks that are exactly ad rate x slot factor, one ad without a name, one never clicked
    ads, slots = {"a": 0.1, "b": 0.3, None: 0.2, "never": 0.0}, {(1, 1): 1.0, (2, 1): 2.0, (2, 2): 0.5, (3, 3): 0.0}
    log = [(ad, *slot, round(1000 * n * rate * factor), 1000 * n) for i, (ad, rate) in enumerate(ads.items())
           for j, (slot, factor) in enumerate(slots.items()) for n in [1 + (i + j) % 3]]
    invalid = [("a", 1, 2, 5, 10), ("a", 1, 1, 11, 10), ("a", 1, 1, None, 10), ("a", None, 1, 1, 10)]
    found = ad_and_slot_effects(_slot_log(spark, log + invalid)).collect()
    assert len(found) == 16 and all(r.expected_clicks == pytest.approx(r.clicks, rel=1e-4) for r in found)
    unclicked = ad_and_slot_effects(_slot_log(spark, [("a", 1, 1, 0, 5), ("b", 2, 1, 0, 5)])).collect()
    assert [(r.ad_rate, r.slot_factor, r.expected_clicks) for r in unclicked] == [(0, 0, 0)] * 2
    assert ad_and_slot_effects(_slot_log(spark, [])).collect() == []


def test_pairs_of_texts_move_words_and_not_weights(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = similarity.query_ad_similarity(read_ad_log(spark, sf0001), read_lookups(spark, sf0001))
        plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [part for part in plan.split("\n\n") if "Exchange\n" in part and "text_id#" in part and "norm#" in part]
    assert len(moved) == 3 and not any("weights#" in part for part in moved)
