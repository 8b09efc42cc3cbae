import math

import pytest
from pyspark.ml import PipelineModel

from adpulse.operators import model as m
from adpulse.operators.delivery import dated_train_lines
from adpulse.plans import model_jobs as mj
from adpulse.sources.tables import read_log_lines, read_lookups
from tests.oracle import assert_same, duck

EXACT = [
    (mj.index_categories_job, mj.INDEX_CATEGORIES_SQL),
    (mj.one_hot_encode_job, mj.ONE_HOT_ENCODE_SQL),
    (mj.encode_categoricals_job, mj.ENCODE_CATEGORICALS_SQL),
    (mj.assemble_features_job, mj.ASSEMBLE_FEATURES_SQL),
    (mj.export_training_set_job, mj.EXPORT_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_encoding_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_index_matches_sql_at_small_scale(spark, sf001):
    assert_same(mj.index_categories_job(spark, sf001), sf001, mj.INDEX_CATEGORIES_SQL)


def test_error_mode_drops_last_level_and_rejects_null(spark):
    # invented rows: three users, one NULL
    df = spark.createDataFrame([("u1",), ("u1",), ("u2",), ("u3",)], "user_id string")
    rows = mj.one_hot(df, "user_id", "error").collect()
    assert {r.value: (r.width, r.active) for r in rows} == {"u1": (2, 0), "u2": (2, 1), "u3": (2, None)}
    with_null = df.union(spark.createDataFrame([(None,)], "user_id string"))
    with pytest.raises(Exception):
        mj.one_hot(with_null, "user_id", "error").collect()
    keep = {r.value: (r.width, r.active) for r in mj.one_hot(with_null, "user_id", "keep").collect()}
    assert keep == {"u1": (3, 0), "u2": (3, 1), "u3": (3, 2), None: (3, None)}


def test_hand_worked_vectors(spark):
    # invented seven-row log: users and ads each map to ranks 0, 1, 2
    df = spark.createDataFrame(
        [("u1", "a1"), ("u2", "a1"), ("u9", "a1"), ("u1", "a2"), ("u2", "a2"), ("u1", "a3"), ("u2", "a2")],
        "user_id string, ad_id string")
    for mode, width, first, third in [("keep", 6, [0, 3], [2, 3]), ("error", 4, [0, 2], [2])]:
        enc = m.encoding_pipeline(["user_id", "ad_id"], ["user_id", "ad_id"], mode).fit(df)
        out = enc.transform(df).select(m.vector_width(m.F.col("features")).alias("w"),
                                       m.active_positions(m.F.col("features")).alias("a")).collect()
        assert out[0].w == width and out[0].a == first and out[2].a == third


def _labels(data_dir):
    _, rows = duck(data_dir, f"WITH {mj.rated_ctes_sql()} SELECT pair_rate_norm FROM rated WHERE pair_rate_norm IS NOT NULL")
    values = [r[0] for r in rows]
    mean = sum(values) / len(values)
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    return values, std


def test_forest_predictions_are_sane(spark, sf0001):
    labels, std = _labels(sf0001)
    rows = mj.train_forest_job(spark, sf0001).collect()
    assert len(rows) == len(labels)
    lo, hi = min(labels), max(labels)
    assert all(lo - 1e-12 <= r.prediction <= hi + 1e-12 for r in rows)
    rmse = math.sqrt(sum((r.label - r.prediction) ** 2 for r in rows) / len(rows))
    assert rmse < std


def test_evaluate_rmse_is_exact_formula(spark, sf0001):
    labels, std = _labels(sf0001)
    r = mj.evaluate_rmse_job(spark, sf0001).collect()[0]
    assert r.rows == len(labels)
    assert abs(r.label_std - std) < 1e-12
    assert 0 <= r.rmse < r.label_std


def test_folds_cover_the_labelled_rows(spark, sf0001):
    labels, _ = _labels(sf0001)
    run = mj.ModelRun(spark, sf0001)
    scores, path = mj.cross_validate(run)
    folds = scores.collect()
    assert sorted(f.fold for f in folds) == [1, 2, 3, 4, 5]
    assert sum(f.rows for f in folds) == len(labels)
    assert all(math.isfinite(f.rmse) and f.rmse > 0 for f in folds)
    scored = PipelineModel.load(path).transform(run.rows)
    assert scored.where("prediction between 0 and 1").count() == run.rows.count()
    grouped = mj.pair_grouped_cross_validate_job(spark, sf0001).collect()
    assert sum(f.rows for f in grouped) == len(labels) and all(f.rows > 0 for f in grouped)
    _, pairs = duck(sf0001, f"WITH {mj.rated_ctes_sql()} SELECT count(*) FROM (SELECT DISTINCT ad_id, query_id FROM rated WHERE pair_rate_norm IS NOT NULL)")
    assert sum(f.pairs for f in grouped) == pairs[0][0]


def test_fit_is_bounded_and_scores_cover_all_rows(spark, sf0001):
    labels, std = _labels(sf0001)
    run = mj.ModelRun(spark, sf0001, limit=400, values=200)
    model = run.fit()
    assert len(labels) > 800 and model.stages[-1].numFeatures == 200
    assert m.fit_sample(run.labelled, 400).count() < 480
    rows = model.transform(run.rows).select("label", "prediction").collect()
    known = [r for r in rows if r.label is not None]
    assert len(rows) == run.rows.count() and len(known) == len(labels)
    assert all(min(labels) - 1e-12 <= r.prediction <= max(labels) + 1e-12 for r in rows)
    assert math.sqrt(sum((r.label - r.prediction) ** 2 for r in known) / len(known)) < std


def test_small_samples_are_all_rows(spark):
    # invented rows: 90 with a label, 10 without
    rows = spark.range(100).select("id", m.F.when(m.F.col("id") < 90, m.F.col("id") / 90).alias("label"))
    assert sorted(r.id for r in m.fit_sample(rows).collect()) == list(range(90))
    assert m.fit_sample(rows.where("label is null")).count() == 0


def test_grid_search_picks_one(spark, sf0001):
    rows = mj.grid_search_job(spark, sf0001).collect()
    assert [(r.num_trees, r.max_depth, r.chosen) for r in rows] == [(20, 5, True)]
    assert math.isfinite(rows[0].avg_rmse) and rows[0].avg_rmse > 0


def test_scoring_keeps_every_row_and_equal_inputs_score_equal(spark, sf0001):
    scored = mj.train_and_score_ctr_model_job(spark, sf0001).collect()
    _, n = duck(sf0001, f"WITH {mj.rated_ctes_sql()} SELECT count(*) FROM rated")
    assert len(scored) == n[0][0]
    unl = mj.score_unlabelled_log_job(spark, sf0001).collect()
    seen = {}
    for r in unl:
        key = (r.user_id, r.gender, r.ad_id, r.query_id, r.keyword_id, r.title_id,
               r.description_id, r.advertiser_id)
        assert seen.setdefault(key, r.prediction) == r.prediction


def test_every_joined_row_is_scored_with_either_feature_set(spark, sf0001):
    labels, std = _labels(sf0001)
    rows = mj.score_rows_job(spark, sf0001).collect()
    joined = mj.enr.enrich(mj.read_ad_log(spark, sf0001), read_lookups(spark, sf0001)).count()
    assert len(rows) == joined and all(min(labels) - 1e-12 <= r.prediction <= max(labels) + 1e-12 for r in rows)
    rated = mj.train_forest_with_rate_features_job(spark, sf0001).collect()
    assert len(rated) == len(labels)
    assert math.sqrt(sum((r.label - r.prediction) ** 2 for r in rated) / len(rated)) < std


def test_importances_cover_every_slot_and_add_up(spark, sf0001):
    rows = mj.forest_feature_importance_job(spark, sf0001).collect()
    wide = mj.assemble_features_job(spark, sf0001).select("features_width").first()[0]
    assert sorted(r.position for r in rows) == list(range(wide))
    assert len({(r.block, r.value) for r in rows}) == wide
    assert min(r.importance for r in rows) >= 0 and sum(r.importance for r in rows) == pytest.approx(1)
    assert sum(r.importance > 0 for r in rows) <= 620
    assert sum({r.block: r.block_importance for r in rows}.values()) == pytest.approx(1)


def test_late_clicks_change_no_prediction_of_the_backtest(spark, sf0001):
    lines, lookups, split = dated_train_lines(read_log_lines(spark, sf0001)), read_lookups(spark, sf0001), "2026-03-15"
    late = m.F.col("log_day") >= split
    key = lambda r: (r.source_file, r.line_no)
    rows = sorted(mj.backtest(lines, lookups, split).collect(), key=key)
    unclicked = lines.withColumn("click", m.F.when(late, 0).otherwise(m.F.col("click")))
    other = sorted(mj.backtest(unclicked, lookups, split).collect(), key=key)
    assert rows and list(map(key, rows)) == list(map(key, other))
    assert [r.prediction for r in rows] == pytest.approx([r.prediction for r in other])
    assert {r.label for r in other} <= {0.0, None} and any(r.label for r in rows)
    assert all(str(r.log_day) >= split and 0 <= r.prediction <= 1 for r in rows)
    joined = mj.enr.enrich(lines.where(late), lookups)
    assert len(rows) == joined.count()
    clicks = {tuple(r)[:2]: r for r in joined.groupBy("ad_id", "query_id").agg(m.F.sum("click").alias("c"), m.F.sum("impression").alias("i")).collect()}
    for r in rows:
        total = clicks[r.ad_id, r.query_id]
        assert r.label == (pytest.approx(total.c / total.i * r.position / r.depth) if total.i and r.depth else None)


def test_values_with_slots_explain_the_most_variance(spark):
    # invented rows: ad a2 has the highest labels, the rare u9 the next most telling, NULLs never count
    data = [("u1", "a1", 0.1)] * 20 + [("u2", "a2", 0.9)] * 5 + [("u9", "a1", 0.8), (None, None, 5.0), ("u3", "a3", None)]
    rows = spark.createDataFrame(data, "user_id string, ad_id string, label double")
    known = [r for r in data if r[2] is not None]
    mean = sum(r[2] for r in known) / len(known)
    gain = {}
    for i, c in enumerate(["user_id", "ad_id"]):
        for v in {r[i] for r in known if r[i]}:
            own = [r[2] for r in known if r[i] == v]
            gain[c, v] = len(own) * len(known) / (len(known) - len(own)) * (sum(own) / len(own) - mean) ** 2
    for k in (1, 3, 10):
        best = sorted(gain, key=lambda g: (-round(gain[g], 9), g))[:k]
        found = m.telling_values(rows, ["user_id", "ad_id"], k)
        assert {(c, v) for c in found for v in found[c]} == set(best)


def test_a_column_without_values_has_no_slots(spark):
    # invented rows: only ads are known
    rows = spark.createDataFrame([(f"a{i % 4}", i % 4 / 4) for i in range(80)], "ad_id string, label double")
    for c in set(mj.ASSEMBLED_BLOCKS) - {"ad_id"}:
        rows = rows.withColumn(c, m.F.lit(None).cast("string"))
    scored = m.fit_forest(rows).transform(rows).select("ad_id", "label", "prediction").distinct().collect()
    assert len(scored) == 4 and all(0 <= r.prediction <= 0.75 for r in scored)
