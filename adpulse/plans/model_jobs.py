"""Model jobs: vocabularies, one-hot encoding, the exported training set, the forest,
its evaluation, cross-validation and scoring, each a function of ``(spark, data_dir)``.

All of them start from the rated log, written once as Parquet so that fitting, folding
and scoring read files instead of re-running the preparation.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.columns import (ASSEMBLED_BLOCKS, CATEGORICAL_COLUMNS, ENRICHED_COLUMNS, LOG_COLUMNS, PAIR_KEYS,
                             RATE_COLUMNS, UNLABELLED_COLUMNS)
from adpulse.functions import click_rate
from adpulse.operators import enrich as enr
from adpulse.operators import model as m
from adpulse.operators.backoff import backoff_rates
from adpulse.operators.comparison import compare_models
from adpulse.operators.delivery import dated_train_lines
from adpulse.operators.encoding import SlotEncoder, category_index, read_as_vectors
from adpulse.operators.logistic import ClickModel
from adpulse.operators.pairs import keep_top_pairs
from adpulse.operators.rates import attach_rate, pair_rate_label
from adpulse.plans.materialize import materialize
from adpulse.plans.preparation import DEFAULT_N, pair_labelled_log, rated_log
from adpulse.plans.reference_sql import rated_ctes as rated_ctes_sql
from adpulse.plans.staging import run_stage, work_folder
from adpulse.sources.tables import read_ad_log, read_log_lines, read_lookups, read_unlabelled_log


def rated_table(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    return materialize(spark, rated_log(spark, data_dir, n), "rated")


def labelled_table(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The enriched log with the pair rate only, which is all that encoding and label need."""
    return materialize(spark, pair_labelled_log(spark, data_dir, n), "labelled")


# ---------------------------------------------------------------- encoding

def index_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value of the nine categorical columns with its frequency rank."""
    return category_index(pair_labelled_log(spark, data_dir))


def one_hot(rated: DataFrame, column: str = "user_id", mode: str = "keep") -> DataFrame:
    """``value, width, active`` per row for one categorical column.

    In ``"keep"`` mode NULL and unseen values set no slot; in ``"error"`` mode a NULL fails
    the job and the rarest value has no slot, so the block is one narrower.
    """
    if mode not in ("keep", "error"):
        raise ValueError("mode is 'keep' or 'error'")
    encoder = SlotEncoder(rated, [column])
    slot, width = F.col(f"{column}_slot"), encoder.widths[column]
    if mode == "error":
        width -= 1
        slot = F.when(slot.isNull(), F.raise_error(F.lit(f"{column} has a value without a slot")).cast("int")).when(slot < width, slot)
    return encoder.encode(rated).select(F.col(column).alias("value"), F.lit(width).alias("width"), slot.alias("active"))


def one_hot_encode_job(spark: SparkSession, data_dir: str, column: str = "user_id",
                       mode: str = "keep") -> DataFrame:
    """One column of the rated log as a one-hot vector per row."""
    return one_hot(labelled_table(spark, data_dir), column, mode)


def encode_categoricals_job(spark: SparkSession, data_dir: str,
                            shown=("user_id", "ad_id")) -> DataFrame:
    """The nine columns encoded together; the value, index, active slot and width of the
    ``shown`` columns are returned.  NULL has the index behind the last slot."""
    rated = labelled_table(spark, data_dir)
    encoder = SlotEncoder(rated, CATEGORICAL_COLUMNS)
    cols = []
    for c in shown:
        slot, width = F.col(f"{c}_slot"), F.lit(encoder.widths[c])
        cols += [F.col(c), F.coalesce(slot, width).cast("double").alias(f"{c}_idx"), slot.alias(f"{c}_active"), width.alias(f"{c}_width")]
    return encoder.encode(rated).select(*cols)


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight blocks side by side in the fixed order: width and active positions."""
    rated = labelled_table(spark, data_dir)
    encoder = SlotEncoder(rated, ASSEMBLED_BLOCKS)
    return encoder.encode(rated).select(*ASSEMBLED_BLOCKS, F.lit(encoder.width).alias("features_width"), encoder.active().alias("active"))


# ---------------------------------------------------------------- training set and forest

class ModelRun:
    """The rated log with its label, its exported training set and the fitted models."""

    def __init__(self, spark: SparkSession, data_dir: str = None, n: int = DEFAULT_N, numeric=(), out_dir: str = None,
                 rated: DataFrame = None, **fit_settings):
        """``fit_settings`` are ``limit``, ``values`` and ``partitions`` of ``operators.model.fit_forest``."""
        self.spark, self.numeric, self.fit_settings = spark, list(numeric), fit_settings
        self.root = out_dir or work_folder(spark, "model")
        rated = rated if rated is not None else (rated_table if numeric else labelled_table)(spark, data_dir, n)
        self.rows = m.with_label(rated.fillna(0, subset=self.numeric) if numeric else rated)
        self.labelled = self.rows.where(F.col("label").isNotNull())

    def export_training_set(self, path: str = None, mode: str = "error") -> DataFrame:
        """Write exactly ``features, label`` as Parquet and return the table read back.

        The vector has one slot for every value of the rated log, from a vocabulary table.
        ``mode`` says what an existing output means, see ``plans.staging.run_stage``."""
        def write(target):
            encoder = SlotEncoder(self.rows, ASSEMBLED_BLOCKS)
            slots = encoder.encode(self.rows.select(*ASSEMBLED_BLOCKS, "label"))
            vectors = read_as_vectors(slots.select(encoder.active().alias("active"), "label"), "active", encoder.width)
            vectors.select("features", "label").write.parquet(target)

        return self.spark.read.parquet(run_stage(self.spark, path or f"{self.root}/training_set", write, mode))

    def fit(self, rows: DataFrame = None, rf=None):
        """Encoder and forest fitted on the labelled rows, or on ``rows``."""
        return m.fit_forest(self.labelled if rows is None else rows, self.numeric, rf, **self.fit_settings)

    def k_fold(self, fold: F.Column, rf=None, folds: int = m.NUM_FOLDS) -> DataFrame:
        """Out-of-fold predictions of all labelled rows: for each fold, a forest fitted on the
        other folds scores it.  ``fold`` is 0-based; the result carries ``fold`` 1..folds."""
        columns = [*ASSEMBLED_BLOCKS, *self.numeric, "label"]
        data = materialize(self.spark, self.labelled.select(*columns, (fold + 1).cast("int").alias("fold")), "folds")
        parts = [self.fit(data.where(F.col("fold") != f), rf).transform(data.where(F.col("fold") == f))
                 for f in range(1, folds + 1)]
        return reduce(DataFrame.unionByName, [p.select(*columns, "fold", "prediction") for p in parts])


def export_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set written as Parquet, reported as width, active positions, values."""
    ts = ModelRun(spark, data_dir).export_training_set()
    vec = F.col("features")
    return ts.select(m.vector_width(vec).alias("features_width"),
                     m.active_positions(vec).alias("active"),
                     m.active_values(vec).alias("active_values"), "label")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default forest, with its predictions for all labelled rows."""
    run = ModelRun(spark, data_dir)
    return run.fit().transform(run.labelled).select("label", "prediction")


def feature_importance(run: ModelRun) -> DataFrame:
    """``block, value, position, importance, block_importance`` of every slot of the training
    set: which identifier values the forest's splits use, scaled to add up to 1."""
    stages = run.fit().stages
    values = [(block, value) for block, labels in zip(stages[0].getInputCols(), stages[0].labelsArray) for value in labels]
    weights = stages[-1].featureImportances
    used = [(*values[i], float(w)) for i, w in zip(weights.indices.tolist(), weights.values.tolist())]
    used = run.spark.createDataFrame(used, "block string, value string, importance double")
    encoder = SlotEncoder(run.rows, ASSEMBLED_BLOCKS)
    offsets = run.spark.createDataFrame(list(encoder.offsets.items()), "block string, offset int")
    slots = encoder.table.select(F.col("target").alias("block"), F.col("key_1").alias("value"), F.col("value").alias("slot"))
    totals = offsets.join(used.groupBy("block").agg(F.sum("importance").alias("total")), "block", "left")
    return (slots.join(F.broadcast(totals), "block").join(F.broadcast(used), ["block", "value"], "left")
                 .select("block", "value", (F.col("offset") + F.col("slot")).alias("position"),
                         F.coalesce("importance", F.lit(0.0)).alias("importance"),
                         F.coalesce("total", F.lit(0.0)).alias("block_importance")))


def forest_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance of every identifier value for the default forest."""
    return feature_importance(ModelRun(spark, data_dir))


def evaluate_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the fitted forest over the labelled rows, and the label's deviation."""
    run = ModelRun(spark, data_dir)
    return run.fit().transform(run.labelled).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
        F.stddev_pop("label").alias("label_std"))


def cross_validate(run: ModelRun):
    """Score five random folds (fixed seed), then refit the forest on the labelled rows.

    Returns the rows and RMSE of each fold's held-out predictions, and the path of the saved
    refit model, which scores other rows."""
    scores = m.fold_rmse(run.k_fold(m.random_fold()), "fold").select("fold", "rows", "rmse")
    path = f"{run.root}/forest-{uuid.uuid4().hex[:12]}"
    run.fit().save(path)
    return scores, path


def cross_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and RMSE of five random folds; the refit forest is saved."""
    return cross_validate(ModelRun(spark, data_dir))[0]


def pair_grouped_cross_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds that keep every (ad, query) pair whole: pairs, rows and RMSE per fold."""
    scored = ModelRun(spark, data_dir).k_fold(m.pair_fold())
    return (scored.groupBy("fold")
                  .agg(F.count_distinct(F.struct("ad_id", "query_id")).alias("pairs"),
                       F.count(F.lit(1)).alias("rows"),
                       F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")))


def grid_search(run: ModelRun, grid=None) -> list:
    """``(num_trees, max_depth, mean five-fold RMSE)`` of every candidate in ``grid``, or of the
    default forest.  All candidates share the same folds (fixed seed)."""
    rows = []
    for trees, depth in grid or [(m.DEFAULT_TREES, m.DEFAULT_DEPTH)]:
        per_fold = m.fold_rmse(run.k_fold(m.random_fold(), m.forest(trees, depth)), "fold")
        rows.append((int(trees), int(depth), float(per_fold.agg(F.avg("rmse")).first()[0])))
    return rows


def grid_search_job(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Every grid candidate's mean five-fold RMSE; the lowest is chosen, the first of equals."""
    rows = grid_search(ModelRun(spark, data_dir), grid)
    best = min(range(len(rows)), key=lambda i: (rows[i][2], i))
    return spark.createDataFrame([(*row, i == best) for i, row in enumerate(rows)],
                                 "num_trees int, max_depth int, avg_rmse double, chosen boolean")


def write_metrics(spark: SparkSession, folder: str, metrics: dict) -> str:
    """A one-row JSON report next to the outputs, in a fresh folder per run."""
    path = f"{folder}/metrics/run-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(path)
    return path


def train_and_score(run: ModelRun, grid=None) -> DataFrame:
    """Export the training set, cross-validate the forest (five folds), refit the best
    candidate and score every rated row; its mean RMSE is written as a report."""
    run.export_training_set(mode="reuse")
    trees, depth, run.cv_rmse = min(grid_search(run, grid), key=lambda row: row[2])
    write_metrics(run.spark, run.root, {"cv_rmse": run.cv_rmse, "folds": m.NUM_FOLDS})
    scored = run.fit(rf=m.forest(trees, depth)).transform(run.rows)
    return scored.select("ad_id", "query_id", "user_id", "depth", "position", "label", "prediction")


def train_and_score_ctr_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, export, cross-validate and score every rated row."""
    return train_and_score(ModelRun(spark, data_dir))


def train_forest_with_rate_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest on the one-hot blocks plus age, position, depth and the eight rates."""
    run = ModelRun(spark, data_dir, numeric=["age", "position", "depth"] + RATE_COLUMNS)
    return run.fit().transform(run.labelled).select("ad_id", "query_id", "label", "prediction")


def score_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest applied to the whole enriched log, not only the top pairs."""
    model = ModelRun(spark, data_dir).fit()
    rows = enr.enrich_without_texts(read_ad_log(spark, data_dir), read_lookups(spark, data_dir))
    return model.transform(rows).select(*LOG_COLUMNS, "gender", "prediction")


def score_unlabelled_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled log, enriched, scored by the forest trained on the rated log."""
    model = ModelRun(spark, data_dir).fit()
    rows = enr.enrich_without_texts(read_unlabelled_log(spark, data_dir), read_lookups(spark, data_dir))
    return model.transform(rows).select(*UNLABELLED_COLUMNS, "gender", "age", "prediction")


def backtest(lines: DataFrame, lookups: dict, split: str, n: int = DEFAULT_N) -> DataFrame:
    """Train on the log days before ``split`` and score the lines of the days from then on.

    ``lines`` are dated training lines; those without a log day take no part.  Pair choice,
    vocabularies, labels and forest come from early lines only.  Every late line that all
    lookups know is scored; ``label`` is its pair's normalised click rate over the late rows.
    The RMSE over rows with a label is written as a report to the run's folder.
    """
    spark = lines.sparkSession
    early = enr.enrich(keep_top_pairs(lines.where(F.col("log_day") < split).select(*LOG_COLUMNS), n), lookups)
    early = pair_rate_label(materialize(spark, early.select(*ENRICHED_COLUMNS), "early_enriched"))
    run = ModelRun(spark, rated=materialize(spark, early, "early_labelled"))
    model = run.fit()
    late = enr.enrich_without_texts(lines.where(F.col("log_day") >= split), lookups)
    late = materialize(spark, late.select(*lines.columns, "gender"), "late_enriched")
    scored = model.transform(attach_rate(late, PAIR_KEYS, "label"))
    scored = materialize(spark, scored.select(*lines.columns, "label", "prediction"), "backtest")
    report = scored.agg(F.count("label").alias("rows"), F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"))
    write_metrics(spark, run.root, report.first().asDict())
    return scored


def backtest_click_rate_model_job(spark: SparkSession, data_dir: str, split: str = "2026-03-15") -> DataFrame:
    """The click-rate forest of the early log days, applied to the later days."""
    lines = materialize(spark, dated_train_lines(read_log_lines(spark, data_dir)), "dated_lines")
    return backtest(lines, read_lookups(spark, data_dir), split).select(
        "source_file", "line_no", "log_day", "ad_id", "query_id", "user_id", "depth", "position", "label", "prediction")


def compare_click_models(lines: DataFrame, lookups: dict, split: str) -> DataFrame:
    """Forest, logistic model, back-off rates and the plain average, built on the log days
    before ``split`` and compared on the later lines that the forest can score."""
    early = lines.where(F.col("log_day") < split).select(*LOG_COLUMNS)
    rows = backtest(lines, lookups, split).select(
        *LOG_COLUMNS, F.try_divide("prediction", F.col("position") / F.col("depth")).alias("forest"))
    rows = backoff_rates(ClickModel(early).score(rows, "logistic"), early).withColumnRenamed("click_rate", "backoff")
    average = early.agg(click_rate(F.sum("click"), F.sum("impression"))).first()[0]
    return compare_models(rows.withColumn("average", F.lit(average).cast("double")), ["forest", "logistic", "backoff", "average"])


def compare_click_models_job(spark: SparkSession, data_dir: str, split: str = "2026-03-15") -> DataFrame:
    """Which of four click models of the early log days ranks and predicts later clicks best."""
    lines = materialize(spark, dated_train_lines(read_log_lines(spark, data_dir)), "dated_lines")
    return compare_click_models(lines, read_lookups(spark, data_dir), split)


def fit_and_save_pipeline(spark: SparkSession, data_dir: str, path: str,
                          n: int = DEFAULT_N) -> str:
    """Fit encoder and default forest on the rated log and save them as one ``PipelineModel``
    at ``path``, for scoring elsewhere without refitting."""
    ModelRun(spark, data_dir, n).fit().save(path)
    return path


# ---------------------------------------------------------------- reference SQL

def _vocab_ctes(columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"v_{c} AS (SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS r "
                     f"FROM (SELECT {c} AS value, count(*) AS n FROM rated WHERE {c} IS NOT NULL GROUP BY {c}))")
        parts.append(f"k_{c} AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_{c})")
    return ",\n".join(parts)


def _vocab_joins(columns) -> str:
    return " ".join(f"LEFT JOIN v_{c} ON x.{c} = v_{c}.value CROSS JOIN k_{c}" for c in columns)


INDEX_CATEGORIES_SQL = f"""
WITH {rated_ctes_sql()},
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM rated" for c in CATEGORICAL_COLUMNS)})
SELECT "column", value, count(*) AS rows,
       (row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value ASC) - 1)::DOUBLE AS idx
FROM u WHERE value IS NOT NULL GROUP BY "column", value"""

ONE_HOT_ENCODE_SQL = f"""
WITH {rated_ctes_sql()}, {_vocab_ctes(['user_id'])}
SELECT x.user_id AS value, k_user_id.k AS width, v_user_id.r AS active
FROM rated x {_vocab_joins(['user_id'])}"""

ENCODE_CATEGORICALS_SQL = f"""
WITH {rated_ctes_sql()}, {_vocab_ctes(['user_id', 'ad_id'])}
SELECT x.user_id, coalesce(v_user_id.r, k_user_id.k)::DOUBLE AS user_id_idx, v_user_id.r AS user_id_active,
       k_user_id.k AS user_id_width,
       x.ad_id, coalesce(v_ad_id.r, k_ad_id.k)::DOUBLE AS ad_id_idx, v_ad_id.r AS ad_id_active,
       k_ad_id.k AS ad_id_width
FROM rated x {_vocab_joins(['user_id', 'ad_id'])}"""


def _offsets(blocks) -> list:
    out, acc = [], []
    for c in blocks:
        out.append(" + ".join(acc) if acc else "0")
        acc.append(f"k_{c}.k")
    return out


_ACTIVE = "list_filter([" + ", ".join(
    f"({o}) + v_{c}.r" for o, c in zip(_offsets(ASSEMBLED_BLOCKS), ASSEMBLED_BLOCKS)) + "], lambda p: p IS NOT NULL)"
_WIDTH = "(" + " + ".join(f"k_{c}.k" for c in ASSEMBLED_BLOCKS) + ")"

ASSEMBLE_FEATURES_SQL = f"""
WITH {rated_ctes_sql()}, {_vocab_ctes(ASSEMBLED_BLOCKS)}
SELECT {", ".join("x." + c for c in ASSEMBLED_BLOCKS)}, CAST({_WIDTH} AS INTEGER) AS features_width,
       CAST({_ACTIVE} AS INTEGER[]) AS active
FROM rated x {_vocab_joins(ASSEMBLED_BLOCKS)}"""

EXPORT_TRAINING_SET_SQL = f"""
WITH {rated_ctes_sql()}, {_vocab_ctes(ASSEMBLED_BLOCKS)}
SELECT CAST({_WIDTH} AS INTEGER) AS features_width, CAST({_ACTIVE} AS INTEGER[]) AS active,
       list_transform({_ACTIVE}, lambda p: 1.0::DOUBLE) AS active_values, x.pair_rate_norm::DOUBLE AS label
FROM rated x {_vocab_joins(ASSEMBLED_BLOCKS)}"""
