"""Encoding identifiers as one-hot blocks and the random-forest click-rate model.

The model is one ``pyspark.ml`` pipeline: a multi-column ``StringIndexer`` (ordered by
descending frequency with ties by value), a multi-column ``OneHotEncoder``, a
``VectorAssembler`` over the eight blocks in the fixed order, and the forest.  In ``"keep"``
mode NULL and unseen values get the extra index ``k`` and an all-zero block of width ``k``;
in ``"error"`` mode blocks have ``k - 1`` slots and a NULL or unseen value fails the job.

MLlib's forest bins every row across all slots, so rows and slots of a fit are bounded.  Slots
go to the ``FIT_VALUES`` identifier values that explain most of the label's variance over all
rows: 20 trees of depth 5 have at most 620 splits, and a value that no split uses need not have
a slot.  Rows are a random sample of about ``FIT_ROWS``.  Vocabularies and memory thereby stay
the same whatever the size of the log; folds, errors and scores cover all rows.
"""

from itertools import zip_longest

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, functions as F

from adpulse.columns import ASSEMBLED_BLOCKS, CATEGORICAL_COLUMNS, LABEL_SOURCE

SEED = 42
NUM_FOLDS = 5
DEFAULT_TREES = 20
DEFAULT_DEPTH = 5
FIT_PARTITIONS = 16
#: Labelled rows that a forest is fitted on, about; with fewer rows, all of them.
FIT_ROWS = 100_000
#: Identifier values that a forest may split on; with fewer values, all of them.
FIT_VALUES = 1_000


def index_col(c: str) -> str:
    return f"{c}_idx"


def onehot_col(c: str) -> str:
    return f"{c}_onehot"


def encoding_pipeline(columns=CATEGORICAL_COLUMNS, blocks=ASSEMBLED_BLOCKS, mode: str = "keep",
                      numeric=(), features: str = "features") -> Pipeline:
    """Index, one-hot encode and assemble ``blocks`` (plus ``numeric`` columns)."""
    if mode not in ("keep", "error"):
        raise ValueError("mode is 'keep' or 'error'")
    indexer = StringIndexer(inputCols=list(columns), outputCols=[index_col(c) for c in columns],
                            stringOrderType="frequencyDesc", handleInvalid=mode)
    # In keep mode the indexer maps NULL and unseen values to the extra index k, which is
    # exactly the category the encoder drops: width k, all zeros for NULL or unseen.
    encoder = OneHotEncoder(inputCols=[index_col(c) for c in columns],
                            outputCols=[onehot_col(c) for c in columns],
                            dropLast=True, handleInvalid="error")
    stages = [indexer, encoder]
    if blocks:
        inputs = [onehot_col(c) for c in blocks] + list(numeric)
        stages.append(VectorAssembler(inputCols=inputs, outputCol=features, handleInvalid="error"))
    return Pipeline(stages=stages)


def with_label(df: DataFrame, source: str = LABEL_SOURCE) -> DataFrame:
    return df.withColumn("label", F.col(source).try_cast("double"))


def _nonzero(values: Column) -> Column:
    """0-based offsets of the non-zero entries of a double array."""
    n = F.size(values)
    seq = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(seq, lambda i: F.get(values, i) != 0)


def active_positions(vec: Column) -> Column:
    """Ascending set positions of an ML vector as array<int>, read from the vector's
    stored form (sparse indices or dense values) without expanding it."""
    s = F.unwrap_udt(vec)
    nz = _nonzero(s.getField("values"))
    sparse = F.transform(nz, lambda i: F.get(s.getField("indices"), i))
    return F.when(s.getField("type") == 0, sparse).otherwise(nz).cast("array<int>")


def active_values(vec: Column) -> Column:
    s = F.unwrap_udt(vec)
    return F.transform(_nonzero(s.getField("values")), lambda i: F.get(s.getField("values"), i))


def active_slot(vec: Column) -> Column:
    """The single set slot of a one-hot vector, NULL when none."""
    return F.get(active_positions(vec), 0)


def vector_width(vec: Column) -> Column:
    s = F.unwrap_udt(vec)
    return F.when(s.getField("type") == 0, s.getField("size")) \
            .otherwise(F.size(s.getField("values"))).cast("int")


def fit_sample(rows: DataFrame, limit: int = FIT_ROWS, partitions: int = FIT_PARTITIONS, seed: int = SEED) -> DataFrame:
    """A random sample of about ``limit`` rows with a label, or all of them if there are fewer.

    The sample is dealt into a fixed number of partitions: bootstrap samples are drawn per
    partition, so the number is part of the model's settings and must not depend on the cluster.
    """
    rows = rows.where(F.col("label").isNotNull())
    return rows.where(F.rand(seed) < limit / max(rows.count(), 1)).repartition(partitions)


def forest(num_trees: int = DEFAULT_TREES, max_depth: int = DEFAULT_DEPTH, seed: int = SEED,
           features: str = "features") -> RandomForestRegressor:
    """Random forest regressor with the library defaults (variance impurity, 32 bins,
    bootstrap, ``auto`` feature subsets) and a fixed seed."""
    return RandomForestRegressor(featuresCol=features, labelCol="label", predictionCol="prediction",
                                 numTrees=num_trees, maxDepth=max_depth, seed=seed)


def telling_values(rows: DataFrame, columns=ASSEMBLED_BLOCKS, limit: int = FIT_VALUES) -> dict:
    """The ``limit`` values whose own mean label explains most of the label's variance, by column.

    A value with n of N rows explains ``n * N / (N - n) * (its mean - mean)^2``: what splitting
    all rows on it would.  Ties go to the more frequent value, then by column and text."""
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    total = rows.agg(F.count("label"), F.avg("label")).first()
    share = F.try_divide(F.col("n") * total[0], total[0] - F.col("n"))
    best = (rows.where(F.col("label").isNotNull()).select(entries.alias("_e"), "label").select("_e.*", "label")
                .where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean"))
                .withColumn("explained", F.coalesce(share * F.pow(F.col("mean") - F.lit(total[1]), 2), F.lit(0.0)))
                .orderBy(F.desc("explained"), F.desc("n"), "column", "value").limit(limit))
    found = {c: [] for c in columns}
    for r in best.collect():
        found[r["column"]].append(r["value"])
    return found


def fit_forest(rows: DataFrame, numeric=(), rf: RandomForestRegressor = None, limit: int = FIT_ROWS,
               values: int = FIT_VALUES, partitions: int = FIT_PARTITIONS) -> PipelineModel:
    """Fit encoder and forest on :func:`fit_sample` of ``rows``, with slots for :func:`telling_values`.

    ``rows`` has the eight block columns, the ``numeric`` ones and ``label``.  The result scores
    any rows with these columns but the label; values without a slot count as unseen."""
    found = {c: v for c, v in telling_values(rows, limit=values).items() if v}
    blocks = list(found)
    vocabulary = rows.sparkSession.createDataFrame(list(zip_longest(*found.values())), ", ".join(f"{c} string" for c in blocks))
    indexer, *encoder = encoding_pipeline(blocks, blocks, numeric=numeric).getStages()
    sample = fit_sample(rows.select(*blocks, *numeric, "label"), limit, partitions)
    return Pipeline(stages=[indexer.fit(vocabulary), *encoder, rf or forest()]).fit(sample)


def pair_fold(num_folds: int = NUM_FOLDS, keys=("ad_id", "query_id")) -> Column:
    """A fold number 0..num_folds-1 that is the same for every row of a pair (NULL keys
    included), from a hash of the pair."""
    return F.pmod(F.xxhash64(*[F.coalesce(F.col(k), F.lit("\u0000null")) for k in keys],
                             *[F.col(k).isNull() for k in keys]), F.lit(num_folds)).cast("int")


def random_fold(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    return F.floor(F.rand(seed) * num_folds).cast("int")


def fold_rmse(scored: DataFrame, fold_col: str) -> DataFrame:
    """Rows and RMSE per fold of out-of-fold predictions."""
    return (scored.groupBy(fold_col)
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")))

