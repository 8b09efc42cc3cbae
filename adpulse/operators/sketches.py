"""Approximate statistics with bounded memory per group, mergeable across partitions."""

from pyspark.sql import DataFrame, functions as F

from adpulse.columns import IDENTIFIERS, PAIR_KEYS
from adpulse.operators.pairs import count_pairs
from adpulse.operators.rates import click_totals

# Sketches of 2**16 registers have a relative standard deviation of about 0.4%.
DISTINCT_PRECISION = 16
QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# percentile_approx accuracy: the rank error is at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(log: DataFrame, precision: int = DISTINCT_PRECISION) -> DataFrame:
    """Distinct non-NULL values of each identifier and of (ad, query) pairs with neither
    part NULL, estimated in one pass with one sketch per target.

    A pair is encoded as the JSON of its two ids, which is unambiguous.
    """
    pair = F.when(F.col("ad_id").isNotNull() & F.col("query_id").isNotNull(),
                  F.to_json(F.struct(*PAIR_KEYS)))
    targets = {x: F.col(x) for x in IDENTIFIERS} | {"ad_id,query_id": pair}
    # An empty column gives no sketch, hence 0.
    estimates = [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)), F.lit(0)).alias(name)
                 for name, value in targets.items()]
    entries = [F.struct(F.lit(name).alias("target"), F.col(f"`{name}`").alias("distinct_estimate"))
               for name in targets]
    return log.agg(*estimates).select(F.inline(F.array(*entries)))


def approx_users_per_ad(log: DataFrame, rsd: float = None) -> DataFrame:
    """Per ad: rows and the number of distinct non-NULL users it reached.

    By default the reach is counted exactly: Spark plans ``count(DISTINCT user_id)`` per
    ad as a partial aggregate on (ad, user) - duplicates of a hot pair combine map-side -
    followed by a count per ad, with no per-group sketch in memory.  A HyperLogLog++
    sketch per ad needs about 16 KB per ad and task at 1% error, more than the distinct
    pairs cost; pass ``rsd`` to use one anyway.
    """
    users = (F.count_distinct("user_id") if rsd is None
             else F.approx_count_distinct("user_id", rsd))
    return log.groupBy("ad_id").agg(F.count(F.lit(1)).alias("rows"),
                                    users.cast("bigint").alias("users_estimate"))


def heavy_pairs(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Pairs holding at least ``share`` of all log rows, with their row counts.

    The pair counts are partial-aggregated map-side, so each task ships one row per pair
    it saw; the threshold uses the total from the same counts (a scalar subquery over the
    reused exchange), and the result reports exact counts - within any error bound.
    """
    counts = count_pairs(log)
    n = counts.select(F.sum("pair_count")).scalar()
    return (counts.where(F.col("pair_count") >= F.lit(share) * n)
                  .select("ad_id", "query_id", F.col("pair_count").alias("pair_count_estimate")))


def approx_pair_rate_quantiles(log: DataFrame, probabilities=QUANTILE_PROBABILITIES,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the per-pair click rate, pairs without a rate left out."""
    rates = click_totals(log, list(PAIR_KEYS)).where(F.col("click_rate").isNotNull())
    q = rates.agg(F.percentile_approx("click_rate", probabilities, accuracy).alias("_q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (q.select(F.posexplode("_q").alias("_i", "rate_estimate"))
             .select(F.element_at(probs, F.col("_i") + 1).alias("p"), "rate_estimate"))


def reduced_sample(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row kept independently with probability ``fraction`` (Bernoulli sampling per
    partition, reproducible for the same seed and input files)."""
    return log.sample(withReplacement=False, fraction=fraction, seed=seed)
