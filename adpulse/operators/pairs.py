"""Ranking (ad, query) pairs by log rows and keeping the rows of the most frequent ones.

Counting is a partial-then-final aggregate, so a hot pair is combined map-side before the
shuffle.  The top-N cut is ``orderBy().limit()``, which Spark runs as a per-partition
top-N followed by one merge of at most N rows per partition.  Ties at the cut are broken
by the keys, ascending in code-point order with NULLs last, so the cut is deterministic.
"""

from pyspark.sql import DataFrame, Window, functions as F

from adpulse.columns import PAIR_KEYS
from adpulse.functions import sort_key_asc

DEFAULT_TOP_PAIRS = 25_000
# Largest pair table shipped to every task instead of shuffling the log; the top table
# has at most N rows of two short ids and a count.
MAX_BROADCAST_PAIRS = 2_000_000


def count_pairs(log: DataFrame, keys=PAIR_KEYS) -> DataFrame:
    """Log rows (not impressions) per (ad_id, query_id); NULL is a value of its own."""
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("pair_count"))


def pair_order(keys=PAIR_KEYS):
    return [F.col("pair_count").desc()] + [sort_key_asc(k) for k in keys]


def top_pair_counts(log: DataFrame, n: int = DEFAULT_TOP_PAIRS, keys=PAIR_KEYS) -> DataFrame:
    """The first ``n`` pairs by row count (ties by the keys), without a rank column."""
    return count_pairs(log, keys).orderBy(*pair_order(keys)).limit(n)


def top_pairs(log: DataFrame, n: int = DEFAULT_TOP_PAIRS, keys=PAIR_KEYS) -> DataFrame:
    """``rank, ad_id, query_id, pair_count`` for the first ``n`` pairs.

    The rank is numbered after the cut, over at most ``n`` rows in one partition.
    """
    top = top_pair_counts(log, n, keys)
    rank = F.row_number().over(Window.orderBy(*pair_order(keys))).cast("int")
    return top.select(rank.alias("rank"), *keys, "pair_count")


def keep_top_pairs(log: DataFrame, n: int = DEFAULT_TOP_PAIRS, keys=PAIR_KEYS) -> DataFrame:
    """Every log row of the first ``n`` pairs, with ``pair_count`` attached.

    The pair table is bounded by ``n`` and is broadcast when ``n`` is at most
    ``MAX_BROADCAST_PAIRS``, so the log is filtered in place without a shuffle.  Keys
    match null-safely; the pair table's key copies are dropped at once.
    """
    top = top_pair_counts(log, n, keys)
    renamed = [f"_top_{k}" for k in keys]
    right = top.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "pair_count")
    if n <= MAX_BROADCAST_PAIRS:
        right = F.broadcast(right)
    cond = None
    for k, r in zip(keys, renamed):
        c = F.col(k).eqNullSafe(F.col(r))
        cond = c if cond is None else cond & c
    return log.join(right, cond, "inner").drop(*renamed)
