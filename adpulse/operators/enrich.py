"""Star join of the log to its five lookups.

Every join is inner and null-safe: NULL keys match each other, unmatched rows are dropped
and a key listed k times yields k rows.  Joins are declared without hints, so Spark
broadcasts a lookup only when its measured size is under the broadcast threshold and
otherwise shuffles both sides; adaptive execution splits skewed log partitions (the hot
anonymous user, hot queries).  Lookups are applied most selective and narrowest first -
the profile join drops the anonymous user's rows before the token joins, and the long
description tokens join last - which shrinks every later shuffle; the result does not
depend on the order.
"""

from pyspark.sql import DataFrame, functions as F

from adpulse.columns import LOOKUPS, PROFILE_COLUMNS, TOKEN_COLUMNS
from adpulse.operators.attach import attach_values, value_table

#: Keys of a skewed log whose rows are not moved to their lookup rows.
FREQUENT_KEYS = 100
# Join order: most rows dropped and narrowest payload first.
ENRICH_ORDER = ["user_profile", "query_tokens", "keyword_tokens", "title_tokens",
                "description_tokens"]


def attach_lookup(log: DataFrame, lookup: DataFrame, key: str, payload) -> DataFrame:
    """Inner null-safe join of ``log`` to ``lookup`` on ``key``, adding ``payload``."""
    lk = f"_lookup_{key}"
    right = lookup.select(F.col(key).alias(lk), *payload)
    return log.join(right, F.col(key).eqNullSafe(F.col(lk)), "inner").drop(lk)


def attach_skewed_lookup(log: DataFrame, lookup: DataFrame, key: str, payload) -> DataFrame:
    """As :func:`attach_lookup`, for a table ``log`` of which a few keys may hold a large part.

    Rows with one of the ``FREQUENT_KEYS`` most frequent keys stay where they are and get the
    lookup rows of those keys by broadcast, so none of them gather in one task.
    """
    if log.isStreaming:
        return attach_lookup(log, lookup, key, payload)
    counts = log.groupBy(F.col(key).alias("_frequent")).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = F.broadcast(counts.orderBy(F.desc("_rows"), "_frequent").limit(FREQUENT_KEYS).select("_frequent"))
    match = F.col(key).eqNullSafe(F.col("_frequent"))
    often = attach_lookup(log.join(frequent, match, "left_semi"), F.broadcast(lookup.join(frequent, match, "left_semi")), key, payload)
    return often.unionByName(attach_lookup(log.join(frequent, match, "left_anti"), lookup, key, payload))


def attach_named_lookup(log: DataFrame, lookups: dict, name: str) -> DataFrame:
    key, payload = LOOKUPS[name]
    return attach_lookup(log, lookups[name], key, payload)


def enrich(log: DataFrame, lookups: dict, order=ENRICH_ORDER) -> DataFrame:
    """``log`` joined to all five lookups; columns are the log's, the four token texts,
    gender and age."""
    out = log
    for name in order:
        out = attach_named_lookup(out, lookups, name)
    return out.select(*log.columns, *TOKEN_COLUMNS, *PROFILE_COLUMNS)


def enrich_without_texts(log: DataFrame, lookups: dict) -> DataFrame:
    """The rows of :func:`enrich` with the log's columns, gender and age only.

    Without its text, a token lookup only says how often a log row occurs.  For nearly all keys
    that is once, so only the other keys of the log are attached, and the rows are moved to
    nothing but their profiles.
    """
    names = [n for n in ENRICH_ORDER if n != "user_profile"]
    parts = []
    for name in names:
        key = LOOKUPS[name][0]
        listed = lookups[name].groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        times = log.select(key).distinct().join(listed, F.col(key).eqNullSafe(F.col("_key")), "left").select(
            key, F.coalesce("_rows", F.lit(0)).cast("int").alias("value"))
        parts.append((f"_{name}_rows", [key], times.where("value != 1")))
    rows = attach_values(log, value_table(parts), [(name, keys) for name, keys, _ in parts])
    rows = rows.where(" and ".join(f"coalesce({name}, 1) > 0" for name, _, _ in parts))
    for name, _, _ in parts:  # one lookup after the other, as the product may be very large
        rows = rows.withColumn(name, F.explode(F.array_repeat(F.lit(True), F.coalesce(name, F.lit(1)))))
    return attach_named_lookup(rows.select(*log.columns), lookups, "user_profile").select(*log.columns, *PROFILE_COLUMNS)
