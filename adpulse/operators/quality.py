"""Validation rules, quarantine, exact duplicates and lookup key audits."""

from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from adpulse.columns import IDENTIFIERS, LOG_COLUMNS, LOOKUPS
from adpulse.operators.attach import attach_values, value_table


def _rule(cond: Column) -> Column:
    """A rule is broken only when its condition is true; a NULL operand breaks nothing."""
    return F.coalesce(cond, F.lit(False))


def _padded(c: str) -> Column:
    return F.col(c).startswith(" ") | F.col(c).endswith(" ")


# Rules that make a log row unusable, in reporting order.
ROW_RULES = {
    "null_click": lambda: F.col("click").isNull(),
    "null_impression": lambda: F.col("impression").isNull(),
    "null_depth": lambda: F.col("depth").isNull(),
    "null_position": lambda: F.col("position").isNull(),
    "negative_count": lambda: (F.col("click") < 0) | (F.col("impression") < 0),
    "click_over_impression": lambda: F.col("click") > F.col("impression"),
    "bad_depth": lambda: F.col("depth") < 1,
    "bad_position": lambda: (F.col("position") < 1) | (F.col("position") > F.col("depth")),
}

# Every rule counted by the quality report, in reporting order.
REPORT_RULES = {
    "null_click": ROW_RULES["null_click"],
    "null_impression": ROW_RULES["null_impression"],
    "null_depth": ROW_RULES["null_depth"],
    "null_position": ROW_RULES["null_position"],
    "null_ad": lambda: F.col("ad_id").isNull(),
    "null_query": lambda: F.col("query_id").isNull(),
    "null_user": lambda: F.col("user_id").isNull(),
    "negative_count": ROW_RULES["negative_count"],
    "click_over_impression": ROW_RULES["click_over_impression"],
    "zero_impression": lambda: F.col("impression") == 0,
    "bad_depth": ROW_RULES["bad_depth"],
    "bad_position": ROW_RULES["bad_position"],
    "padded_id": lambda: F.exists(F.array(*[_padded(c) for c in IDENTIFIERS]), lambda b: b),
}


def log_quality_report(log: DataFrame) -> DataFrame:
    """Rows breaking each rule, plus ``repeated_rows`` (rows minus distinct rows)."""
    counts = log.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(_rule(f())).alias(name) for name, f in REPORT_RULES.items()])
    distinct_rows = log.select(*LOG_COLUMNS).distinct().select(F.count(F.lit(1))).scalar()
    with_repeats = counts.withColumn("repeated_rows", F.col("_total") - distinct_rows)
    names = list(REPORT_RULES) + ["repeated_rows"]
    stacked = with_repeats.select(
        "_total", F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("rows"))
                                      for n in names])).alias("_e"))
    return stacked.select("_e.rule", "_e.rows", F.try_divide("_e.rows", "_total").alias("share"))


def with_reasons(log: DataFrame) -> DataFrame:
    """``log`` plus ``reasons``: the broken row rules, in rule order (empty when valid)."""
    tags = F.array(*[F.when(_rule(f()), F.lit(name)) for name, f in ROW_RULES.items()])
    return log.withColumn("reasons", F.filter(tags, lambda x: x.isNotNull()))


def quarantined_rows(log: DataFrame) -> DataFrame:
    return with_reasons(log).where(F.size("reasons") > 0)


def valid_rows(log: DataFrame) -> DataFrame:
    return with_reasons(log).where(F.size("reasons") == 0).drop("reasons")


def dedupe_rows(log: DataFrame, columns=LOG_COLUMNS) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of its copies."""
    return log.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def lookup_key_audit(lookups: dict) -> DataFrame:
    """Per lookup: rows, NULL keys, distinct keys, repeated keys and conflicting keys.

    One chain per lookup: distinct versions (key plus payload, NULL equal to NULL), then
    one row per key with its rows and versions, then one aggregate over the keys.
    """
    out = None
    for name, (key, payload) in LOOKUPS.items():
        versions = lookups[name].groupBy(key, *payload).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                            F.count(F.lit(1)).alias("_versions"))
        has_key = F.col(key).isNotNull()
        one = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~has_key, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (F.col("_rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & (F.col("_versions") > 1)).alias("conflicting_keys"))
        one = one.select(F.lit(name).alias("lookup"), *one.columns)
        out = one if out is None else out.unionByName(one)
    return out


def profile_conflicts(profile: DataFrame) -> DataFrame:
    """Users with more than one profile row: every distinct (gender, age) version."""
    versions = (profile.where(F.col("user_id").isNotNull())
                       .groupBy("user_id", "gender", "age")
                       .agg(F.count(F.lit(1)).alias("copies")))
    w = Window.partitionBy("user_id")
    return (versions.withColumn("_rows", F.sum("copies").over(w))
                    .withColumn("versions", F.count(F.lit(1)).over(w))
                    .where(F.col("_rows") > 1)
                    .select("user_id", "gender", "age", "copies", "versions"))


def null_key_blowup(log: DataFrame, lookups: dict) -> DataFrame:
    """Per lookup, what NULL keys of the log become in the NULL-matching enrichment joins.

    ``null_log_rows`` times ``rows_per_null_key`` is the size of that lookup's join;
    ``null_enriched_rows`` counts the rows of the whole star join whose key is NULL, as sums
    of products of match counts, so the joins themselves never run.
    """
    keys = {name: LOOKUPS[name][0] for name in lookups}
    nulls = log.select(*keys.values()).where(reduce(or_, [F.col(k).isNull() for k in keys.values()]))
    matches = value_table([(name, [k], lookups[name].groupBy(k).agg(F.count(F.lit(1)).alias("value"))) for name, k in keys.items()])
    counted = attach_values(nulls, matches, [(name, [k]) for name, k in keys.items()])
    product = reduce(mul, [F.coalesce(F.col(name), F.lit(0)) for name in keys])
    sums = counted.agg(F.array(*[F.struct(
        F.lit(name).alias("lookup"), F.count_if(F.col(k).isNull()).alias("null_log_rows"),
        F.coalesce(F.sum(F.when(F.col(k).isNull(), product)), F.lit(0)).alias("null_enriched_rows")) for name, k in keys.items()]).alias("_all"))
    per_key = reduce(DataFrame.unionByName, [
        lookups[name].agg(F.count_if(F.col(k).isNull()).alias("rows_per_null_key")).select(F.lit(name).alias("lookup"), "*")
        for name, k in keys.items()])
    return (sums.select(F.inline("_all")).join(per_key, "lookup")
            .select("lookup", "null_log_rows", "rows_per_null_key",
                    (F.col("null_log_rows") * F.col("rows_per_null_key")).alias("null_join_rows"), "null_enriched_rows"))
