"""Descriptive reports over the training log: position bias, advertisers, ads, users,
demographics, lookup coverage and the label."""

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.columns import IDENTIFIERS, LOOKUPS
from adpulse.functions import click_rate, sort_key_asc
from adpulse.operators.ranking import competition_rank, top_k, top_k_per_group


def _sums():
    return [F.sum("click").alias("clicks"), F.sum("impression").alias("impressions")]


def _rate():
    return click_rate(F.col("clicks"), F.col("impressions")).alias("click_rate")


def position_ctr_table(log: DataFrame) -> DataFrame:
    """Rows, clicks, impressions and click rate per (depth, position), dirty pairs kept."""
    return (log.groupBy("depth", "position")
               .agg(F.count(F.lit(1)).alias("rows"), *_sums())
               .select("depth", "position", "rows", "clicks", "impressions", _rate()))


def advertiser_ctr_report(log: DataFrame) -> DataFrame:
    """Per advertiser: distinct ads, rows, clicks, impressions, click rate, rank by clicks."""
    per = (log.groupBy("advertiser_id")
              .agg(F.count_distinct("ad_id").alias("ads"), F.count(F.lit(1)).alias("rows"),
                   *_sums())
              .select("advertiser_id", "ads", "rows", "clicks", "impressions", _rate()))
    return competition_rank(per, "clicks", "click_rank").select(
        "advertiser_id", "ads", "rows", "clicks", "impressions", "click_rate", "click_rank")


def top_ads_by_clicks(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` ads with the most clicks (ties by ad_id), with their smallest advertiser."""
    per = (log.groupBy("ad_id")
              .agg(F.min("advertiser_id").alias("advertiser_id"), *_sums())
              .select("ad_id", "advertiser_id", "clicks", "impressions", _rate()))
    ranked = top_k(per, [F.col("clicks").desc_nulls_last(), sort_key_asc("ad_id")], k)
    return ranked.select("rank", "ad_id", "advertiser_id", "clicks", "impressions", "click_rate")


def demographic_ctr(log: DataFrame, profile: DataFrame) -> DataFrame:
    """Click rate per (gender, age) of the log joined null-safely to user profiles."""
    prof = profile.select(F.col("user_id").alias("_uid"), "gender", "age")
    joined = (log.select("user_id", "click", "impression")
                 .join(prof, F.col("user_id").eqNullSafe(F.col("_uid")), "inner"))
    return (joined.groupBy("gender", "age")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
                       *_sums())
                  .select("gender", "age", "rows", "users", "clicks", "impressions", _rate()))


def user_activity_skew(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active users by rows and their share of all log rows."""
    total = log.select(F.count(F.lit(1))).scalar()
    per = (log.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), *_sums()))
    ranked = top_k(per, [F.col("rows").desc(), sort_key_asc("user_id")], k)
    return ranked.select("rank", "user_id", "rows",
                         (F.col("rows") / total).alias("share"),
                         "clicks", "impressions", _rate())


def top_pairs_per_advertiser(log: DataFrame, k: int = 3) -> DataFrame:
    """Each advertiser's ``k`` most frequent (ad, query) pairs."""
    counts = log.groupBy("advertiser_id", "ad_id", "query_id").agg(
        F.count(F.lit(1)).alias("pair_count"))
    order = [F.col("pair_count").desc(), sort_key_asc("ad_id"), sort_key_asc("query_id")]
    return top_k_per_group(counts, ["advertiser_id"], order, k).select(
        "advertiser_id", "rank", "ad_id", "query_id", "pair_count")


def _unpivot(df: DataFrame, columns, name: str = "identifier", value: str = "value") -> DataFrame:
    entries = [F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns]
    return df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def _row_for_each(report: DataFrame, name: str, values, counts) -> DataFrame:
    """The report with a row for every one of ``values``; those it lacks count 0."""
    names = report.sparkSession.createDataFrame([(v,) for v in values], f"{name} string")
    return names.join(report, name, "left").fillna(0, subset=counts)


def unseen_category_rate(log: DataFrame, unlabelled: DataFrame, identifiers=IDENTIFIERS) -> DataFrame:
    """Per identifier: unlabelled rows whose value is NULL, or never seen in the log.

    Both tables are unpivoted into (identifier, value) entries so one join on the pair
    answers all identifiers; the seen side is distinct, so it has one row per key.
    """
    seen = (_unpivot(log, identifiers).where(F.col("value").isNotNull()).distinct()
            .withColumn("_seen", F.lit(True)))
    entries = _unpivot(unlabelled, identifiers)
    flagged = entries.join(seen, ["identifier", "value"], "left")
    out = flagged.groupBy("identifier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.count_if(F.col("value").isNotNull() & F.col("_seen").isNull()).alias("unseen_rows"))
    out = _row_for_each(out, "identifier", identifiers, ["rows", "null_rows", "unseen_rows"])
    return out.select("identifier", "rows", "null_rows", "unseen_rows",
                      F.try_divide("unseen_rows", "rows").alias("unseen_share"))


def lookup_coverage(log: DataFrame, lookups: dict) -> DataFrame:
    """Per lookup: log rows, rows whose key finds a lookup row (null-safe), and the rows an
    inner join would produce.  One join on (lookup, key) serves all five lookups."""
    key_counts = None
    for name, (key, _) in LOOKUPS.items():
        kc = lookups[name].groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        kc = kc.select(F.lit(name).alias("_lookup"), "_key", "_n")
        key_counts = kc if key_counts is None else key_counts.unionByName(kc)
    entries = [F.struct(F.lit(name).alias("lookup"), F.col(key).alias("key"))
               for name, (key, _) in LOOKUPS.items()]
    log_keys = log.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    cond = (F.col("lookup") == F.col("_lookup")) & F.col("key").eqNullSafe(F.col("_key"))
    joined = log_keys.join(key_counts, cond, "left")
    out = joined.groupBy("lookup").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_n").isNotNull()).alias("matched_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("join_rows"))
    out = _row_for_each(out, "lookup", LOOKUPS, ["rows", "matched_rows", "join_rows"])
    return out.select("lookup", "rows", "matched_rows",
                      F.try_divide("matched_rows", "rows").alias("matched_share"), "join_rows")


def label_summary(rated: DataFrame, label: str = "pair_rate_norm") -> DataFrame:
    """Count, NULLs, range, mean, population standard deviation and values above 1."""
    v = F.col(label)
    return rated.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("null_labels"),
        F.min(v).alias("min_label"), F.max(v).alias("max_label"), F.avg(v).alias("mean_label"),
        F.stddev_pop(v).alias("std_label"), F.count_if(v > 1).alias("above_one"))


def top_queries_with_tokens(log: DataFrame, query_tokens: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` non-NULL queries with the most impressions, left-joined to their tokens."""
    per = (log.where(F.col("query_id").isNotNull())
              .groupBy("query_id").agg(*_sums()))
    ranked = top_k(per, [F.col("impressions").desc_nulls_last(), sort_key_asc("query_id")], k)
    # The ranked side has at most k rows: broadcast its keys to filter the lookup in place,
    # then attach the few matching token rows to the ranked list.
    keys = F.broadcast(ranked.select(F.col("query_id").alias("_qid")))
    matched = (query_tokens.join(keys, F.col("query_id") == F.col("_qid"), "inner")
                           .select("_qid", "query_tokens"))
    joined = ranked.join(matched, F.col("query_id") == F.col("_qid"), "left")
    return joined.select("rank", "query_id", "impressions", "clicks", _rate(), "query_tokens")


def _token_set(text: Column) -> Column:
    """Distinct non-empty tokens of a ``|``-separated token text (a stray ``|`` ignored)."""
    return F.array_distinct(F.filter(F.split(text, r"\|", -1), lambda t: t != ""))


def keyword_overlap_ctr(log: DataFrame, query_tokens: DataFrame, keyword_tokens: DataFrame) -> DataFrame:
    """Click rate by how the purchased keyword's tokens cover the search query's tokens.

    Rows are joined null-safely to both token lookups (inner, as in enrichment); the match
    class is ``unknown`` when either token text is NULL, ``empty`` when the query has no
    tokens, ``none`` when no token is shared, ``full`` when every query token is in the
    keyword and ``partial`` otherwise.
    """
    from adpulse.operators.enrich import attach_lookup
    rows = attach_lookup(attach_lookup(log.select("query_id", "keyword_id", "click", "impression"),
                                       query_tokens, "query_id", ["query_tokens"]),
                         keyword_tokens, "keyword_id", ["keyword_tokens"])
    q, k = _token_set(F.col("query_tokens")), _token_set(F.col("keyword_tokens"))
    shared = F.size(F.array_intersect(q, k))
    match = (F.when(F.col("query_tokens").isNull() | F.col("keyword_tokens").isNull(), "unknown")
              .when(F.size(q) == 0, "empty")
              .when(shared == 0, "none")
              .when(shared == F.size(q), "full")
              .otherwise("partial"))
    return (rows.groupBy(match.alias("match"))
                .agg(F.count(F.lit(1)).alias("rows"), *_sums())
                .select("match", "rows", "clicks", "impressions", _rate()))
