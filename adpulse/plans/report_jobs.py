"""Report, data-quality and sketch jobs over whole tables, each ``(spark, data_dir)``.

SQL constants beside the jobs state the exact results for DuckDB over the tables.
"""

from pyspark.sql import DataFrame, SparkSession

from adpulse.columns import IDENTIFIERS, LOG_COLUMNS, LOOKUPS
from adpulse.operators import delivery, quality, reports, sketches
from adpulse.operators import enrich as enr
from adpulse.plans.preparation import pair_labelled_log
from adpulse.plans.reference_sql import (parsed_lines_sql, rate_sql, rated_ctes,
                                         test_fields_sql, train_fields_sql)
from adpulse.sources import lines as ln
from adpulse.sources.tables import (read_ad_log, read_log_lines, read_lookup, read_lookups,
                                    read_unlabelled_log)


# ---------------------------------------------------------------- reports

def position_ctr_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by page depth and slot position: the bias the label corrects."""
    return reports.position_ctr_table(read_ad_log(spark, data_dir))


POSITION_CTR_TABLE_SQL = f"""
SELECT depth, position, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(impression) AS BIGINT) AS impressions,
       {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
FROM ad_log GROUP BY depth, position"""


def advertiser_ctr_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: distinct ads, rows, clicks, impressions, click rate, click rank."""
    return reports.advertiser_ctr_report(read_ad_log(spark, data_dir))


ADVERTISER_CTR_REPORT_SQL = f"""
WITH a AS (
  SELECT advertiser_id, count(DISTINCT ad_id) AS ads, count(*) AS rows,
         CAST(sum(click) AS BIGINT) AS clicks, CAST(sum(impression) AS BIGINT) AS impressions,
         {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
  FROM ad_log GROUP BY advertiser_id)
SELECT advertiser_id, ads, rows, clicks, impressions, click_rate,
       CAST(rank() OVER (ORDER BY clicks DESC NULLS LAST) AS INTEGER) AS click_rank
FROM a"""


def top_ads_by_clicks_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k ads with the most clicks, with impressions and click rate."""
    return reports.top_ads_by_clicks(read_ad_log(spark, data_dir), k)


TOP_ADS_BY_CLICKS_SQL = f"""
WITH a AS (
  SELECT ad_id, min(advertiser_id) AS advertiser_id, CAST(sum(click) AS BIGINT) AS clicks,
         CAST(sum(impression) AS BIGINT) AS impressions,
         {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
  FROM ad_log GROUP BY ad_id)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC NULLS LAST, ad_id ASC NULLS LAST) AS INTEGER) AS rank,
       ad_id, advertiser_id, clicks, impressions, click_rate
FROM a ORDER BY rank LIMIT 100"""


def demographic_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by gender and age band of the log joined to user profiles."""
    return reports.demographic_ctr(read_ad_log(spark, data_dir),
                                   read_lookup(spark, data_dir, "user_profile"))


DEMOGRAPHIC_CTR_SQL = f"""
SELECT u.gender, u.age, count(*) AS rows, count(DISTINCT l.user_id) AS users,
       CAST(sum(l.click) AS BIGINT) AS clicks, CAST(sum(l.impression) AS BIGINT) AS impressions,
       {rate_sql('sum(l.click)', 'sum(l.impression)')} AS click_rate
FROM ad_log l JOIN user_profile u ON l.user_id IS NOT DISTINCT FROM u.user_id
GROUP BY u.gender, u.age"""


def user_activity_skew_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most active users and their share of the log."""
    return reports.user_activity_skew(read_ad_log(spark, data_dir), k)


USER_ACTIVITY_SKEW_SQL = f"""
WITH u AS (
  SELECT user_id, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks,
         CAST(sum(impression) AS BIGINT) AS impressions,
         {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
  FROM ad_log GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, rows, rows::DOUBLE / (SELECT count(*) FROM ad_log) AS share,
       clicks, impressions, click_rate
FROM u ORDER BY rank LIMIT 20"""


def top_pairs_per_advertiser_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each advertiser's three most frequent (ad, query) pairs."""
    return reports.top_pairs_per_advertiser(read_ad_log(spark, data_dir), k)


TOP_PAIRS_PER_ADVERTISER_SQL = """
WITH c AS (SELECT advertiser_id, ad_id, query_id, count(*) AS pair_count
           FROM ad_log GROUP BY advertiser_id, ad_id, query_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id ORDER BY pair_count DESC,
                 ad_id ASC NULLS LAST, query_id ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT advertiser_id, rank, ad_id, query_id, pair_count FROM r WHERE rank <= 3"""


def unseen_category_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identifier, unlabelled rows whose value the training log never shows."""
    return reports.unseen_category_rate(read_ad_log(spark, data_dir),
                                        read_unlabelled_log(spark, data_dir))


UNSEEN_CATEGORY_RATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS identifier, count(*) AS rows, count(*) FILTER (WHERE u.{x} IS NULL) AS null_rows,
       count(*) FILTER (WHERE u.{x} IS NOT NULL AND u.{x} NOT IN (SELECT {x} FROM ad_log WHERE {x} IS NOT NULL)) AS unseen_rows,
       (count(*) FILTER (WHERE u.{x} IS NOT NULL AND u.{x} NOT IN (SELECT {x} FROM ad_log WHERE {x} IS NOT NULL)))::DOUBLE / count(*) AS unseen_share
FROM unlabelled_log u""" for x in IDENTIFIERS)


def lookup_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup, the share of log rows whose key finds a lookup row."""
    return reports.lookup_coverage(read_ad_log(spark, data_dir), read_lookups(spark, data_dir))


LOOKUP_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS lookup, count(*) AS rows, count(c.n) AS matched_rows,
       count(c.n)::DOUBLE / count(*) AS matched_share, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS join_rows
FROM ad_log l LEFT JOIN (SELECT {key} AS k, count(*) AS n FROM {name} GROUP BY {key}) c
  ON l.{key} IS NOT DISTINCT FROM c.k""" for name, (key, _) in LOOKUPS.items())


def label_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, NULLs, range, mean and standard deviation of the regression label."""
    return reports.label_summary(pair_labelled_log(spark, data_dir))


LABEL_SUMMARY_SQL = f"""
WITH {rated_ctes()}
SELECT count(*) AS rows, count(*) FILTER (WHERE pair_rate_norm IS NULL) AS null_labels,
       min(pair_rate_norm) AS min_label, max(pair_rate_norm) AS max_label,
       avg(pair_rate_norm) AS mean_label, stddev_pop(pair_rate_norm) AS std_label,
       count(*) FILTER (WHERE pair_rate_norm > 1) AS above_one
FROM rated"""


def top_queries_with_tokens_job(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k queries with the most impressions, with their token text."""
    return reports.top_queries_with_tokens(read_ad_log(spark, data_dir),
                                           read_lookup(spark, data_dir, "query_tokens"), k)


TOP_QUERIES_WITH_TOKENS_SQL = f"""
WITH q AS (
  SELECT query_id, CAST(sum(impression) AS BIGINT) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
         {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
  FROM ad_log WHERE query_id IS NOT NULL GROUP BY query_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY impressions DESC NULLS LAST, query_id ASC) AS INTEGER) AS rank, *
      FROM q ORDER BY rank LIMIT 50)
SELECT r.rank, r.query_id, r.impressions, r.clicks, r.click_rate, t.query_tokens
FROM r LEFT JOIN query_tokens t ON r.query_id = t.query_id"""


def enrich_unlabelled_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled log star-joined to the five lookups, as scoring requires."""
    return enr.enrich(read_unlabelled_log(spark, data_dir), read_lookups(spark, data_dir))


ENRICH_UNLABELLED_LOG_SQL = f"""
SELECT {", ".join("k." + c for c in LOG_COLUMNS[2:])}, q.query_tokens, kw.keyword_tokens, ti.title_tokens,
       de.description_tokens, u.gender, u.age
FROM unlabelled_log k
JOIN query_tokens q ON k.query_id IS NOT DISTINCT FROM q.query_id
JOIN keyword_tokens kw ON k.keyword_id IS NOT DISTINCT FROM kw.keyword_id
JOIN title_tokens ti ON k.title_id IS NOT DISTINCT FROM ti.title_id
JOIN description_tokens de ON k.description_id IS NOT DISTINCT FROM de.description_id
JOIN user_profile u ON k.user_id IS NOT DISTINCT FROM u.user_id"""


# ---------------------------------------------------------------- data quality

def log_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each validation rule, plus exact repeated rows."""
    return quality.log_quality_report(read_ad_log(spark, data_dir))


def _padded_sql():
    return " OR ".join(f"(starts_with({x}, ' ') OR ends_with({x}, ' '))" for x in IDENTIFIERS)


_QUALITY_RULES_SQL = [
    ("null_click", "click IS NULL"), ("null_impression", "impression IS NULL"),
    ("null_depth", "depth IS NULL"), ("null_position", "position IS NULL"),
    ("null_ad", "ad_id IS NULL"), ("null_query", "query_id IS NULL"), ("null_user", "user_id IS NULL"),
    ("negative_count", "click < 0 OR impression < 0"),
    ("click_over_impression", "click > impression"), ("zero_impression", "impression = 0"),
    ("bad_depth", "depth < 1"), ("bad_position", "position < 1 OR position > depth"),
    ("padded_id", _padded_sql()),
]

LOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS rule, count(*) FILTER (WHERE coalesce({c}, false)) AS rows, "
     f"(count(*) FILTER (WHERE coalesce({c}, false)))::DOUBLE / count(*) AS share FROM ad_log"
     for n, c in _QUALITY_RULES_SQL]
    + ["SELECT 'repeated_rows' AS rule, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_log)) AS rows, "
       "(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_log)))::DOUBLE / count(*) AS share FROM ad_log"])


def dedupe_log_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct log row with the number of its copies."""
    return quality.dedupe_rows(read_ad_log(spark, data_dir))


DEDUPE_LOG_ROWS_SQL = f"SELECT {', '.join(LOG_COLUMNS)}, count(*) AS copies FROM ad_log GROUP BY ALL"


def lookup_key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, repeated and conflicting keys of each lookup."""
    return quality.lookup_key_audit(read_lookups(spark, data_dir))


LOOKUP_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS lookup, (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM {name} WHERE {key} IS NULL) AS null_keys,
       count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT {key}, sum(c) AS n, count(*) AS v
      FROM (SELECT {key}, {', '.join(payload)}, count(*) AS c FROM {name} WHERE {key} IS NOT NULL GROUP BY ALL)
      GROUP BY {key})""" for name, (key, payload) in LOOKUPS.items())


def profile_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than one profile row and every distinct version."""
    return quality.profile_conflicts(read_lookup(spark, data_dir, "user_profile"))


PROFILE_CONFLICTS_SQL = """
WITH v AS (SELECT user_id, gender, age, count(*) AS copies FROM user_profile
           WHERE user_id IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(copies) OVER (PARTITION BY user_id) AS r, count(*) OVER (PARTITION BY user_id) AS versions FROM v)
SELECT user_id, gender, age, copies, versions FROM w WHERE r > 1"""


# ---------------------------------------------------------------- delivered lines

def malformed_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines per feed and shape class."""
    return delivery.malformed_line_report(read_log_lines(spark, data_dir))


def file_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: log day, arrivals, lateness and deliveries."""
    return delivery.file_arrival_report(read_log_lines(spark, data_dir))


FILE_ARRIVAL_REPORT_SQL = """
WITH l AS (SELECT source_file, line_no, count(DISTINCT arrived_at) AS d,
                  min(arrived_at) AS f, max(arrived_at) AS la
           FROM ad_log_lines GROUP BY source_file, line_no),
p AS (SELECT source_file, min(f) AS first_arrival, max(la) AS last_arrival, max(d) AS deliveries,
             count(*) AS lines FROM l GROUP BY source_file)
SELECT source_file, CAST(regexp_extract(source_file, 'day=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS log_day,
       first_arrival, last_arrival, deliveries, lines,
       (epoch_us(first_arrival) - epoch_us(CAST(CAST(regexp_extract(source_file, 'day=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) + 1 AS TIMESTAMP)))::DOUBLE / 3600000000.0 AS hours_late
FROM p"""


def scan_log_tsv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered training line typed by the declared 12-field schema."""
    return ln.scan_train_lines(read_log_lines(spark, data_dir))


SCAN_LOG_TSV_SQL = f"SELECT {train_fields_sql()} FROM ({parsed_lines_sql('train/')})"


def project_test_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered test-feed line as the ten named unlabelled columns."""
    return ln.scan_test_lines(read_log_lines(spark, data_dir))


PROJECT_TEST_LOG_SQL = f"SELECT {test_fields_sql()} FROM ({parsed_lines_sql('test/')})"


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each identifier and of (ad, query) pairs."""
    return sketches.approx_distinct_counts(read_ad_log(spark, data_dir))


def approx_users_per_ad_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad's rows and estimated number of distinct users."""
    return sketches.approx_users_per_ad(read_ad_log(spark, data_dir))


APPROX_USERS_PER_AD_SQL = """
SELECT ad_id, count(*) AS rows, count(DISTINCT user_id) AS users_estimate FROM ad_log GROUP BY ad_id"""


def approx_heavy_pairs_job(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Pairs holding at least a given share of log rows."""
    return sketches.heavy_pairs(read_ad_log(spark, data_dir), share)


APPROX_HEAVY_PAIRS_SQL = """
SELECT ad_id, query_id, count(*) AS pair_count_estimate FROM ad_log GROUP BY ad_id, query_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM ad_log)"""


def approx_pair_rate_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the per-pair click rate."""
    return sketches.approx_pair_rate_quantiles(read_ad_log(spark, data_dir))


def query_keyword_overlap_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by token overlap between the search query and the purchased keyword."""
    return reports.keyword_overlap_ctr(read_ad_log(spark, data_dir),
                                       read_lookup(spark, data_dir, "query_tokens"),
                                       read_lookup(spark, data_dir, "keyword_tokens"))


QUERY_KEYWORD_OVERLAP_CTR_SQL = f"""
WITH j AS (
  SELECT l.click, l.impression, q.query_tokens, k.keyword_tokens,
         list_distinct(list_filter(string_split(q.query_tokens, '|'), lambda t: t <> '')) AS qs,
         list_distinct(list_filter(string_split(k.keyword_tokens, '|'), lambda t: t <> '')) AS ks
  FROM ad_log l
  JOIN query_tokens q ON l.query_id IS NOT DISTINCT FROM q.query_id
  JOIN keyword_tokens k ON l.keyword_id IS NOT DISTINCT FROM k.keyword_id),
m AS (
  SELECT *, CASE WHEN query_tokens IS NULL OR keyword_tokens IS NULL THEN 'unknown'
                 WHEN len(qs) = 0 THEN 'empty'
                 WHEN len(list_intersect(qs, ks)) = 0 THEN 'none'
                 WHEN len(list_intersect(qs, ks)) = len(qs) THEN 'full'
                 ELSE 'partial' END AS match
  FROM j)
SELECT match, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(impression) AS BIGINT) AS impressions,
       {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
FROM m GROUP BY match"""
