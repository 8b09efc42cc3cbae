"""Jobs of the preparation and rate stages, each a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables (``ad_log``, the five lookups, ...).  Every job
reads whole tables and returns a DataFrame; the SQL constant beside a job states the same
result for DuckDB over the tables registered as views.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.columns import (ENRICHED_COLUMNS, IDENTIFIERS, LOG_COLUMNS, LOOKUPS,
                             RATED_COLUMNS)
from adpulse.operators import enrich as enr
from adpulse.operators import pairs, rates
from adpulse.plans.materialize import materialize
from adpulse.plans.reference_sql import (enrich_join_sql, enriched_ctes, norm_sql,
                                         rate_sql, rated_ctes, top_pairs_ctes)
from adpulse.sources.tables import read_ad_log, read_lookup, read_lookups

DEFAULT_N = pairs.DEFAULT_TOP_PAIRS


# ---------------------------------------------------------------- pairs and the label

def count_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per (ad_id, query_id) over the whole training log."""
    return pairs.count_pairs(read_ad_log(spark, data_dir))


COUNT_PAIRS_SQL = "SELECT ad_id, query_id, count(*) AS pair_count FROM ad_log GROUP BY ad_id, query_id"


def top_pairs_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The first ``n`` pairs by log rows, ties by ad_id then query_id, with their rank."""
    return pairs.top_pairs(read_ad_log(spark, data_dir), n)


TOP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, ad_id ASC NULLS LAST,
                               query_id ASC NULLS LAST) AS INTEGER) AS rank,
       ad_id, query_id, pair_count
FROM (SELECT ad_id, query_id, count(*) AS pair_count FROM ad_log GROUP BY ad_id, query_id)
ORDER BY rank LIMIT {DEFAULT_N}"""


def keep_top_pairs_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Every log row of the ``n`` most frequent pairs, with the pair's row count."""
    return pairs.keep_top_pairs(read_ad_log(spark, data_dir), n)


KEEP_TOP_PAIRS_SQL = f"WITH {top_pairs_ctes(DEFAULT_N)} SELECT * FROM kept"


def pair_rate_label_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Position-normalised (ad, query) click rate of every kept row: the regression target."""
    kept = pairs.keep_top_pairs(read_ad_log(spark, data_dir), n)
    return rates.pair_rate_label(kept)


PAIR_RATE_LABEL_SQL = f"""
WITH {top_pairs_ctes(DEFAULT_N)},
rp AS (SELECT ad_id AS a, query_id AS q, {rate_sql('sum(click)', 'sum(impression)')} AS rate
       FROM kept GROUP BY ad_id, query_id)
SELECT {", ".join("k." + c for c in LOG_COLUMNS)}, k.pair_count, {norm_sql('rp.rate', 'k')} AS pair_rate_norm
FROM kept k JOIN rp ON k.ad_id IS NOT DISTINCT FROM rp.a AND k.query_id IS NOT DISTINCT FROM rp.q"""


# ---------------------------------------------------------------- lookup joins

def _join_one(spark, data_dir, name) -> DataFrame:
    key, payload = LOOKUPS[name]
    return enr.attach_skewed_lookup(read_ad_log(spark, data_dir), read_lookup(spark, data_dir, name), key, payload)


def join_query_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log rows with their query tokens; rows without a lookup row drop."""
    return _join_one(spark, data_dir, "query_tokens")


def join_keyword_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log rows with their purchased-keyword tokens."""
    return _join_one(spark, data_dir, "keyword_tokens")


def join_title_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log rows with their title tokens."""
    return _join_one(spark, data_dir, "title_tokens")


def join_description_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log rows with their description tokens."""
    return _join_one(spark, data_dir, "description_tokens")


def join_user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log rows with gender and age; users without a profile drop."""
    return _join_one(spark, data_dir, "user_profile")


def _join_one_sql(name: str) -> str:
    key, payload = LOOKUPS[name]
    return (f"SELECT {', '.join('l.' + c for c in LOG_COLUMNS)}, {', '.join('r.' + p for p in payload)} "
            f"FROM ad_log l JOIN {name} r ON l.{key} IS NOT DISTINCT FROM r.{key}")


JOIN_QUERY_TOKENS_SQL = _join_one_sql("query_tokens")
JOIN_KEYWORD_TOKENS_SQL = _join_one_sql("keyword_tokens")
JOIN_TITLE_TOKENS_SQL = _join_one_sql("title_tokens")
JOIN_DESCRIPTION_TOKENS_SQL = _join_one_sql("description_tokens")
JOIN_USER_PROFILE_SQL = _join_one_sql("user_profile")


def enrich_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training log star-joined to all five lookups, no top-pair cut."""
    return enr.enrich(read_ad_log(spark, data_dir), read_lookups(spark, data_dir))


ENRICH_LOG_SQL = enrich_join_sql("ad_log", ", ".join("k." + c for c in LOG_COLUMNS))


# ---------------------------------------------------------------- enriched and rated log

def enriched_log(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Rows of the ``n`` most frequent pairs with pair_count, joined to the five lookups."""
    kept = pairs.keep_top_pairs(read_ad_log(spark, data_dir), n)
    return enr.enrich(kept, read_lookups(spark, data_dir)).select(*ENRICHED_COLUMNS)


ENRICHED_LOG_SQL = f"WITH {enriched_ctes()} SELECT * FROM enriched"


def pair_labelled_log(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The enriched log with the normalised pair rate, without token texts and identifier rates."""
    kept = materialize(spark, pairs.keep_top_pairs(read_ad_log(spark, data_dir), n), "kept")
    rows = materialize(spark, enr.enrich_without_texts(kept, read_lookups(spark, data_dir)), "enriched")
    return rates.attach_rates(rows, [rates.PAIR_TARGET])


def rated_log(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The enriched log plus eight identifier rates and the pair label.

    The enriched log is written once to the work folder, so the rate totals and the rows
    they are joined back to read the same files.
    """
    rows = materialize(spark, enriched_log(spark, data_dir, n), "enriched")
    return rates.rate_rows(rows).select(*RATED_COLUMNS)


def count_rows_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Number of rows of the prepared enriched log."""
    return enriched_log(spark, data_dir, n).agg(F.count(F.lit(1)).alias("rows"))


COUNT_ROWS_SQL = f"WITH {enriched_ctes()} SELECT count(*) AS rows FROM enriched"


def identifier_rate_features_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The enriched log with the eight position-normalised identifier rates."""
    rows = materialize(spark, enriched_log(spark, data_dir, n), "enriched")
    return rates.identifier_rate_features(rows).select(
        *ENRICHED_COLUMNS, *[f"{x}_rate_norm" for x in IDENTIFIERS])


IDENTIFIER_RATE_FEATURES_SQL = (
    f"WITH {rated_ctes()} SELECT {', '.join(RATED_COLUMNS[:-1])} FROM rated")


def rated_log_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    return rated_log(spark, data_dir, n)


RATED_LOG_SQL = f"WITH {rated_ctes()} SELECT {', '.join(RATED_COLUMNS)} FROM rated"


def preview_rows_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N,
                     rows: int = 20) -> DataFrame:
    """The first twenty rated rows sorted by every column, NULLs last: a fixed preview."""
    order = [F.col(c).asc_nulls_last() for c in RATED_COLUMNS]
    return rated_log(spark, data_dir, n).orderBy(*order).limit(rows)


PREVIEW_ROWS_SQL = (f"WITH {rated_ctes()} SELECT {', '.join(RATED_COLUMNS)} FROM rated ORDER BY "
                    + ", ".join(f"{c} ASC NULLS LAST" for c in RATED_COLUMNS) + " LIMIT 20")


# ---------------------------------------------------------------- totals on the whole log

def identifier_click_totals_job(spark: SparkSession, data_dir: str,
                                identifier: str = "ad_id") -> DataFrame:
    """Clicks, impressions and their ratio per value of one identifier."""
    if identifier not in IDENTIFIERS:
        raise ValueError(f"unknown identifier {identifier!r}")
    t = rates.click_totals(read_ad_log(spark, data_dir), identifier)
    return t.select(F.lit(identifier).alias("identifier"),
                    F.col(identifier).alias("value"), "clicks", "impressions", "click_rate")


IDENTIFIER_CLICK_TOTALS_SQL = f"""
SELECT 'ad_id' AS identifier, ad_id AS value, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(impression) AS BIGINT) AS impressions,
       {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
FROM ad_log GROUP BY ad_id"""


def pair_click_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, impressions and their ratio per (ad_id, query_id)."""
    return rates.click_totals(read_ad_log(spark, data_dir), ["ad_id", "query_id"])


PAIR_CLICK_TOTALS_SQL = f"""
SELECT ad_id, query_id, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(impression) AS BIGINT) AS impressions,
       {rate_sql('sum(click)', 'sum(impression)')} AS click_rate
FROM ad_log GROUP BY ad_id, query_id"""


def attach_key_rate_job(spark: SparkSession, data_dir: str, identifier: str = "ad_id") -> DataFrame:
    """Every log row with its identifier's click rate scaled by position over depth."""
    log = read_ad_log(spark, data_dir)
    return rates.attach_rate(log, identifier, "rate_norm").select(*LOG_COLUMNS, "rate_norm")


ATTACH_KEY_RATE_SQL = f"""
WITH r AS (SELECT ad_id AS k, {rate_sql('sum(click)', 'sum(impression)')} AS rate FROM ad_log GROUP BY ad_id)
SELECT {", ".join("l." + c for c in LOG_COLUMNS)}, {norm_sql('r.rate', 'l')} AS rate_norm
FROM ad_log l JOIN r ON l.ad_id IS NOT DISTINCT FROM r.k"""
