"""Building blocks of the DuckDB reference SQL that the jobs' own SQL constants share.

Each job module states, next to the job, SQL that computes the same result over the
Parquet tables registered as views under their table names; ``tests/`` runs both and
compares.  These helpers spell the common steps once: the top-pair cut, the enriched log
and the rated log.
"""

from adpulse.columns import ENRICHED_COLUMNS, IDENTIFIERS, LOG_COLUMNS

LOG_LIST = ", ".join(LOG_COLUMNS)


def rate_sql(clicks: str, impressions: str) -> str:
    return f"(({clicks})::DOUBLE / NULLIF(({impressions})::DOUBLE, 0))"


def norm_sql(rate: str, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"({rate} * ({p}position::DOUBLE / NULLIF({p}depth::DOUBLE, 0)))"


def top_pairs_ctes(n: int, source: str = "ad_log") -> str:
    return f"""
pc AS (SELECT ad_id, query_id, count(*) AS pair_count FROM {source} GROUP BY ad_id, query_id),
top AS (SELECT ad_id AS t_ad, query_id AS t_q, pair_count FROM pc
        ORDER BY pair_count DESC, ad_id ASC NULLS LAST, query_id ASC NULLS LAST LIMIT {n}),
kept AS (SELECT {", ".join("l." + c for c in LOG_COLUMNS)}, t.pair_count
         FROM {source} l JOIN top t
           ON l.ad_id IS NOT DISTINCT FROM t.t_ad AND l.query_id IS NOT DISTINCT FROM t.t_q)"""


def enrich_join_sql(rows: str, cols: str) -> str:
    return f"""SELECT {cols}, q.query_tokens, kw.keyword_tokens, ti.title_tokens,
       de.description_tokens, u.gender, u.age
FROM {rows} k
JOIN query_tokens q ON k.query_id IS NOT DISTINCT FROM q.query_id
JOIN keyword_tokens kw ON k.keyword_id IS NOT DISTINCT FROM kw.keyword_id
JOIN title_tokens ti ON k.title_id IS NOT DISTINCT FROM ti.title_id
JOIN description_tokens de ON k.description_id IS NOT DISTINCT FROM de.description_id
JOIN user_profile u ON k.user_id IS NOT DISTINCT FROM u.user_id"""


def enriched_ctes(n: int = 25_000) -> str:
    cols = ", ".join("k." + c for c in LOG_COLUMNS + ["pair_count"])
    return top_pairs_ctes(n) + f",\nenriched AS ({enrich_join_sql('kept', cols)})"


def rated_ctes(n: int = 25_000, enriched: str = None) -> str:
    """CTEs ending in ``rated``; ``enriched`` replaces the CTEs defining ``enriched``."""
    parts = [enriched if enriched is not None else enriched_ctes(n)]
    joins, cols = [], []
    for i, x in enumerate(IDENTIFIERS):
        parts.append(f"r{i} AS (SELECT {x} AS k, {rate_sql('sum(click)', 'sum(impression)')} AS rate "
                     f"FROM enriched GROUP BY {x})")
        joins.append(f"JOIN r{i} ON e.{x} IS NOT DISTINCT FROM r{i}.k")
        cols.append(f"{norm_sql(f'r{i}.rate', 'e')} AS {x}_rate_norm")
    parts.append(f"rp AS (SELECT ad_id AS a, query_id AS q, "
                 f"{rate_sql('sum(click)', 'sum(impression)')} AS rate FROM enriched GROUP BY ad_id, query_id)")
    joins.append("JOIN rp ON e.ad_id IS NOT DISTINCT FROM rp.a AND e.query_id IS NOT DISTINCT FROM rp.q")
    cols.append(f"{norm_sql('rp.rate', 'e')} AS pair_rate_norm")
    ecols = ", ".join("e." + c for c in ENRICHED_COLUMNS)
    parts.append(f"rated AS (SELECT {ecols}, {', '.join(cols)} FROM enriched e {' '.join(joins)})")
    return ",\n".join(parts)


def _number_sql(field: str) -> str:
    return (f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]+ *') "
            f"THEN TRY_CAST(trim({field}) AS INTEGER) END")


_NUMBER_FIELDS = {"click", "impression", "depth", "position"}


def parsed_lines_sql(prefix: str) -> str:
    """Lines of one feed split at tabs after dropping one trailing carriage return:
    ``source_file, line_no, line, arrived_at, a`` (a = the field list, 1-based)."""
    return (f"SELECT source_file, line_no, line, arrived_at, "
            f"string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS a "
            f"FROM ad_log_lines WHERE starts_with(source_file, '{prefix}')")


def train_fields_sql(alias: str = "a") -> str:
    cols = []
    for i, c in enumerate(LOG_COLUMNS):
        f = f"NULLIF({alias}[{i + 1}], '')"
        cols.append(f"{_number_sql(f) if c in _NUMBER_FIELDS else f} AS {c}")
    return ", ".join(cols)


def test_fields_sql(alias: str = "a") -> str:
    off = f"(CASE WHEN len({alias}) >= 12 AND {alias}[1] = '' AND {alias}[2] = '' THEN 2 ELSE 0 END)"
    cols = []
    for i, c in enumerate(LOG_COLUMNS[2:]):
        f = f"NULLIF({alias}[{off} + {i + 1}], '')"
        cols.append(f"{_number_sql(f) if c in _NUMBER_FIELDS else f} AS {c}")
    return ", ".join(cols)


def valid_train_lines_sql() -> str:
    """Identified (earliest delivery) valid training lines with their typed fields."""
    ok = lambda i: f"coalesce(regexp_full_match(a[{i}], ' *-?[0-9]+ *') AND TRY_CAST(trim(a[{i}]) AS INTEGER) IS NOT NULL, false)"
    return f"""
ident AS (SELECT source_file, line_no, min(arrived_at) AS arrived_at, arg_min(line, arrived_at) AS line
          FROM ad_log_lines WHERE starts_with(source_file, 'train/') GROUP BY source_file, line_no),
sp AS (SELECT *, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS a FROM ident),
ty AS (SELECT source_file, line_no, arrived_at, {train_fields_sql()},
              len(a) = 12 AND {ok(1)} AND {ok(2)} AND {ok(6)} AND {ok(7)} AS shape_ok FROM sp),
valid AS (SELECT source_file, line_no, arrived_at, {LOG_LIST} FROM ty
          WHERE shape_ok AND click >= 0 AND click <= impression AND depth >= 1
            AND position >= 1 AND position <= depth)"""


def valid_test_lines_sql() -> str:
    off = "(CASE WHEN len(a) >= 12 AND a[1] = '' AND a[2] = '' THEN 2 ELSE 0 END)"
    ok = lambda k: (f"coalesce(regexp_full_match(a[{off} + {k}], ' *-?[0-9]+ *') AND "
                    f"TRY_CAST(trim(a[{off} + {k}]) AS INTEGER) IS NOT NULL, false)")
    return f"""
ident AS (SELECT source_file, line_no, min(arrived_at) AS arrived_at, arg_min(line, arrived_at) AS line
          FROM ad_log_lines WHERE starts_with(source_file, 'test/') GROUP BY source_file, line_no),
sp AS (SELECT *, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS a FROM ident),
ty AS (SELECT source_file, line_no, arrived_at, {test_fields_sql()},
              (len(a) = 10 OR (len(a) = 12 AND {off} = 2)) AND {ok(4)} AND {ok(5)} AS shape_ok FROM sp),
valid AS (SELECT source_file, line_no, arrived_at, {", ".join(LOG_COLUMNS[2:])} FROM ty
          WHERE shape_ok AND depth >= 1 AND position >= 1 AND position <= depth)"""
