"""The three stages handing over through written files, and the round-trip jobs.

Stage one turns delivered training lines and five headerless lookup files into the
enriched log (comma-separated, with a header); stage two adds the nine rates (tab-
separated, with a header); stage three encodes, exports the training set (Parquet),
cross-validates the forest and scores.  A stage's folder is complete or absent (see
:mod:`adpulse.plans.staging`), so a restarted run reuses it or writes it.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.columns import (ENRICHED_COLUMNS, ENRICHED_SCHEMA, LOG_COLUMNS, LOG_SCHEMA,
                             LOOKUP_SCHEMAS, RATED_COLUMNS, RATED_SCHEMA)
from adpulse.operators import enrich as enr
from adpulse.operators import pairs, quality, rates, sketches
from adpulse.plans.materialize import materialize
from adpulse.plans.preparation import DEFAULT_N, enriched_log, rated_log
from adpulse.plans.reference_sql import (enrich_join_sql, parsed_lines_sql, top_pairs_ctes,
                                         train_fields_sql)
from adpulse.plans.staging import is_complete, run_stage, work_folder
from adpulse.sources import text
from adpulse.sources.lines import (TRAIN_PREFIX, feed_lines, read_log_tsv, write_text_lines)
from adpulse.sources.tables import read_ad_log, read_log_lines, read_lookups


# ---------------------------------------------------------------- stage one

def read_lookup_files(spark: SparkSession, lookup_paths: dict) -> dict:
    """The five headerless tab-separated lookups, each with its declared schema."""
    return {name: text.read_tsv(spark, path, LOOKUP_SCHEMAS[name], header=False)
            for name, path in lookup_paths.items()}


def prepare_stage(spark: SparkSession, log_path: str, lookup_paths: dict, out: str,
                  n: int = DEFAULT_N, mode: str = "error") -> str:
    """Raw training files + lookup files -> enriched log (CSV with header)."""
    def write(path):
        log = read_log_tsv(spark, log_path)
        kept = pairs.keep_top_pairs(log, n)
        enriched = enr.enrich(kept, read_lookup_files(spark, lookup_paths)).select(*ENRICHED_COLUMNS)
        text.write_csv(enriched, path)
    return run_stage(spark, out, write, mode)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched log of ``folder``, every part file through a glob."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"no complete enriched log in {folder}")
    return text.read_csv(spark, text.part_glob(folder, ".csv"), ENRICHED_SCHEMA)


# ---------------------------------------------------------------- stage two

def rate_stage(spark: SparkSession, enriched_folder: str, out: str, mode: str = "error") -> str:
    """Enriched log -> rated log (TSV with header)."""
    def write(path):
        # The rates read the rows ten times (nine aggregates and the rows themselves), so
        # the text hand-over is parsed once into a columnar copy whose scans read only the
        # columns each aggregate needs.
        rows = materialize(spark, read_enriched(spark, enriched_folder), "enriched_columnar")
        text.write_tsv(rates.rate_rows(rows).select(*RATED_COLUMNS), path)
    return run_stage(spark, out, write, mode)


def read_rated(spark: SparkSession, folder: str) -> DataFrame:
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"no complete rated log in {folder}")
    return text.read_tsv(spark, text.part_glob(folder, ".csv"), RATED_SCHEMA)


# ---------------------------------------------------------------- delivering the inputs as files

def deliver_inputs(spark: SparkSession, data_dir: str, folder: str):
    """Write the tables in their delivered text forms: training lines as text files and
    each lookup as a headerless tab-separated file.  Returns (log_path, lookup_paths)."""
    log_path = f"{folder}/train_lines"
    write_text_lines(feed_lines(read_log_lines(spark, data_dir), TRAIN_PREFIX), log_path)
    lookup_paths = {}
    for name, df in read_lookups(spark, data_dir).items():
        lookup_paths[name] = f"{folder}/{name}"
        text.write_tsv(df, lookup_paths[name], header=False)
    return log_path, lookup_paths


def prepare_enriched_log_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Stage one over the delivered training lines and lookups; the enriched log read back."""
    root = work_folder(spark, "prepare")
    log_path, lookup_paths = deliver_inputs(spark, data_dir, f"{root}/inputs")
    prepare_stage(spark, log_path, lookup_paths, f"{root}/enriched", n)
    return read_enriched(spark, f"{root}/enriched")


PREPARE_ENRICHED_LOG_SQL = f"""
WITH parsed AS (SELECT {train_fields_sql()} FROM ({parsed_lines_sql('train/')})),
{top_pairs_ctes(DEFAULT_N, 'parsed')},
enriched AS ({enrich_join_sql('kept', ', '.join('k.' + c for c in LOG_COLUMNS + ['pair_count']))})
SELECT * FROM enriched"""


def rate_enriched_log_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Stage two over the enriched log of the tables; the rated log read back."""
    root = work_folder(spark, "rate")
    run_stage(spark, f"{root}/enriched",
              lambda p: text.write_csv(enriched_log(spark, data_dir, n), p))
    rate_stage(spark, f"{root}/enriched", f"{root}/rated")
    return read_rated(spark, f"{root}/rated")


# ---------------------------------------------------------------- round trips and samples

def scan_lookup_tsv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup written as headerless TSV and read back with its declared schema."""
    root = work_folder(spark, "lookups")
    out = None
    for name, df in read_lookups(spark, data_dir).items():
        path = f"{root}/{name}"
        text.write_tsv(df, path, header=False)
        back = text.read_tsv(spark, path, LOOKUP_SCHEMAS[name], header=False)
        cols = back.columns
        one = back.select(
            F.lit(name).alias("lookup"), F.col(cols[0]).alias("key"),
            (F.col(cols[1]) if name != "user_profile" else F.lit(None).cast("string")).alias("tokens"),
            (F.col("gender") if name == "user_profile" else F.lit(None).cast("string")).alias("gender"),
            (F.col("age") if name == "user_profile" else F.lit(None).cast("int")).alias("age"))
        out = one if out is None else out.unionByName(one)
    return out


def enriched_csv_round_trip_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The enriched log written as CSV with a header and read back through a glob."""
    path = work_folder(spark, "enriched_csv")
    text.write_csv(enriched_log(spark, data_dir, n), path)
    return text.read_csv(spark, text.part_glob(path, ".csv"), ENRICHED_SCHEMA)


def rated_tsv_round_trip_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The rated log written as TSV with a header and read back through a glob."""
    path = work_folder(spark, "rated_tsv")
    text.write_tsv(rated_log(spark, data_dir, n), path)
    return text.read_tsv(spark, text.part_glob(path, ".csv"), RATED_SCHEMA)


def reduced_training_log_job(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of the log, written as headerless TSV and read back."""
    path = work_folder(spark, "reduced")
    text.write_tsv(sketches.reduced_sample(read_ad_log(spark, data_dir), fraction, seed),
                   path, header=False)
    return text.read_tsv(spark, text.part_glob(path, ".csv"), LOG_SCHEMA, header=False)


def quarantine_invalid_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log in one pass into the clean log and quarantined rows with reasons."""
    path = work_folder(spark, "quarantine")
    tagged = quality.with_reasons(read_ad_log(spark, data_dir)).withColumn(
        "status", F.when(F.size("reasons") == 0, "valid").otherwise("quarantined"))
    tagged.write.partitionBy("status").parquet(path)
    return (spark.read.parquet(path).where(F.col("status") == "quarantined")
                 .select(*LOG_COLUMNS, "reasons"))


# ---------------------------------------------------------------- the whole pipeline

def build_rated_log(spark: SparkSession, log_path: str, lookup_paths: dict, root: str,
                    n: int = DEFAULT_N) -> DataFrame:
    """Stages one and two with restart semantics: a complete output is reused,
    an interrupted stage is done again; returns the rated log."""
    prepare_stage(spark, log_path, lookup_paths, f"{root}/enriched", n, mode="reuse")
    rate_stage(spark, f"{root}/enriched", f"{root}/rated", mode="reuse")
    return read_rated(spark, f"{root}/rated")


def run_pipeline(spark: SparkSession, log_path: str, lookup_paths: dict, root: str,
                 n: int = DEFAULT_N):
    """Raw training files and lookups -> enriched log (CSV) -> rated log (TSV) ->
    training set (Parquet), cross-validated forest and scored rated rows.

    Returns ``(scored, cv_rmse)``; the mean five-fold RMSE is also written under
    ``root/model/metrics``.
    """
    from adpulse.plans.model_jobs import ModelRun, train_and_score
    rated = build_rated_log(spark, log_path, lookup_paths, root, n)
    run = ModelRun(spark, rated=rated, out_dir=f"{root}/model")
    scored = train_and_score(run)
    return scored, run.cv_rmse


def ctr_model_end_to_end_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """All three stages from the delivered training lines and lookups to scored rows."""
    root = work_folder(spark, "pipeline")
    log_path, lookup_paths = deliver_inputs(spark, data_dir, f"{root}/inputs")
    scored, _ = run_pipeline(spark, log_path, lookup_paths, root, n)
    return scored


SCAN_LOOKUP_TSV_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS lookup, {k} AS key, {t} AS tokens, NULL::VARCHAR AS gender, NULL::INTEGER AS age FROM {t}"
     for t, k in [("query_tokens", "query_id"), ("keyword_tokens", "keyword_id"),
                  ("title_tokens", "title_id"), ("description_tokens", "description_id")]]
    + ["SELECT 'user_profile', user_id, NULL, gender, age FROM user_profile"])

_REASONS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in [
        ("null_click", "click IS NULL"), ("null_impression", "impression IS NULL"),
        ("null_depth", "depth IS NULL"), ("null_position", "position IS NULL"),
        ("negative_count", "click < 0 OR impression < 0"),
        ("click_over_impression", "click > impression"), ("bad_depth", "depth < 1"),
        ("bad_position", "position < 1 OR position > depth")]) + "], lambda r: r IS NOT NULL)"

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT * FROM (SELECT {', '.join(LOG_COLUMNS)}, {_REASONS_SQL} AS reasons FROM ad_log)
WHERE len(reasons) > 0"""
