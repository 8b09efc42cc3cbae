"""End-to-end streaming runs: from a landing folder of delivered line files to a result.

Each runner chains the silver ingest and one gold query, both with ``availableNow``
triggers and checkpoints under ``root``; calling it again with the same ``root`` after
more files have landed resumes from the checkpoints and counts every line once.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.columns import LINES_SCHEMA
from adpulse.operators import enrich as enr
from adpulse.operators.delivery import valid_train_lines
from adpulse.streaming import aggregates as agg
from adpulse.streaming.lines import (read_line_stream, read_valid_stream, read_valid_table,
                                     start_dedupe, start_ingest)
from adpulse.plans.reference_sql import valid_train_lines_sql as _valid
from adpulse.plans.staging import path_exists


def ingest_stream(spark: SparkSession, landing: str, root: str, feed: str = "train",
                  max_files_per_trigger: int = None) -> str:
    """Run the silver ingest over whatever has landed; returns the silver table path."""
    table = f"{root}/silver_{feed}"
    q = start_ingest(read_line_stream(spark, landing, max_files_per_trigger), table,
                     f"{root}/checkpoints/silver_{feed}", feed)
    q.awaitTermination()
    return table


def _gold(spark, root, name, aggregated_of, finish=None):
    silver = f"{root}/silver_train"
    if not path_exists(spark, f"{silver}/status=valid"):
        nothing = aggregated_of(valid_train_lines(spark.createDataFrame([], LINES_SCHEMA)))
        return finish(nothing) if finish else nothing
    q = agg.start_snapshots(aggregated_of(read_valid_stream(spark, silver)), f"{root}/{name}",
                            f"{root}/checkpoints/{name}", finish, name=name)
    q.awaitTermination()
    return agg.read_snapshot(spark, f"{root}/{name}")


def stream_ingest_log_lines(spark: SparkSession, landing: str, root: str,
                            max_files_per_trigger: int = None) -> DataFrame:
    """Typed valid training lines, each identity once, after everything landed so far."""
    table = ingest_stream(spark, landing, root, "train", max_files_per_trigger)
    return read_valid_table(spark, table, "train")


def stream_pair_counts(spark: SparkSession, landing: str, root: str) -> DataFrame:
    ingest_stream(spark, landing, root)
    return _gold(spark, root, "pair_counts", agg.pair_counts)


def stream_ad_rates(spark: SparkSession, landing: str, root: str) -> DataFrame:
    ingest_stream(spark, landing, root)
    out = _gold(spark, root, "ad_totals", agg.ad_totals, agg.with_click_rate)
    return out.select("ad_id", "clicks", "impressions", "click_rate")


def stream_top_pairs(spark: SparkSession, landing: str, root: str, n: int = 25_000) -> DataFrame:
    ingest_stream(spark, landing, root)
    return _gold(spark, root, "top_pairs", agg.pair_counts, lambda b: agg.top_n(b, n))


def stream_daily_totals(spark: SparkSession, landing: str, root: str,
                        lateness_days: int = agg.DEFAULT_LATENESS_DAYS) -> DataFrame:
    silver = ingest_stream(spark, landing, root)
    for q in agg.start_daily_totals(read_valid_stream(spark, silver), f"{root}/daily",
                                    f"{root}/checkpoints/daily", lateness_days):
        q.awaitTermination()
    return agg.daily_report(spark, f"{root}/daily")


def stream_dedupe_deliveries(spark: SparkSession, landing: str, root: str) -> DataFrame:
    table = f"{root}/deliveries"
    q = start_dedupe(read_line_stream(spark, landing), table, f"{root}/checkpoints/deliveries")
    q.awaitTermination()
    return spark.read.parquet(table)


def stream_score_unlabelled(spark: SparkSession, landing: str, root: str, model_path: str,
                            lookups: dict) -> DataFrame:
    """Score test-feed lines as they land with a saved encoder + forest pipeline, loaded
    once; rows are enriched by stream-static joins to the lookups."""
    model = PipelineModel.load(model_path)
    silver = ingest_stream(spark, landing, root, "test")
    out = f"{root}/scored"
    if path_exists(spark, f"{silver}/status=valid"):
        rows = enr.enrich(read_valid_stream(spark, silver, "test"), lookups)
        scored = model.transform(rows).select("source_file", "line_no", "ad_id", "query_id",
                                              "user_id", "prediction")
        q = (scored.writeStream.format("parquet").option("path", out)
                   .option("checkpointLocation", f"{root}/checkpoints/scored")
                   .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.parquet(out)


# Reference SQL of the final results: the streams must end where one batch pass over all
# delivered lines ends.
STREAM_INGEST_LOG_LINES_SQL = f"WITH {_valid()} SELECT * FROM valid"
STREAM_PAIR_COUNTS_SQL = (f"WITH {_valid()} SELECT ad_id, query_id, count(*) AS pair_count "
                          "FROM valid GROUP BY ad_id, query_id")
STREAM_AD_RATES_SQL = (f"WITH {_valid()} SELECT ad_id, CAST(sum(click) AS BIGINT) AS clicks, "
                       "CAST(sum(impression) AS BIGINT) AS impressions, "
                       "sum(click)::DOUBLE / NULLIF(sum(impression), 0)::DOUBLE AS click_rate "
                       "FROM valid GROUP BY ad_id")
STREAM_TOP_PAIRS_SQL = (f"WITH {_valid()}, c AS (SELECT ad_id, query_id, count(*) AS pair_count "
                        "FROM valid GROUP BY ad_id, query_id) "
                        "SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, ad_id ASC NULLS LAST, "
                        "query_id ASC NULLS LAST) AS INTEGER) AS rank, ad_id, query_id, pair_count "
                        "FROM c ORDER BY rank LIMIT 25000")
STREAM_DAILY_TOTALS_SQL = f"""
WITH {_valid()},
d AS (SELECT *, CAST(regexp_extract(source_file, 'day=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS log_day FROM valid),
t AS (SELECT *, arrived_at < CAST(log_day + 4 AS TIMESTAMP) AS on_time FROM d)
SELECT log_day, count(*) FILTER (WHERE on_time) AS on_time_lines,
       CAST(sum(click) FILTER (WHERE on_time) AS BIGINT) AS clicks,
       CAST(sum(impression) FILTER (WHERE on_time) AS BIGINT) AS impressions,
       (sum(click) FILTER (WHERE on_time))::DOUBLE / NULLIF(sum(impression) FILTER (WHERE on_time), 0)::DOUBLE AS click_rate,
       count(*) FILTER (WHERE NOT on_time) AS late_lines
FROM t GROUP BY log_day"""
STREAM_DEDUPE_DELIVERIES_SQL = """
SELECT source_file, line_no, arg_min(line, arrived_at) AS line, min(arrived_at) AS arrived_at
FROM ad_log_lines GROUP BY source_file, line_no"""
