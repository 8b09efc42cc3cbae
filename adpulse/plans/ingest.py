"""Idempotent ingestion of delivered lines into a typed table and a quarantine.

Each identified line ``(source_file, line_no)`` lands exactly once in one folder,
partitioned by ``status`` and ``log_day``: ``status=valid`` is the typed log,
``status=quarantined`` holds invalid lines with their text and a reason.  Every run first
removes the identities already stored (a left-anti join on the key, reading only the
stored ``log_day`` partitions of the days the new lines belong to), so
re-running over the same or overlapping deliveries - including after a run that stopped
part-way through its commit - adds nothing twice.  One pass writes both outputs.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.columns import LINES_SCHEMA, LOG_COLUMNS, UNLABELLED_COLUMNS
from adpulse.operators import delivery
from adpulse.plans.reference_sql import valid_test_lines_sql, valid_train_lines_sql
from adpulse.plans.staging import path_exists, work_folder
from adpulse.sources.lines import TEST_PREFIX, TRAIN_PREFIX, feed_lines
from adpulse.sources.tables import read_log_lines

KEY = delivery.KEY
FEEDS = {
    "train": (TRAIN_PREFIX, delivery.parse_train, LOG_COLUMNS),
    "test": (TEST_PREFIX, delivery.parse_test, UNLABELLED_COLUMNS),
}


def tag_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Identified lines of ``feed`` with typed fields, ``reason`` and ``status``."""
    prefix, parse, columns = FEEDS[feed]
    parsed = parse(delivery.identify(feed_lines(lines, prefix)))
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    return parsed.select(*KEY, "arrived_at", "line", *columns, "reason",
                         delivery.log_day(F.col("source_file")).alias("log_day"),
                         status.alias("status"))


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, feed: str = "train") -> None:
    """Append the lines of ``feed`` not yet stored in ``table`` (valid or quarantined)."""
    tagged = tag_lines(lines, feed)
    if path_exists(spark, table):
        # The days a batch touches are few (the log-day span is fixed), so they become a
        # partition filter and the anti-join reads only those days of the stored table.
        days = [r[0] for r in feed_lines(lines, FEEDS[feed][0])
                .select(delivery.log_day(F.col("source_file"))).distinct().collect()]
        known = [d for d in days if d is not None]
        in_days = F.col("log_day").isin(known) if known else F.lit(False)
        if len(known) < len(days):
            in_days = in_days | F.col("log_day").isNull()
        stored = spark.read.schema(tagged.schema).parquet(table).where(in_days).select(
            *[F.col(k).alias(f"_stored_{k}") for k in KEY], F.col("log_day").alias("_stored_day"))
        cond = ((F.col("log_day").eqNullSafe(F.col("_stored_day")))
                & (F.col("source_file") == F.col("_stored_source_file"))
                & (F.col("line_no") == F.col("_stored_line_no")))
        tagged = tagged.join(stored, cond, "left_anti")
    tagged.write.mode("append").partitionBy("status", "log_day").parquet(table)


def _stored_lines(spark: SparkSession, table: str, feed: str) -> DataFrame:
    """The ingested table with its declared columns, so that an empty one reads as empty."""
    declared = tag_lines(spark.createDataFrame([], LINES_SCHEMA), feed).schema
    return spark.read.schema(declared).parquet(table)


def read_valid(spark: SparkSession, table: str, feed: str = "train") -> DataFrame:
    columns = FEEDS[feed][2]
    return (_stored_lines(spark, table, feed).where(F.col("status") == "valid")
                 .select(*KEY, "arrived_at", *columns))


def read_quarantine(spark: SparkSession, table: str, feed: str = "train") -> DataFrame:
    return (_stored_lines(spark, table, feed).where(F.col("status") == "quarantined")
                 .select(*KEY, "line", "reason"))


def ingest_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered training lines ingested once each; returns the typed log table."""
    table = work_folder(spark, "typed_log")
    ingest_lines(spark, read_log_lines(spark, data_dir), table, "train")
    return read_valid(spark, table, "train")


def ingest_unlabelled_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered test-feed lines ingested once each; returns the typed unlabelled table."""
    table = work_folder(spark, "typed_unlabelled")
    ingest_lines(spark, read_log_lines(spark, data_dir), table, "test")
    return read_valid(spark, table, "test")


INGEST_LOG_LINES_SQL = f"WITH {valid_train_lines_sql()} SELECT * FROM valid"
INGEST_UNLABELLED_LINES_SQL = f"WITH {valid_test_lines_sql()} SELECT * FROM valid"
