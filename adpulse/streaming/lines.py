"""Streaming sources and the silver ingest of delivered lines."""

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.columns import LINES_SCHEMA, LOG_SCHEMA, UNLABELLED_SCHEMA
from adpulse.plans.ingest import KEY, ingest_lines
from adpulse.plans.staging import path_exists


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """Delivered lines landing as Parquet files under ``path``, oldest files first."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(lines: DataFrame, table: str, checkpoint: str, feed: str = "train",
                 available_now: bool = True) -> StreamingQuery:
    """Append each batch's new valid lines to ``table`` (and invalid ones to its
    quarantine partition), exactly once per identity across batches and restarts."""
    spark = lines.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(spark, batch, table, feed)

    writer = (lines.writeStream.foreachBatch(write_batch)
                   .option("checkpointLocation", checkpoint)
                   .queryName(f"ingest_{feed}_{abs(hash(table)) % 10**8}"))
    return _trigger(writer, available_now).start()


def start_dedupe(lines: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Pass each delivered line (either feed) through once: its first delivery's
    ``source_file, line_no, line, arrived_at``; re-deliveries and copies are dropped."""
    spark = lines.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy(*KEY)
                      .agg(F.min("arrived_at").alias("arrived_at"),
                           F.min_by("line", "arrived_at").alias("line")))
        if path_exists(spark, table):
            first = first.join(spark.read.parquet(table).select(*KEY), KEY, "left_anti")
        first.select(*KEY, "line", "arrived_at").write.mode("append").parquet(table)

    writer = (lines.writeStream.foreachBatch(write_batch)
                   .option("checkpointLocation", checkpoint)
                   .queryName(f"dedupe_{abs(hash(table)) % 10**8}"))
    return _trigger(writer, available_now).start()


def silver_schema(feed: str = "train") -> T.StructType:
    fields = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
              T.StructField("arrived_at", T.TimestampType())]
    typed = LOG_SCHEMA if feed == "train" else UNLABELLED_SCHEMA
    return T.StructType(fields + typed.fields + [T.StructField("log_day", T.DateType())])


def read_valid_stream(spark: SparkSession, table: str, feed: str = "train",
                      max_files_per_trigger: int = None) -> DataFrame:
    """The silver table's valid rows as a stream (files in commit order)."""
    reader = spark.readStream.schema(silver_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table.rstrip('/')}/status=valid")


def read_valid_table(spark: SparkSession, table: str, feed: str = "train") -> DataFrame:
    path = f"{table.rstrip('/')}/status=valid"
    schema = silver_schema(feed)
    columns = [f.name for f in schema.fields if f.name != "log_day"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(path).select(*columns)
