"""Running aggregates over the silver stream of valid lines.

Totals live in Spark's state store (checkpointed with the query), so each valid line is
counted exactly once across batches and restarts.  After every batch ``foreachBatch``
publishes the complete result as a new snapshot folder named by the batch id and points
a new commit marker at it, so readers always see a whole snapshot and a replayed batch
publishes the same values again.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import click_rate, sort_key_asc
from adpulse.operators.delivery import log_day
from adpulse.plans.staging import committed_attempt, publish

DEFAULT_LATENESS_DAYS = 3


def _publish_snapshot(spark: SparkSession, folder: str, df: DataFrame, batch_id: int) -> None:
    """Write the batch's snapshot into a fresh folder and publish it; a replayed batch
    writes the same values again under a new folder."""
    path = f"{folder.rstrip('/')}/attempt-batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    publish(spark, folder, path)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    attempt = committed_attempt(spark, folder)
    if attempt is None:
        raise FileNotFoundError(f"no published snapshot in {folder}")
    return spark.read.parquet(attempt)


def start_snapshots(aggregated: DataFrame, folder: str, checkpoint: str, finish=None,
                    available_now: bool = True, name: str = "totals") -> StreamingQuery:
    """Run ``aggregated`` in complete mode and publish ``finish(batch)`` each batch."""
    spark = aggregated.sparkSession
    finish = finish or (lambda df: df)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _publish_snapshot(spark, folder, finish(batch), batch_id)

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(write_batch)
                        .option("checkpointLocation", checkpoint).queryName(f"{name}_{abs(hash(folder)) % 10**8}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def pair_counts(valid: DataFrame) -> DataFrame:
    """Running valid-line counts per (ad_id, query_id)."""
    return valid.groupBy("ad_id", "query_id").agg(F.count(F.lit(1)).alias("pair_count"))


def ad_totals(valid: DataFrame) -> DataFrame:
    """Running clicks and impressions per ad."""
    return valid.groupBy("ad_id").agg(F.sum("click").cast("bigint").alias("clicks"),
                                      F.sum("impression").cast("bigint").alias("impressions"))


def with_click_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("click_rate", click_rate(F.col("clicks"), F.col("impressions")))


def top_n(counts: DataFrame, n: int = 25_000) -> DataFrame:
    """Ranked first ``n`` pairs of a counts snapshot (ties by the keys, NULLs last)."""
    from adpulse.operators.ranking import top_k
    order = [F.col("pair_count").desc(), sort_key_asc("ad_id"), sort_key_asc("query_id")]
    return top_k(counts, order, n).select("rank", "ad_id", "query_id", "pair_count")


def due_at(day, lateness_days: int) -> F.Column:
    """Midnight UTC ``lateness_days`` after the day following the log day, as a timestamp."""
    micros = F.unix_date(F.date_add(day, 1 + lateness_days)).cast("bigint") * F.lit(86_400_000_000)
    return F.timestamp_micros(micros)


def daily_totals(valid: DataFrame, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Per log day: on-time lines and their clicks and impressions, late lines, and the
    latest arrival seen (which tells which days' allowances have passed)."""
    day = log_day(F.col("source_file"))
    tagged = valid.withColumn("log_day", day).withColumn(
        "_on_time", F.col("arrived_at") < due_at(F.col("log_day"), lateness_days))
    return tagged.groupBy("log_day").agg(
        F.count_if("_on_time").alias("on_time_lines"),
        F.sum(F.when(F.col("_on_time"), F.col("click"))).cast("bigint").alias("clicks"),
        F.sum(F.when(F.col("_on_time"), F.col("impression"))).cast("bigint").alias("impressions"),
        F.count_if(~F.col("_on_time")).alias("late_lines"),
        F.max("arrived_at").alias("last_arrival"))


def late_lines(valid: DataFrame, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    day = log_day(F.col("source_file"))
    return valid.where(F.col("arrived_at") >= due_at(day, lateness_days))


def start_daily_totals(valid: DataFrame, folder: str, checkpoint: str,
                       lateness_days: int = DEFAULT_LATENESS_DAYS,
                       available_now: bool = True) -> list:
    """Daily totals with a lateness allowance.

    One query keeps the totals and publishes, per batch, the snapshot of every day and -
    under ``closed`` - the days whose allowance has passed by the latest arrival seen.
    A second query appends late lines to ``late`` through the exactly-once file sink.
    """
    spark = valid.sparkSession

    def finish(batch: DataFrame) -> DataFrame:
        newest = batch.select(F.max("last_arrival")).scalar()
        closed = due_at(F.col("log_day"), lateness_days) <= newest
        return batch.withColumn("closed", F.coalesce(closed, F.lit(False)))

    totals = start_snapshots(daily_totals(valid, lateness_days), f"{folder}/days",
                             f"{checkpoint}/days", finish, available_now, "daily")
    writer = (late_lines(valid, lateness_days).writeStream.format("parquet")
              .option("path", f"{folder}/late").option("checkpointLocation", f"{checkpoint}/late")
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return [totals, writer.start()]


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    days = read_snapshot(spark, f"{folder}/days")
    return days.select("log_day", "on_time_lines", "clicks", "impressions",
                       click_rate(F.col("clicks"), F.col("impressions")).alias("click_rate"),
                       "late_lines")
