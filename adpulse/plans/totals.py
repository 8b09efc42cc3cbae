"""A per-ad totals table that merges batches of valid lines, each batch at most once.

The table is a series of snapshots committed through :mod:`adpulse.plans.staging`; a
snapshot holds the totals and the names of the batches merged into it.  Merging unions
the current totals with the batch's own totals and re-aggregates by ``ad_id`` (NULL a key
of its own), so hot ads are combined map-side; merging a batch already listed is a no-op.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.functions import click_rate
from adpulse.operators import delivery
from adpulse.plans.reference_sql import valid_train_lines_sql
from adpulse.plans.staging import committed_attempt, new_attempt, publish, work_folder
from adpulse.sources.tables import read_log_lines

DEFAULT_CUTOFF = "2026-03-15 00:00:00"


def utc_timestamp(text: str) -> F.Column:
    """A literal timestamp for ``text`` read as UTC, whatever the session time zone."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def batch_totals(valid: DataFrame) -> DataFrame:
    return valid.groupBy("ad_id").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum("click").cast("bigint").alias("clicks"),
                                      F.sum("impression").cast("bigint").alias("impressions"))


def merged_batches(spark: SparkSession, folder: str) -> set:
    attempt = committed_attempt(spark, folder)
    if attempt is None:
        return set()
    return {r.batch for r in spark.read.parquet(f"{attempt}/batches").collect()}


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    attempt = committed_attempt(spark, folder)
    if attempt is None:
        raise FileNotFoundError(f"no totals in {folder}")
    t = spark.read.parquet(f"{attempt}/totals")
    return t.select("ad_id", "lines", "clicks", "impressions",
                    click_rate(F.col("clicks"), F.col("impressions")).alias("click_rate"))


def merge_batch(spark: SparkSession, folder: str, valid: DataFrame, batch: str) -> bool:
    """Merge the totals of ``valid`` lines into the table as batch ``batch``.

    Returns False (and changes nothing) when that batch was merged before.
    """
    done = merged_batches(spark, folder)
    if batch in done:
        return False
    incoming = batch_totals(valid)
    current = committed_attempt(spark, folder)
    if current is not None:
        incoming = incoming.unionByName(spark.read.parquet(f"{current}/totals"))
    merged = incoming.groupBy("ad_id").agg(F.sum("lines").alias("lines"),
                                           F.sum("clicks").alias("clicks"),
                                           F.sum("impressions").alias("impressions"))
    attempt = new_attempt(folder)
    merged.write.parquet(f"{attempt}/totals")
    spark.createDataFrame([(b,) for b in sorted(done | {batch})], "batch string") \
         .coalesce(1).write.parquet(f"{attempt}/batches")
    publish(spark, folder, attempt)
    return True


def upsert_ad_totals_job(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Totals built from lines that arrived before ``cutoff``, then the later lines
    merged in (twice - the second merge is a no-op)."""
    folder = work_folder(spark, "ad_totals")
    valid = delivery.valid_train_lines(read_log_lines(spark, data_dir))
    at = utc_timestamp(cutoff)
    before = valid.where(F.col("arrived_at") < at)
    after = valid.where(F.col("arrived_at") >= at)
    merge_batch(spark, folder, before, f"before-{cutoff}")
    merge_batch(spark, folder, after, f"from-{cutoff}")
    merge_batch(spark, folder, after, f"from-{cutoff}")
    return read_totals(spark, folder)


UPSERT_AD_TOTALS_SQL = f"""
WITH {valid_train_lines_sql()}
SELECT ad_id, count(*) AS lines, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(impression) AS BIGINT) AS impressions,
       sum(click)::DOUBLE / NULLIF(sum(impression), 0)::DOUBLE AS click_rate
FROM valid GROUP BY ad_id"""
