"""Cutting lineage by writing a table to the shared work folder and reading it back."""

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.staging import work_folder


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under this run's work folder and return the table read back.

    Later stages then read files instead of re-running ``df``'s plan, and a lost executor
    re-reads a file split instead of recomputing shuffles.
    """
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
