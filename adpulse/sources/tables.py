"""Parquet tables of a data folder, read with their columns named explicitly so the scan
prunes everything else."""

from pyspark.sql import DataFrame, SparkSession

from adpulse.columns import LINES_SCHEMA, LOG_COLUMNS, LOOKUP_SCHEMAS, UNLABELLED_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log", LOG_COLUMNS)


def read_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unlabelled_log", UNLABELLED_COLUMNS)


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, LOOKUP_SCHEMAS[name].fieldNames())


def read_lookups(spark: SparkSession, data_dir: str) -> dict:
    return {name: read_lookup(spark, data_dir, name) for name in LOOKUP_SCHEMAS}


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log_lines", LINES_SCHEMA.fieldNames())
