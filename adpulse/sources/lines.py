"""Parsing delivered log lines.

A delivered line is tab-separated text without a header.  Parsing drops one trailing
carriage return, splits at every tab (keeping empty trailing fields), treats quotes as
ordinary characters, turns empty fields into NULL and types the number fields with
:func:`adpulse.functions.whole_number`.  Fields are bound by position to the declared
text schema, so nothing is inferred.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adpulse.columns import LOG_TEXT_SCHEMA, NUMBER_FIELDS, UNLABELLED_COLUMNS
from adpulse.functions import whole_number

TRAIN_PREFIX = "train/"
TEST_PREFIX = "test/"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Array of the tab-separated fields of a line (after :func:`strip_cr`)."""
    return F.split(strip_cr(line), "\t", -1)


def field(fields: Column, i) -> Column:
    """Field ``i`` (0-based, a literal or a column) as text; missing or empty is NULL."""
    return F.nullif(F.get(fields, i), F.lit(""))


def typed_field(name: str, text: Column) -> Column:
    return (whole_number(text) if name in NUMBER_FIELDS else text).alias(name)


def train_fields(fields: Column):
    """The twelve typed log columns bound by position to ``LOG_TEXT_SCHEMA``."""
    return [typed_field(f.name, field(fields, i)) for i, f in enumerate(LOG_TEXT_SCHEMA.fields)]


def test_offset(fields: Column) -> Column:
    """Test-feed lines of at least twelve fields whose first two are empty carry their ten
    values in fields 2..11; all others in fields 0..9."""
    return F.when((F.size(fields) >= 12) & (F.get(fields, 0) == "") & (F.get(fields, 1) == ""),
                  F.lit(2)).otherwise(F.lit(0))


def test_fields(fields: Column):
    off = test_offset(fields)
    return [typed_field(name, field(fields, off + i)) for i, name in enumerate(UNLABELLED_COLUMNS)]


def feed_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of one feed, chosen by the first segment of ``source_file``."""
    return lines.where(F.col("source_file").startswith(prefix))


def scan_train_lines(lines: DataFrame) -> DataFrame:
    """Every train line as one typed log row: no validation, no de-duplication; a blank
    line gives a row of NULLs and a header line gives NULL numbers."""
    f = split_fields(F.col("line"))
    return feed_lines(lines, TRAIN_PREFIX).select(*train_fields(f))


def scan_test_lines(lines: DataFrame) -> DataFrame:
    """Every test-feed line as the ten named unlabelled columns, for lines of ten fields
    and for lines with two extra empty leading fields."""
    f = split_fields(F.col("line"))
    return feed_lines(lines, TEST_PREFIX).select(*test_fields(f))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of delivered text files as (source_file, line) rows; blank lines kept.

    Only a line feed ends a line, so a carriage return before it stays in the text and is
    dropped by the parser (exactly one), like any other trailing carriage return.
    """
    return (spark.read.option("lineSep", "\n").text(path)
                 .select(F.input_file_name().alias("source_file"), F.col("value").alias("line")))


def write_text_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Deliver the ``line`` column as newline-terminated text files."""
    (lines.select("line").write.mode("overwrite" if overwrite else "errorifexists")
          .option("lineSep", "\n").text(path))


def read_log_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated training files -> typed log rows."""
    f = split_fields(F.col("line"))
    return read_text_lines(spark, path).select(*train_fields(f))
