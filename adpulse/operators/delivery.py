"""Delivered lines: identity, validation, shape classes and file arrival.

A delivered line is identified by ``(source_file, line_no)``; re-delivered files and
copied rows repeat an identity and count once, at their earliest arrival.
"""

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.columns import LOG_COLUMNS, UNLABELLED_COLUMNS
from adpulse.functions.numbers import WHOLE_NUMBER_PATTERN
from adpulse.sources.lines import (TEST_PREFIX, TRAIN_PREFIX, feed_lines, split_fields,
                                   strip_cr, test_fields, test_offset, train_fields)

KEY = ["source_file", "line_no"]
# Header spellings written by hand at the top of a delivered file.
HEADER_FIRST_FIELDS = ("Click", "DisplayURL")


def identify(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``: its earliest ``arrived_at`` and that
    delivery's text.  Groups hold only a line's own repeats, so none is large."""
    return (lines.groupBy(*KEY)
                 .agg(F.min("arrived_at").alias("arrived_at"),
                      F.min_by("line", "arrived_at").alias("line")))


def _spells_number(text: Column) -> Column:
    """True when the field spells a 32-bit whole number (so it parses to non-NULL)."""
    return F.coalesce(text.rlike(WHOLE_NUMBER_PATTERN) & F.trim(text).try_cast("int").isNotNull(),
                      F.lit(False))


def _first_reason(checks) -> Column:
    """Name of the first failing check, or NULL when all pass."""
    out = None
    for name, ok in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out) if out is not None \
            else F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
    return out


def parse_train(identified: DataFrame) -> DataFrame:
    """Typed training fields plus ``reason``: NULL for a valid line, else the first failed
    check (wrong_width, bad_number, bad_counts, bad_depth, bad_position)."""
    f = split_fields(F.col("line"))
    typed = identified.select("*", F.size(f).alias("_width"), f.alias("_fields"),
                              *train_fields(f))
    numbers_ok = None
    for i in (0, 1, 5, 6):
        c = _spells_number(F.get(F.col("_fields"), i))
        numbers_ok = c if numbers_ok is None else numbers_ok & c
    checks = [
        ("wrong_width", F.col("_width") == 12),
        ("bad_number", numbers_ok),
        ("bad_counts", (F.col("click") >= 0) & (F.col("click") <= F.col("impression"))),
        ("bad_depth", F.col("depth") >= 1),
        ("bad_position", (F.col("position") >= 1) & (F.col("position") <= F.col("depth"))),
    ]
    return typed.withColumn("reason", _first_reason(checks)).drop("_width", "_fields")


def parse_test(identified: DataFrame) -> DataFrame:
    """Typed test-feed fields plus ``reason`` (NULL when valid)."""
    f = split_fields(F.col("line"))
    typed = identified.select("*", F.size(f).alias("_width"), f.alias("_fields"),
                              test_offset(f).alias("_off"), *test_fields(f))
    width_ok = (F.col("_width") == 10) | ((F.col("_width") == 12) & (F.col("_off") == 2))
    numbers_ok = (_spells_number(F.get(F.col("_fields"), F.col("_off") + 3))
                  & _spells_number(F.get(F.col("_fields"), F.col("_off") + 4)))
    checks = [
        ("wrong_width", width_ok),
        ("bad_number", numbers_ok),
        ("bad_depth", F.col("depth") >= 1),
        ("bad_position", (F.col("position") >= 1) & (F.col("position") <= F.col("depth"))),
    ]
    return typed.withColumn("reason", _first_reason(checks)).drop("_width", "_fields", "_off")


def valid_train_lines(lines: DataFrame) -> DataFrame:
    """Identified valid training lines: key, earliest arrival and the 12 typed fields."""
    parsed = parse_train(identify(feed_lines(lines, TRAIN_PREFIX)))
    return parsed.where(F.col("reason").isNull()).select(*KEY, "arrived_at", *LOG_COLUMNS)


def valid_test_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_test(identify(feed_lines(lines, TEST_PREFIX)))
    return parsed.where(F.col("reason").isNull()).select(*KEY, "arrived_at", *UNLABELLED_COLUMNS)


def feed_of(source_file: Column) -> Column:
    return F.split(source_file, "/").getItem(0)


def classify_lines(lines: DataFrame) -> DataFrame:
    """``feed, class`` per delivered line: blank, header, wrong_width, bad_number,
    has_quote, has_cr or ok - the first that applies."""
    stripped = strip_cr(F.col("line"))
    f = split_fields(F.col("line"))
    is_train = F.col("source_file").startswith(TRAIN_PREFIX)
    off = test_offset(f)
    width_ok = F.when(is_train, F.size(f) == 12).otherwise(
        (F.size(f) == 10) | ((F.size(f) == 12) & (off == 2)))
    train_numbers = (_spells_number(F.get(f, 0)) & _spells_number(F.get(f, 1))
                     & _spells_number(F.get(f, 5)) & _spells_number(F.get(f, 6)))
    test_numbers = _spells_number(F.get(f, off + 3)) & _spells_number(F.get(f, off + 4))
    cls = (F.when(stripped == "", "blank")
            .when(F.get(f, 0).isin(*HEADER_FIRST_FIELDS), "header")
            .when(~width_ok, "wrong_width")
            .when(~F.when(is_train, train_numbers).otherwise(test_numbers), "bad_number")
            .when(F.col("line").contains('"'), "has_quote")
            .when(F.col("line").endswith("\r"), "has_cr")
            .otherwise("ok"))
    return lines.select(feed_of(F.col("source_file")).alias("feed"), cls.alias("class"))


def malformed_line_report(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).groupBy("feed", "class").agg(F.count(F.lit(1)).alias("lines"))


def log_day(source_file: Column) -> Column:
    """The date after ``day=`` in a delivered path, NULL without one."""
    return F.regexp_extract(source_file, r"day=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def file_arrival_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: log day, first and last arrival, deliveries, lines, hours late."""
    per_line = (lines.groupBy(*KEY)
                     .agg(F.count_distinct("arrived_at").alias("_deliveries"),
                          F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last")))
    per_file = (per_line.groupBy("source_file")
                        .agg(F.min("_first").alias("first_arrival"),
                             F.max("_last").alias("last_arrival"),
                             F.max("_deliveries").alias("deliveries"),
                             F.count(F.lit(1)).alias("lines")))
    day = log_day(F.col("source_file"))
    # Midnight UTC after the log day, in microseconds; independent of the session zone.
    due_micros = F.unix_date(F.date_add(day, 1)).cast("bigint") * F.lit(86_400_000_000)
    late = (F.unix_micros("first_arrival") - due_micros) / F.lit(3_600_000_000.0)
    return per_file.select("source_file", day.alias("log_day"), "first_arrival", "last_arrival",
                           "deliveries", "lines", late.alias("hours_late"))


def dated_train_lines(lines: DataFrame) -> DataFrame:
    """Valid training lines with their ``log_day`` (NULL for a path without a date)."""
    return valid_train_lines(lines).withColumn("log_day", log_day(F.col("source_file")))
