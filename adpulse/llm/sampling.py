"""Bounded samples of labelled rows for fitting small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLD = 2


def fold(key: str, folds: int = 4) -> Column:
    """A fixed fold of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label at most, the same ones on every run.

    Adds ``weight``, the number of rows that each sampled row stands for.  Rows without a
    label are left out.  Labels are few: their counts pass through the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.withColumn("weight", F.lit(1.0))
    weight = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items()
                                         for x in (k, max(1.0, n / per_class))]), F.col(label))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.withColumn("weight", weight).where(place * F.col("weight") < 1)
