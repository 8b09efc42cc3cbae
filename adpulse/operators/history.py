"""Click rates as they were known on a given day, and how they move over time.

The rates of the rated log include the row they describe.  These functions look at dated
lines instead and only use what had arrived before a line's log day began.
"""

from pyspark.sql import DataFrame, Window, functions as F

from adpulse.columns import IDENTIFIERS
from adpulse.functions import click_rate
from adpulse.operators.attach import attach_values, value_table
from adpulse.operators.rates import normalize_rates


def first_usable_day(log_day, arrived_at):
    """The first log day that a line counts for: after its own day and after its arrival (UTC)."""
    arrival = F.date_from_unix_date(F.floor(F.unix_micros(arrived_at) / 86_400_000_000).cast("int"))
    return F.date_add(F.greatest(log_day, arrival), 1)


def prior_totals(lines: DataFrame, key: str) -> DataFrame:
    """``key, day, value``: the rate of each key value known before each log day it occurs on.

    Clicks and impressions are summed per value and first usable day, and running sums over
    the days answer every day asked for.  A value has at most two rows for each day.
    """
    known = lines.groupBy(key, F.col("usable").alias("day")).agg(F.sum("click").alias("clicks"), F.sum("impression").alias("impressions"))
    asked = lines.select(key, F.col("log_day").alias("day")).distinct()
    both = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rate = click_rate(F.sum("clicks").over(so_far), F.sum("impressions").over(so_far))
    return both.withColumn("value", rate).where("asked and value is not null").select(key, "day", "value")


def point_in_time_rates(lines: DataFrame, identifiers=IDENTIFIERS) -> DataFrame:
    """Add ``<id>_prior_rate_norm`` to dated valid lines, which should be a written table.

    A rate covers the lines with the same value, an earlier log day, and an arrival before
    this line's log day began, and is scaled by position over depth.  It is NULL without such
    a line or without impressions.  Lines without a date count in no rate and get none.
    """
    dated = lines.where(F.col("log_day").isNotNull()).withColumn("usable", first_usable_day(F.col("log_day"), F.col("arrived_at")))
    targets = [(f"{x}_prior_rate_norm", [x, "log_day"]) for x in identifiers]
    table = value_table([(name, [x, "day"], prior_totals(dated, x)) for x, (name, _) in zip(identifiers, targets)])
    return normalize_rates(attach_values(lines, table, targets), [name for name, _ in targets])


def rate_drift(lines: DataFrame, split: str, identifiers=IDENTIFIERS) -> DataFrame:
    """Per identifier, how far the rates of its values differ between early and late log days.

    Late lines count once each; ``rated_lines`` are those whose value has both rates.  There
    is a row for every identifier, also without any line.
    """
    late = F.col("log_day") >= F.lit(split).cast("date")
    report = None
    for x in identifiers:
        sums = [F.sum(F.when(when, F.col(c))) for when in (~late, late) for c in ("click", "impression")]
        per_value = lines.where(F.col("log_day").isNotNull()).groupBy(x).agg(
            F.count_if(late).alias("lines"), click_rate(*sums[:2]).alias("early"), click_rate(*sums[2:]).alias("late"))
        rated = F.when(F.col("early").isNotNull() & F.col("late").isNotNull(), F.col("lines")).otherwise(0)
        mean = lambda value: F.try_divide(F.sum(rated * value), F.sum(rated))
        row = per_value.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("late_lines"), F.coalesce(F.sum(rated), F.lit(0)).alias("rated_lines"),
                            mean(F.col("early")).alias("mean_early_rate"), mean(F.col("late")).alias("mean_late_rate"),
                            mean(F.abs(F.col("early") - F.col("late"))).alias("mean_abs_diff")).select(F.lit(x).alias("identifier"), "*")
        report = row if report is None else report.unionByName(row)
    return report
