"""Splitting click rates into what an ad and what its slot on the page contributes."""

from pyspark.sql import DataFrame, Window, functions as F

from adpulse.functions import click_rate
from adpulse.operators.ad_texts import placed_evidence
from adpulse.plans.materialize import materialize

SLOT = ["depth", "position"]


def ad_and_slot_effects(log: DataFrame, tolerance: float = 1e-5, max_steps: int = 500) -> DataFrame:
    """``ad_id, depth, position, clicks, impressions, ad_rate, slot_factor, expected_clicks``.

    Expected clicks are impressions times ad rate times slot factor and add up to the clicks of
    every ad and of every slot.  Each step fits the ads to the present slot factors and then the
    slots to those ads, until no slot is off by more than ``tolerance``.  The log is first added
    up per ad and slot; a step shuffles only those sums.  An error is raised if ``max_steps``
    do not suffice.  Slot factors average 1 over all impressions, unless nothing was clicked.
    """
    spark = log.sparkSession
    cells = materialize(spark, placed_evidence(log).groupBy("ad_id", *SLOT).agg(
        F.sum("click").alias("clicks"), F.sum("impression").alias("impressions")), "ad_slots")
    seen, zero = F.col("impressions") * F.col("slot_factor"), F.lit(0.0)
    one_ad = Window.partitionBy("ad_id")

    def with_ads(slots):
        rate = click_rate(F.sum("clicks").over(one_ad), F.sum(seen).over(one_ad))
        return cells.join(slots.select(*SLOT, "slot_factor"), SLOT).withColumn("ad_rate", F.coalesce(rate, zero))

    slots = cells.groupBy(*SLOT).agg(F.when(F.sum("clicks") > 0, 1.0).otherwise(0.0).alias("slot_factor"))
    for _ in range(max_steps):
        fitted = F.coalesce(click_rate(F.sum("clicks"), F.sum(F.col("impressions") * F.col("ad_rate"))), zero)
        step = with_ads(slots).groupBy(*SLOT).agg(fitted.alias("fitted"), F.first("slot_factor").alias("before"))
        slots = materialize(spark, step.select(*SLOT, F.col("fitted").alias("slot_factor"), "before"), "slot_factors")
        off = slots.agg(F.max(F.abs(F.try_divide("slot_factor", "before") - 1))).first()[0]
        if (off or 0) <= tolerance:
            break
    else:
        raise RuntimeError(f"slots are still off by {off:.2g} after {max_steps} steps")
    every = with_ads(slots)
    scale = every.agg(F.coalesce(click_rate(F.sum("impressions"), F.sum(seen)), F.lit(1.0))).first()[0]
    return every.select("ad_id", *SLOT, "clicks", "impressions", (F.col("ad_rate") / scale).alias("ad_rate"),
                        (F.col("slot_factor") * scale).alias("slot_factor"), (seen * F.col("ad_rate")).alias("expected_clicks"))
