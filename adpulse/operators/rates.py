"""Click-rate features: ratio of sums per identifier value, scaled by position over depth.

Rates are aggregated from the **base** rows and joined back null-safely, so the plan grows
linearly with the number of rates.  Each aggregate's partial step combines hot keys
map-side; each result (one row per key value) is joined back.  Several rates at once are
written as one table and attached together (:mod:`adpulse.operators.attach`).  Callers
should hand in a materialised table so the rows are computed once rather than once per rate.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from adpulse.columns import IDENTIFIERS, LABEL_SOURCE, PAIR_KEYS
from adpulse.functions import click_rate, position_normalize
from adpulse.operators.attach import attach_values, value_table


def click_totals(rows: DataFrame, keys) -> DataFrame:
    """``keys, clicks, impressions, click_rate`` per distinct key combination."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (rows.groupBy(*keys)
                .agg(F.sum("click").alias("clicks"), F.sum("impression").alias("impressions"))
                .withColumn("click_rate", click_rate(F.col("clicks"), F.col("impressions"))))


def _join_rate(rows: DataFrame, totals: DataFrame, keys, out_col: str, normalize: bool) -> DataFrame:
    renamed = [f"_rate_key_{k}" for k in keys]
    rates = totals.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.col("click_rate").alias("_rate"))
    cond = reduce(and_, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)])
    value = (position_normalize(F.col("_rate"), F.col("position"), F.col("depth"))
             if normalize else F.col("_rate"))
    return (rows.join(rates, cond, "inner")
                .withColumn(out_col, value)
                .drop("_rate", *renamed))


def attach_rate(rows: DataFrame, keys, out_col: str, base: DataFrame = None,
                normalize: bool = True) -> DataFrame:
    """Add ``out_col``: the rate of each row's key value over ``base`` (default ``rows``),
    times ``position / depth`` when ``normalize``.  The row count is unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _join_rate(rows, click_totals(rows if base is None else base, keys), keys, out_col, normalize)


def attach_rates(rows: DataFrame, targets) -> DataFrame:
    """Add one normalised rate column per ``(out_col, keys)`` target, every rate
    aggregated over ``rows``; the row count is unchanged.

    Each target's totals come from its own narrow aggregate of ``rows``: the scan reads
    only the keys, click and impression.
    """
    table = value_table([(name, keys, click_totals(rows, keys).select(*keys, F.col("click_rate").alias("value")))
                         for name, keys in targets])
    return normalize_rates(attach_values(rows, table, targets), [name for name, _ in targets])


def normalize_rates(rows: DataFrame, names) -> DataFrame:
    """Scale the rate columns ``names`` by each row's position over depth."""
    return rows.withColumns({n: position_normalize(F.col(n), F.col("position"), F.col("depth")) for n in names})


IDENTIFIER_TARGETS = [(f"{x}_rate_norm", [x]) for x in IDENTIFIERS]
PAIR_TARGET = (LABEL_SOURCE, list(PAIR_KEYS))


def identifier_rate_features(rows: DataFrame, identifiers=IDENTIFIERS) -> DataFrame:
    """Add ``<id>_rate_norm`` for each identifier, each aggregated over ``rows``."""
    return attach_rates(rows, [(f"{x}_rate_norm", [x]) for x in identifiers])


def pair_rate_label(rows: DataFrame) -> DataFrame:
    """Add ``pair_rate_norm``, the normalised (ad_id, query_id) rate: the model's label."""
    return attach_rate(rows, PAIR_KEYS, LABEL_SOURCE)


def rate_rows(rows: DataFrame) -> DataFrame:
    """The rated log: ``rows`` plus the eight identifier rates and the pair label, all
    aggregated over ``rows`` itself."""
    return attach_rates(rows, IDENTIFIER_TARGETS + [PAIR_TARGET])
