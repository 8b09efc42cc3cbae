"""Rate arithmetic and key predicates."""

from pyspark.sql import Column, functions as F


def click_rate(clicks: Column, impressions: Column) -> Column:
    """Clicks over impressions as a double, unsmoothed.

    NULL when impressions is NULL or 0 (``try_divide`` never raises under ANSI mode).
    """
    return F.try_divide(clicks.cast("double"), impressions.cast("double"))


def position_normalize(rate: Column, position: Column, depth: Column) -> Column:
    """``rate * (position / depth)``, grouped exactly so: the top slot of a deep page is
    scaled down and the last slot keeps the rate.  NULL when depth is 0 or any input is
    NULL."""
    return rate * F.try_divide(position.cast("double"), depth.cast("double"))


def null_safe_match(left, right, keys) -> Column:
    """Conjunction of ``left[k] <=> right[k']`` for ``keys`` given as (left, right) name
    pairs: NULL matches NULL, text compares exactly."""
    cond = None
    for lk, rk in keys:
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def sort_key_asc(name: str) -> Column:
    """Ascending in code-point order with NULLs last."""
    return F.col(name).asc_nulls_last()


def sort_key_desc(name: str) -> Column:
    """Descending with NULLs last."""
    return F.col(name).desc_nulls_last()
