"""Ranks and top-k lists that never gather an unbounded set into one task."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from adpulse.plans.materialize import materialize


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k and one merge of at most k rows
    per partition; the rank is then numbered over those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k.

    Spark plans ``row_number() <= k`` as a partial group limit before the shuffle and a
    final one after it, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def competition_rank(df: DataFrame, value: str, rank_col: str, descending: bool = True) -> DataFrame:
    """``1 + number of rows with a strictly better value`` (ties share a rank, NULL last).

    Instead of ordering all rows in one task, the rank is computed over the distinct
    values of ``value`` - a sum of distinct non-negative totals is at most the grand
    total, so there are few of them - and joined back null-safely.
    """
    order: Column = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(F.col(value).alias("_rank_value"),
                          (F.coalesce(before, F.lit(0)) + 1).cast("int").alias(rank_col))
    return (df.join(ranks, F.col(value).eqNullSafe(F.col("_rank_value")), "inner")
              .drop("_rank_value"))


def dense_rank_within(df: DataFrame, group: str, order, out: str) -> DataFrame:
    """Zero-based position of each row within its ``group`` under ``order`` (unique
    positions; ties must be broken by ``order``).

    A global sort range-partitions the rows; each row's position is its partition's
    offset (a running count over the per-partition counts, one row per partition) plus
    its place inside the partition, minus the position of its group's first row.  No
    group, however large, is gathered into one task.
    """
    ordered = df.orderBy(F.col(group).asc_nulls_last(), *order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"))
    ordered = ordered.withColumn("_in_part", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    # The positions come from nondeterministic expressions, so they are written once and
    # every later step reads the same values.
    ordered = materialize(df.sparkSession, ordered, "positions")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, subset=["_offset"]))
    placed = ordered.join(offsets, "_part").withColumn("_global", F.col("_offset") + F.col("_in_part"))
    # One row per group: groups are few by contract, rows are not.
    starts = placed.groupBy(group).agg(F.min("_global").alias("_start"))
    return (placed.join(F.broadcast(starts), group)
                  .withColumn(out, F.col("_global") - F.col("_start"))
                  .drop("_part", "_mono", "_in_part", "_offset", "_global", "_start"))
