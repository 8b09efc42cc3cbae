"""Attaching many per-key values to wide rows, moving the wide rows at most once.

The values of all targets sit in one table: ``target``, up to three text keys and ``value``.
When that table is small each target's part is broadcast and the rows stay where they are.
Otherwise the rows get a number, only that number and the keys are joined to the values, and
the results return to the wide rows by one join on the number.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from adpulse.plans.materialize import materialize

#: Size of a value table, in bytes of its keys and values, up to which it is broadcast.
BROADCAST_BYTES = 64 << 20
KEYS = ["key_1", "key_2", "key_3"]


def value_table(parts) -> DataFrame:
    """Write the values of all targets as one table: ``parts`` holds ``(name, keys, rows)``,
    where ``rows`` has the key columns and ``value``, one row per key."""
    tables = [rows.select(F.lit(name).alias("target"), *[F.col(k).cast("string").alias(a) for k, a in zip(keys, KEYS)],
                          *[F.lit(None).cast("string").alias(a) for a in KEYS[len(keys):]], "value")
              for name, keys, rows in parts]
    return materialize(tables[0].sparkSession, reduce(DataFrame.unionByName, tables), "values")


def _join(rows: DataFrame, table: DataFrame, targets, broadcast: bool) -> DataFrame:
    for name, keys in targets:
        renamed = [f"_{a}" for a in KEYS[:len(keys)]]
        part = table.where(F.col("target") == name).select(*[F.col(a).alias(r) for a, r in zip(KEYS, renamed)], F.col("value").alias(name))
        match = reduce(and_, [F.col(k).cast("string").eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)])
        rows = rows.join(F.broadcast(part) if broadcast else part, match, "left").drop(*renamed)
    return rows


def attach_values(rows: DataFrame, table: DataFrame, targets, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add one column per ``(name, keys)`` target with the value of each row's keys.

    NULL keys match NULL keys; a row whose keys have no value gets NULL.  The number of rows
    does not change.  ``table`` comes from :func:`value_table`.
    """
    size = sum((F.coalesce(F.length(k), F.lit(0)) for k in KEYS if k in table.columns), F.lit(24))
    if (table.agg(F.sum(size)).first()[0] or 0) <= broadcast_bytes:
        return _join(rows, table, targets, True)
    keys = list(dict.fromkeys(k for _, keys in targets for k in keys))
    rows = materialize(rows.sparkSession, rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = _join(rows.select("_row", *keys), table, targets, False).select("_row", *[name for name, _ in targets])
    return rows.join(found, "_row").drop("_row")
