"""Identifier values as slots of a one-hot vector, without a vocabulary on any one machine.

The vocabulary is a table: each value's zero-based frequency rank per column.  Ranks are
joined to the rows, and a vector is written in its stored form and read back as one.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from adpulse.columns import CATEGORICAL_COLUMNS
from adpulse.operators.attach import attach_values
from adpulse.operators.ranking import dense_rank_within
from adpulse.plans.materialize import materialize
from adpulse.plans.staging import work_folder


def category_index(rated: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """``column, value, rows, idx``: each non-NULL value's zero-based frequency rank.

    Computed with DataFrame operations - value counts, then a rank over a global sort -
    so no vocabulary is gathered on the driver or in one task.
    """
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    counts = (rated.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
                   .where(F.col("value").isNotNull())
                   .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    ranked = dense_rank_within(counts, "column", [F.col("rows").desc(), F.col("value").asc()], "_pos")
    return ranked.select("column", "value", "rows", F.col("_pos").cast("double").alias("idx"))


class SlotEncoder:
    """Slots of categorical values: one per value seen in ``rows``, the most frequent first.

    ``widths`` has the number of slots of each column and ``offsets`` the first slot of its
    block when the blocks stand side by side in the order of ``columns``.
    """

    def __init__(self, rows: DataFrame, columns):
        self.columns = list(columns)
        ranks = category_index(rows, self.columns).select(
            F.col("column").alias("target"), F.col("value").alias("key_1"), F.col("idx").cast("int").alias("value"))
        self.table = materialize(rows.sparkSession, ranks, "slots")
        found = {r[0]: r[1] for r in self.table.groupBy("target").count().collect()}
        self.widths = {c: found.get(c, 0) for c in self.columns}
        self.offsets, self.width = {}, 0
        for c in self.columns:
            self.offsets[c] = self.width
            self.width += self.widths[c]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_slot``: the value's slot in its own block, NULL for NULL and unseen values."""
        named = self.table.withColumn("target", F.concat("target", F.lit("_slot")))
        return attach_values(rows, named, [(f"{c}_slot", [c]) for c in self.columns])

    def active(self) -> Column:
        """The set positions of an encoded row in the whole vector, ascending."""
        return F.array_compact(F.array(*[F.col(f"{c}_slot") + self.offsets[c] for c in self.columns])).cast("array<int>")


def read_as_vectors(rows: DataFrame, active: str, width: int) -> DataFrame:
    """Write ``rows`` and read them back with ``features``, a sparse vector of ones at the
    positions in ``active``, in its place."""
    stored = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"), F.col(active).alias("indices"),
                      F.transform(active, lambda _: F.lit(1.0)).alias("values"))
    rows = rows.withColumn("features", stored).drop(active)
    path = work_folder(rows.sparkSession, "vectors")
    rows.write.parquet(path)
    fields = [T.StructField(f.name, VectorUDT() if f.name == "features" else f.dataType) for f in rows.schema.fields]
    return rows.sparkSession.read.schema(T.StructType(fields)).parquet(path)
