"""Connected components of a link table that may be larger than any one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.plans.materialize import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give each linked node the smallest node it can reach: ``(node, component)``.

    Alternates two steps until only stars are left: larger neighbours of a node move to the
    node's smallest neighbour, then smaller ones do.  The number of steps grows with the
    logarithm of the longest chain, and a node with many links only feeds partial minima.
    Each round is written to the shared work folder, so a lost executor repeats one round.
    Nodes without links, null ends and links of a node to itself give no rows.
    """
    spark = links.sparkSession
    edges = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("other")))
             .distinct())
    edges = materialize(spark, edges, "links")
    # Done once every node has one link, to a node without any.
    ends = F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("links"), F.lit(0).alias("linked")),
                             F.struct(F.col("other").alias("id"), F.lit(0).alias("links"), F.lit(1).alias("linked"))))
    while True:
        unfinished = edges.select(ends.alias("end")).groupBy("end.id").agg(
            F.sum("end.links").alias("links"), F.max("end.linked").alias("linked")).where("links > 1 - linked")
        if unfinished.isEmpty():
            return edges.select("node", F.col("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = both.groupBy("node").agg(F.min("other").alias("low"))
        low = low.select("node", F.least("node", "low").alias("low"))
        larger = (both.where("other > node").join(low, "node")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(low, "node")
        edges = (smaller.where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .unionByName(low.select("node", F.col("low").alias("other"))).distinct())
        edges = materialize(spark, edges, "links")
