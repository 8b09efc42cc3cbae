"""Exact top-k search by inner product with two cover trees.

Queries and data are both indexed.  Every node has a centre and the radius that covers its
points, which bounds the inner products between the points of two nodes; a pair of nodes is
dropped when that bound is below the worst kth score of the node's queries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.plans.materialize import materialize
from adpulse.sources.tables import read_table

#: Queries that travel to every task at once; more are answered in turns.
TURN_QUERIES = 8192
#: Vectors under one tree.
BLOCK_VECTORS = 4096
#: Each level's radius is that of the level above, divided by this.
SHRINK = 1.3
LEAF = 64


class CoverTree:
    """Centres with covering radii over the rows of ``points``, which are put in tree order.

    Children of a node cover it within its radius divided by SHRINK, and their centres are
    further than that from each other.  Equal points fall into one leaf of radius 0.
    """

    def __init__(self, points: np.ndarray):
        order, self.nodes = [], []  # (first, end, centre, its length, radius, children)
        self.root = self._grow(points, np.arange(len(points)), order)
        self.order = np.array(order, np.int64)
        self.points = points[self.order]

    def _grow(self, points, rows, order, seed=None):
        centre = points[rows].mean(axis=0) if seed is None else points[seed]
        away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
        radius, first, children = float(away.max()), len(order), []
        if len(rows) <= LEAF or radius == 0:
            order.extend(rows.tolist())
        else:
            nearest, owner, centres = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64), []
            own, length = points[rows], (points[rows] ** 2).sum(axis=1)
            while nearest.max() > radius / SHRINK and len(centres) <= len(rows) / LEAF * 2:
                pick = int(away.argmin() if not centres else nearest.argmax())
                gap = np.sqrt(np.maximum(length + length[pick] - 2 * (own @ own[pick]), 0))
                owner[gap < nearest] = len(centres)
                nearest = np.minimum(nearest, gap)
                centres.append(rows[pick])
            if len(centres) > len(rows) / LEAF * 2:  # too spread out for a level of its own
                order.extend(rows.tolist())
            else:
                children = [self._grow(points, rows[owner == k], order, c) for k, c in enumerate(centres)]
        # sums of many products are rounded, so radii keep a little slack
        self.nodes.append((first, len(order), centre, float(np.sqrt((centre ** 2).sum())), radius * (1 + 1e-9) + 1e-6, children))
        return len(self.nodes) - 1


class BestScores:
    """The k best (score, id) of each query so far; equal scores prefer the smaller id."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, first: int, end: int, scores: np.ndarray, ids: np.ndarray):
        k = self.score.shape[1]
        for q in np.flatnonzero(scores.max(axis=1) >= self.score[first:end, -1]):
            new = np.flatnonzero(scores[q] >= self.score[first + q, -1])
            score = np.concatenate([self.score[first + q], scores[q, new]])
            known = np.concatenate([self.ids[first + q], ids[new]])
            best = np.lexsort((known, -score))[:k]
            self.score[first + q], self.ids[first + q] = score[best], known[best]


def search_trees(queries: CoverTree, query_ids: np.ndarray, data: CoverTree, ids: np.ndarray, best: BestScores):
    """Visit pairs of nodes, likeliest first, and improve ``best`` (rows in query tree order)."""
    def bound(a, b):
        _, _, x, x_length, x_radius, _ = queries.nodes[a]
        _, _, y, y_length, y_radius, _ = data.nodes[b]
        return float(x @ y) + x_length * y_radius + y_length * x_radius + x_radius * y_radius + 1e-6

    stack = [(bound(queries.root, data.root), queries.root, data.root)]
    while stack:
        most, a, b = stack.pop()
        first, end, *_, below_a = queries.nodes[a]
        low, high, *_, below_b = data.nodes[b]
        if most < best.score[first:end, -1].min():
            continue
        if not below_a and not below_b:
            scores = queries.points[first:end] @ data.points[low:high].T
            scores[query_ids[first:end, None] == ids[None, low:high]] = -np.inf
            best.offer(first, end, scores, ids[low:high])
        elif below_a and (not below_b or end - first >= high - low):
            stack += sorted((bound(c, b), c, b) for c in below_a)
        else:
            stack += sorted((bound(a, c), a, c) for c in below_b)


def top_k_search(data: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``data`` for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose products sum
    to less than 2**53; other columns are ignored.  The score is the inner product, ties go
    to the smaller ``vec_id``, a query never finds its own ``vec_id``, and fewer candidates
    give fewer rows.  Null vectors and vectors holding nulls take no part; vectors of
    different lengths do not meet.
    """
    spark = data.sparkSession
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)) & (F.size("vector") > 0)
    data, queries = (t.select("vec_id", "vector").where(whole) for t in (data, queries))
    sizes = queries.groupBy(F.size("vector").alias("n")).count().collect()
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for n, count in ((r.n, r["count"]) for r in sizes):
        turns = -(-count // TURN_QUERIES)
        for turn in range(turns):
            rows = queries.where((F.size("vector") == n) & (F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn)).collect()
            if not rows:
                continue
            tree = CoverTree(np.array([r.vector for r in rows], float))
            query_ids = np.array([r.vec_id for r in rows], np.int64)[tree.order]

            def search(batches, tree=tree, query_ids=query_ids):
                best, kept, held = BestScores(len(query_ids), k), [], 0

                def visit():
                    ids = np.concatenate([i for i, _ in kept])
                    block = CoverTree(np.concatenate([p for _, p in kept]))
                    search_trees(tree, query_ids, block, ids[block.order], best)

                for batch in batches:
                    for a in range(0, batch.num_rows, BLOCK_VECTORS):
                        part = batch.slice(a, BLOCK_VECTORS)
                        points = part.column(1).flatten().to_numpy(zero_copy_only=False)
                        kept.append((part.column(0).to_numpy(), points.reshape(part.num_rows, -1).astype(float)))
                        held += part.num_rows
                        if held >= BLOCK_VECTORS:
                            visit()
                            kept, held = [], 0
                if held:
                    visit()
                real = best.score > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, real.sum(axis=1))), pa.array(best.ids[real]),
                     pa.array(best.score[real].astype(np.int64))], names=["query_id", "vec_id", "score"])

            found = found.unionByName(data.where(F.size("vector") == n).mapInArrow(search, schema))
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    table = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = materialize(spark, table.where(finite).select("vec_id", steps.alias("vector")), "vectors")
    return top_k_search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
