"""Joining a short list of decisions to a long table of texts without moving the texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.plans.materialize import materialize

#: Decisions up to this number travel to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def small_side(decisions: DataFrame) -> DataFrame:
    """Write the decisions once, count them, and mark them for broadcast if they are few."""
    decisions = materialize(decisions.sparkSession, decisions, "decisions")
    return F.broadcast(decisions) if decisions.count() <= BROADCAST_ROWS else decisions


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, all columns kept, whose ``doc_id`` is not among the rejected ones."""
    return docs.join(small_side(rejected.select("doc_id").distinct()), "doc_id", "left_anti")
