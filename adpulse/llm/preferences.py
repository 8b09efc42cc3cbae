"""Preference pairs for tuning: a shared prompt with a chosen and a rejected completion.

Built-in functions only: turns are arrays, and the shared prompt is the longest common
beginning of both arrays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turn(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")),
                    F.lit("\n"))


def _segments(turns: Column) -> Column:
    """Rendered pieces of a completion; only what the assistant writes is learned."""
    def pieces(turn):
        learned = F.coalesce(turn["role"] == "assistant", F.lit(False))
        head = F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))
        body = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("learn")),
                       F.struct(body.alias("text"), learned.alias("learn")))

    return F.flatten(F.transform(turns, pieces))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render preference pairs: ``pair_id, shared_turns, prompt, chosen, rejected``.

    ``pairs`` has ``pair_id`` and the arrays ``chosen`` and ``rejected`` of turns with ``role``
    and ``text``; other columns are ignored.  The longest common beginning of both
    conversations is rendered once as ``prompt``.  Each completion is an array of pieces with
    ``text`` and ``learn``, false for what must be masked: turn headers and all turns but the
    assistant's.  Null arrays count as empty, null roles and texts as empty text, and equal
    conversations give two empty completions.
    """
    turns = "array<struct<role:string,text:string>>"
    pairs = pairs.select("pair_id", *(F.coalesce(F.transform(c, lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))), F.array().cast(turns)).alias(f"_{c}") for c in ("chosen", "rejected")))
    same = F.zip_with("_chosen", "_rejected", lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    first_other = F.array_position(F.transform(same, lambda x: F.when(x, 1).otherwise(0)), 0)
    shorter = F.least(F.size("_chosen"), F.size("_rejected"))
    shared = F.when(first_other > 0, F.least(first_other.cast("int") - 1, shorter)).otherwise(shorter)
    rest = [_segments(F.slice(f"_{c}", F.col("shared_turns") + 1, F.greatest(F.size(f"_{c}"), F.lit(1)))).alias(c)
            for c in ("chosen", "rejected")]
    return pairs.withColumn("shared_turns", shared).select(
        "pair_id", "shared_turns", F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("shared_turns")), _turn), "").alias("prompt"), *rest)


def conversation_turns(messages: DataFrame) -> DataFrame:
    """Gather messages into ``conv_id, turns``; repeated rows count once.

    ``messages`` has ``conv_id, turn, role, text``.  Turns are ordered by number; of several
    different messages with one number, all stay, ordered by role and text.
    """
    once = messages.select("conv_id", "turn", "role", "text").distinct()
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return once.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
