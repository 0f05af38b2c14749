"""Logged chats as training texts, without the snapshots that a longer log continues.

Chat services log a conversation again after every reply, so most logs are the
beginning of a later one. A hash over the turns so far, carried along each
conversation, shows for every log whether another one starts with the same
turns. Only the longest logs are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """(conv, place, turns, role, text, first, second): each turn with two hashes of all turns up to it."""
    rows = (turns.filter(F.col(conv_id).isNotNull())
            .select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.lower(F.coalesce(role, F.lit("user"))).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text")).distinct())
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select("conv", "place", "role", "text", F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("first"),
                         F.bit_xor(F.xxhash64("text", "role", "place", F.lit("second"))).over(so_far).alias("second"),
                         F.lead("place").over(order).isNull().alias("last"))


def longest_conversations(prefixes: DataFrame) -> DataFrame:
    """(conv): conversations that no longer one begins with; of equal ones the smallest id."""
    state = ["place", "first", "second"]
    whole = prefixes.filter("last").groupBy(*state).agg(F.min("conv").alias("conv"))
    continued = prefixes.filter("not last").select(*state).distinct()
    return whole.join(continued, state, "left_anti").select("conv")


def _rendered(role: Column, text: Column) -> Column:
    """One turn. Markers within a text or role lose all their bars, so neither can pose as a turn."""
    def plain(value: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(value, r"<\|+", "<"), r"\|+>", ">")
    return F.concat(F.lit(TURN_START), F.regexp_replace(plain(role), r"\s+", " "), F.lit("\n"), plain(text), F.lit(TURN_END + "\n"))


def chat_texts(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, n_turns, text): every conversation that is not the beginning of another, rendered.

    Turns follow their number; those without one come last, and equal numbers
    are ordered by role and text. Repeated rows count once. A null role is the
    user's, a null text is empty, and rows with a null id are left out.
    """
    prefixes = turn_prefixes(turns, conv_id, turn, role, text)
    kept = prefixes.select("conv", "place", "role", "text").join(longest_conversations(prefixes), "conv", "left_semi")
    return (kept.select("conv", F.struct("place", _rendered(F.col("role"), F.col("text")).alias("text")).alias("turn"))
            .groupBy("conv").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list("turn")).alias("turns"))
            .select(F.col("conv").alias(conv_id), "n_turns", F.array_join(F.col("turns.text"), "").alias("text")))
