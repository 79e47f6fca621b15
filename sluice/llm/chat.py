"""Chat transcripts: drop logged snapshots of longer conversations, then render."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turn_hashes() -> list[Column]:
    """Two independent hashes of a turn's role and text that tell a null from the other's value."""
    return [F.xxhash64("role", F.lit("said"), "text").alias("a"), F.xxhash64("text", F.lit("by"), "role").alias("b")]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, copies) of the conversations that no longer one begins with.

    ``turns`` has conv_id, turn, role and text. Chat systems log a conversation
    again after every turn, so most logs are prefixes of others. A rolling hash
    over turns names every prefix: each turn hashes with its position, and the
    hashes so far combine by exclusive or. Of equal conversations the least
    conv_id stays, and ``copies`` counts them. Two independent 64-bit hashes are
    compared, so that chance collisions do not occur at any realistic size.
    """
    said = turns.where("conv_id is not null").select("conv_id", "turn", *_turn_hashes()).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = said.withColumn("place", F.row_number().over(order)).withColumn("last", F.lead("place").over(order).isNull())
    prefixes = placed.select(
        "conv_id", "place", "last",
        *[F.bit_xor(F.xxhash64("place", F.lit(x), x)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"so_far_{x}") for x in "ab"],
    )
    key = ["place", "so_far_a", "so_far_b"]
    whole = prefixes.where("last").groupBy(key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return whole.join(prefixes.where("not last").select(key).distinct(), key, "left_anti").select("conv_id", "copies")


def rendered(turns: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """One training text for each maximal conversation: (conv_id, n_turns, copies, text).

    A turn renders as ``begin role, line break, text end, line break``. Turns
    follow their number, a null number first; different turns under one number come in
    a fixed order, and rows that repeat a whole turn count once. A null role reads
    ``unknown`` and a null text is empty. Rows without a conv_id are left out.
    """
    kept = turns.select("conv_id", "turn", "role", "text").join(maximal_conversations(turns), "conv_id")
    said = F.concat(F.lit(begin), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(end + "\n"))
    whole = kept.groupBy("conv_id", "copies").agg(F.sort_array(F.collect_set(F.struct("turn", *_turn_hashes(), said.alias("said")))).alias("turns"))
    return whole.select("conv_id", F.size("turns").alias("n_turns"), "copies", F.array_join("turns.said", "").alias("text"))
