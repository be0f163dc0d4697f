"""Chat logs to training texts, each conversation once and at its full length.

Chat services log a conversation again and again as it grows, so most logged conversations are
the beginnings of longer ones. Every beginning gets a rolling hash: each turn's hash, which
includes its place, is combined with those before it. A logged conversation whose hash is also that of a
beginning of a longer one is dropped; of equal ones the smallest id stays. What remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import cut_lineage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = lambda column: F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))
    return rows.select(F.col(f"`{id_col}`").alias("conversation"), F.col(f"`{turn_col}`").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")).where("conversation IS NOT NULL")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (``conversation``) and ``n_turns`` of those that begin no longer conversation; one id of equal ones."""
    # Two hashes of 64 bits each, so that chance agreements do not drop conversations even among very many.
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(f"h{seed}") for seed in (0, 1)]
    distinct = turns.select("conversation", "turn", *hashes).distinct()
    order = Window.partitionBy("conversation").orderBy("turn", "h0", "h1")
    placed = distinct.select("conversation", "h0", "h1", F.row_number().over(order).alias("place"), F.lead(F.lit(1)).over(order).isNull().alias("whole"))
    so_far = Window.partitionBy("conversation").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolling = [F.bit_xor(F.xxhash64("place", h)).over(so_far).alias(name) for h, name in (("h0", "p0"), ("h1", "p1"))]
    prefixes = cut_lineage(placed.select("conversation", "place", "whole", *rolling))
    key = ["place", "p0", "p1"]
    whole = prefixes.where("whole").groupBy(key).agg(F.min("conversation").alias("conversation"))
    begun = prefixes.where("NOT whole").select(key).distinct()
    return whole.join(begun, key, "left_anti").select("conversation", F.col("place").alias("n_turns"))


def rendered_turn(role: Column, text: Column) -> Column:
    """A turn between its marks. Marks that occur in what users wrote are broken up by a space."""
    plain = lambda column: F.replace(F.replace(column, F.lit(TURN_START), F.lit("<| im_start|>")), F.lit(TURN_END), F.lit("<| im_end|>"))
    return F.concat(F.lit(TURN_START), plain(role), F.lit("\n"), plain(text), F.lit(f"{TURN_END}\n"))


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render the maximal conversations of a log of turns.

    One row per kept conversation: the id, ``n_turns`` and ``text``. Turns are put in order, ties by role and
    text or their hashes; repeats of a whole row count once. A null role or text is an empty one, a null
    turn comes first, and rows without a conversation id are ignored, as are other columns.
    """
    turns = _turns(rows, id_col, turn_col, role_col, text_col)
    kept = maximal_conversations(turns)
    in_order = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    texts = (turns.join(kept, "conversation").groupBy("conversation", "n_turns")
             .agg(F.array_join(F.transform(in_order, lambda t: rendered_turn(t["role"], t["text"])), "").alias("text")))
    return texts.select(F.col("conversation").alias(id_col), "n_turns", "text")
