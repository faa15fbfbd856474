"""Render logged conversations as chat text, once each.

Chat logs store a snapshot after every exchange, so most conversations are the
beginning of a longer one.  Each turn gets a running hash of all turns up to it; a
conversation whose last hash is also a running hash of a longer conversation is a
snapshot of that one and is dropped.  Of equal conversations the smallest id stays.

The running hash is a sum of hashes of (position, role, text), so it can be summed in
blocks: turns are numbered within blocks of ``BLOCK`` turn numbers, and blocks add up.
A very long conversation is therefore never sorted in one task.  It is rendered in parts
of ``part_turns`` turns, so that no row outgrows a task; up to that many turns are one
row, however they are numbered.  Everything runs as DataFrame functions.

Results: exact copies of a row count once; turns with one number are ordered by role
and text; a null text is empty and a null role is ``unknown``; turns without a number
come first; turns without a conversation id belong to no conversation and are left
out; an empty table gives an empty table.  Markers inside a text are broken up, so a
text cannot pose as a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.session import cut_lineage

BLOCK = 256
SUMS = ("s1", "s2", "s3")
START, END = "<|im_start|>", "<|im_end|>"


def _running(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add running sums over each conversation, block by block."""
    own = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("conv", "block").agg(*[F.sum(v).alias(k) for k, v in values.items()])
    totals = totals.select("conv", "block", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"before_{k}") for k in values])
    out = df.select("*", *[F.sum(v).over(own.rowsBetween(Window.unboundedPreceding, 0)).alias(f"own_{k}") for k, v in values.items()])
    out = out.join(totals, ["conv", "block"])
    return out.select(*df.columns, *[(F.col(f"before_{k}") + F.col(f"own_{k}")).alias(k) for k in values])


def maximal_turns(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Turns ``conv``, ``block``, ``position`` (from 1), ``role`` and ``text`` of conversations
    that are not the beginning of another."""
    turns = df.where(df[id_col].isNotNull()).select(
        df[id_col].alias("conv"), F.coalesce(df[turn_col].cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(df[role_col], F.lit("unknown")).alias("role"), F.coalesce(df[text_col], F.lit("")).alias("text")).distinct()
    turns = turns.withColumn("block", F.floor(F.col("turn") / BLOCK))
    turns = _running(turns, {"position": F.lit(1)})
    part = {s: F.xxhash64(F.lit(s), "position", "role", "text").bitwiseAND(F.lit((1 << 31) - 1)) for s in SUMS}
    turns = cut_lineage(_running(turns, part))
    whole = turns.groupBy("conv").agg(F.max(F.struct("position", *SUMS)).alias("last")).select("conv", "last.*")
    lengths = whole.select("conv", F.col("position").alias("length"))
    ends = F.min(F.when(F.col("length") == F.col("position"), F.col("conv"))).alias("first")
    prefixes = (turns.select("conv", "position", *SUMS).join(lengths, "conv")
                     .groupBy("position", *SUMS).agg(F.max("length").alias("longest"), ends))
    snapshots = (whole.join(prefixes, ["position", *SUMS])
                      .where((F.col("longest") > F.col("position")) | (F.col("first") < F.col("conv"))).select("conv"))
    return turns.join(snapshots, "conv", "left_anti").select("conv", "block", "position", "role", "text")


def render_conversations(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", part_turns: int = 10_000) -> DataFrame:
    """One row per kept conversation, or per ``part_turns`` turns of a longer one: id, ``part``
    from 0, ``n_turns`` and ``chat``, the rendered turns.  Parts joined in order are the whole chat."""
    turns = maximal_turns(df, id_col, turn_col, role_col, text_col)
    plain = lambda c: F.regexp_replace(c, r"<\|", "< |")
    line = F.concat(F.lit(START), plain("role"), F.lit("\n"), plain("text"), F.lit(END + "\n"))
    part = F.floor((F.col("position") - 1) / part_turns).cast("int").alias("part")
    parts = (turns.groupBy("conv", part)
                  .agg(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines")))
    return parts.select(F.col("conv").alias(id_col), "part", F.size("lines").alias("n_turns"),
                        F.array_join(F.col("lines").getField("line"), "").alias("chat"))
