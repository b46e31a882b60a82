"""Format preference pairs for training, in DataFrame functions only.

A pair is a chosen and a rejected conversation. The turns with which both begin are rendered once, as
the prompt. What follows is rendered for each side, with spans that say which characters a loss may
count: what the assistant writes, and the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SPANS = "array<struct<start:int,end:int>>"


def _turns(side: str) -> Column:
    """The distinct turns of one side, ordered by number, role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    rows = F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))
    return F.transform(rows, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda x: F.concat(
        _head(x), x["text"], F.lit(f"{CLOSE}\n"))), "")


def _learned(turns: Column, role: str) -> Column:
    """Where the words of ``role`` stand in the rendered ``turns``, end marks included."""
    def step(state, turn):
        start = state["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + len(CLOSE)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(
            turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"])
            .alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(turns, begin, step, lambda state: state["spans"])


def format_pairs(chosen: DataFrame, rejected: DataFrame, role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of two tables of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``prompt_turns``, ``prompt``, and for each side the completion and its spans
    (``chosen``, ``chosen_spans``, ``rejected``, ``rejected_spans``), counted in characters from the
    start of the completion. Prompt and completion together are the whole conversation.

    Turns are ordered by number, those with the same number by role and then by text. Repeated rows
    count once. Null roles and texts are empty; turns without a number come first. A conversation on
    one side only has an empty prompt and an empty completion on the other side. If both sides are
    equal all of it is prompt. A null conv_id is one conversation. Extra columns are ignored; empty
    tables give an empty result.
    """
    columns = ["conv_id", "turn", "role", "text"]
    rows = chosen.select(*columns, F.lit("chosen").alias("side")).unionByName(
        rejected.select(*columns, F.lit("rejected").alias("side")))
    pairs = rows.groupBy("conv_id").agg(_turns("chosen").alias("yes"), _turns("rejected").alias("no"))
    same = F.zip_with("yes", "no", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(
        F.size("yes")).cast("int"))
    rest = {side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in ("yes", "no")}
    pairs = pairs.select("conv_id", "prompt_turns",
                         F.slice("yes", F.lit(1), F.col("prompt_turns")).alias("both"),
                         *[turns.alias(side) for side, turns in rest.items()])
    return pairs.select(
        "conv_id", "prompt_turns", _render(F.col("both")).alias("prompt"),
        _render(F.col("yes")).alias("chosen"), _learned(F.col("yes"), role).alias("chosen_spans"),
        _render(F.col("no")).alias("rejected"), _learned(F.col("no"), role).alias("rejected_spans"))
