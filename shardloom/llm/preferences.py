"""Preference pairs: one prompt with a chosen and a rejected completion, rendered as chat text.

Each side of a pair arrives as turns, one row per turn. The longest common prefix of both sides is
the prompt and is rendered once; what follows on either side is its completion. Only assistant turns
are trained on, so every completion carries a mask of the text spans that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The rendering of one turn; a completion's mask covers the text and the end mark of assistant turns.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Turns rendered into one row; longer conversations go on in further rows, so no row is unbounded.
PART_TURNS = 1024


def _aligned(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair and place with both sides' turn, role and text, null where a side has ended.

    A side's places follow (turn, role, text), with turns that have no number last. Exact repeats share a place.
    """

    def side(turns: DataFrame, name: str) -> DataFrame:
        turn = F.struct(
            F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        )
        return turns.where(F.col("pair_id").isNotNull()).select("pair_id", F.lit(name).alias("side"), turn.alias("said"))

    # Dealt by pair once, so that no later step has to move the texts again.
    both = side(chosen, "chosen").unionByName(side(rejected, "rejected")).repartition("pair_id")
    order = Window.partitionBy("pair_id", "side").orderBy(F.col("said.turn").asc_nulls_last(), "said.role", "said.text")
    return both.withColumn("place", F.dense_rank().over(order) - 1).groupBy("pair_id", "place").agg(
        F.min(F.when(F.col("side") == "chosen", F.col("said"))).alias("chosen"),
        F.min(F.when(F.col("side") == "rejected", F.col("said"))).alias("rejected"),
    )


def _rendered(turns: Column) -> Column:
    parts = F.transform(
        turns, lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END + "\n"))
    )
    return F.array_join(parts, "")


def _trained_spans(turns: Column) -> Column:
    """(start, end) in characters of each assistant turn's text and end mark within the rendering."""
    span = "array<struct<start:bigint,end:bigint>>"
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(TURN_START) + 1
        end = start + F.length(turn["text"]) + len(TURN_END)
        one = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], one)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, step, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Pairs two tables of turns (``pair_id``, ``turn``, ``role``, ``text``) by ``pair_id``.

    Returns ``pair_id``, ``part``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask`` and
    ``rejected_mask`` (arrays of start and end within the completion, in characters) and
    ``prompt_turns``. A pair normally has the single part 0; only conversations of more than
    ``part_turns`` turns continue in further parts, to be read in order.

    Pairs that are missing on one side, or whose sides are equal throughout, express no preference
    and are left out. A null role or text reads as empty; rows without ``pair_id`` are left out.
    Different texts with one turn number follow each other by role and text, turns without a number
    come last, and only exact repeats are merged. Further columns are ignored.
    """
    aligned = _aligned(chosen, rejected)
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    pairs = aligned.groupBy("pair_id").agg(
        F.min(F.when(differs, F.col("place"))).alias("_fork"),
        F.count("chosen").alias("_chosen"),
        F.count("rejected").alias("_rejected"),
    )
    pairs = pairs.where(F.col("_fork").isNotNull() & (F.col("_chosen") > 0) & (F.col("_rejected") > 0)).select("pair_id", "_fork")
    turns = aligned.join(pairs, "pair_id")

    def collected(side: str, where: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(where & F.col(side).isNotNull(), F.struct("place", f"{side}.role", f"{side}.text"))))

    after = F.col("place") >= F.col("_fork")
    parts = turns.groupBy("pair_id", F.floor(F.col("place") / part_turns).alias("_part")).agg(
        collected("chosen", ~after).alias("_prompt"), collected("chosen", after).alias("_yes"), collected("rejected", after).alias("_no")
    )
    return parts.select(
        "pair_id",
        F.col("_part").alias("part"),
        _rendered(F.col("_prompt")).alias("prompt"),
        _rendered(F.col("_yes")).alias("chosen"),
        _rendered(F.col("_no")).alias("rejected"),
        _trained_spans(F.col("_yes")).alias("chosen_mask"),
        _trained_spans(F.col("_no")).alias("rejected_mask"),
        F.size("_prompt").alias("prompt_turns"),
    )
