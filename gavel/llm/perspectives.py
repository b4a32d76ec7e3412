"""Dialogues rendered from the perspective of each of their participants.

A dialogue of several speakers gives one training text for each of them: that
speaker is the assistant, whose words are trained on, and the others are
users that the text names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """``text`` with the marks that delimit turns broken up, so that no turn can forge another."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def rotate_perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", narrator: str = "system", part_turns: int = 128) -> DataFrame:
    """One text for each participant of each dialogue, in parts of about ``part_turns`` turns.

    Returns conv_id, perspective, part, n_turns, text and ``trained``: the
    ranges of code points (end exclusive) that the perspective's speaker
    says, with the closing mark. Turns of ``narrator`` are instructions and
    take no perspective. Parts keep very long dialogues from meeting in one
    row; they follow each other in order, and each later one begins with the
    instructions of the first, which ``n_turns`` does not count again.

    Turns with equal numbers are ordered by speaker and text, and a row that
    repeats a numbered turn counts once. Turns without a number are all kept,
    in parts after the others; their order is not known, so they are dealt to
    these parts by their content. A null speaker is named ``unknown`` and
    takes part like any other; a null text is empty. Dialogues in which only
    the narrator speaks, and other columns, are left out.
    """
    same = ["conv_id", "turn", "speaker", "said"]
    said = (turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                         F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("said"))
            .groupBy(*same).agg(F.count(F.lit(1)).alias("n"))
            .select(*same, F.explode(F.sequence(F.lit(1), F.when(F.col("turn").isNull(), F.col("n")).otherwise(1))).alias("copy")))
    number = F.floor(F.col("turn") / part_turns)
    sizes = said.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.min(number).alias("first"), F.coalesce(F.max(number) + 1, F.lit(0)).alias("next"),
        F.ceil(F.count_if(F.col("turn").isNull()) / part_turns).alias("unnumbered"))
    dealt = F.col("next") + F.pmod(F.xxhash64("speaker", "said", "copy"), F.greatest("unnumbered", F.lit(1)))
    said = (said.join(sizes, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select(*same, F.coalesce(number, dealt).alias("part"), F.coalesce("first", "next").alias("first"),
                    F.lit(False).alias("repeated")))
    later = said.where("part > first").select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part")).distinct()
    again = (said.where((F.col("speaker") == narrator) & (F.col("part") == F.col("first")))
             .join(later, F.col("conv_id").eqNullSafe(F.col("_conv")))
             .select(*same, F.col("_part").alias("part"), "first", F.lit(True).alias("repeated")))
    said = said.unionByName(again)
    people = (said.where(F.col("speaker") != narrator)
              .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct())
    own = F.col("speaker") == F.col("perspective")
    head = (F.when(own, F.lit("assistant")).when(F.col("speaker") == narrator, F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), _plain(F.regexp_replace("speaker", r"\s+", "_")))))
    turn = F.struct((~F.col("repeated")).alias("later"), F.col("turn"), F.col("speaker"), F.col("said"), own.alias("own"),
                    F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"),
                    F.concat(_plain(F.col("said")), F.lit(CLOSE)).alias("body"))
    parts = (said.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")))
             .groupBy("conv_id", "perspective", "part")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.count_if(~F.col("repeated")).cast("int").alias("n_turns")))
    none = F.expr("named_struct('at', 0, 'ranges', cast(array() as array<struct<start: int, end: int>>))")

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        spoken = F.when(t["own"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.expr("cast(array() as array<struct<start: int, end: int>>)"))
        return F.struct(end.alias("at"), F.concat(done["ranges"], spoken).alias("ranges"))

    return parts.select(
        "conv_id", "perspective", "part", "n_turns",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("turns", none, step, lambda done: done["ranges"]).alias("trained"))
