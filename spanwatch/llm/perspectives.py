"""Chat formatting: one training sample from every participant's point of view.

For each speaker of a dialogue the whole dialogue is rendered with that speaker
as the assistant and everybody else as a named user.  Only the assistant's words
are trained on, so each sample carries the character ranges to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.common import stored
from spanwatch.sources.tables import read_table

#: Speakers that give instructions and take no part in the dialogue.
NARRATORS = ("system",)
#: Turn numbers in one sample; a longer dialogue is rendered in consecutive parts.
PART_TURNS = 512
START, END = "<|im_start|>", "<|im_end|>"


def render_perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each dialogue once for every participant.

    ``turns`` has conv_id, turn, role (the speaker) and text.  Returns per
    dialogue, part and participant: conv_id, part, perspective, ``messages``
    (role, name, content, trained), ``text`` (the rendered sample) and
    ``trained`` (ranges of characters in text, end exclusive).

    Turns are ordered by number, then speaker and text; turns without a number
    follow the numbered ones of the first part.  Repeated rows count once.  A
    turn without a speaker is spoken by "unknown", one without text is empty,
    and one without conv_id is a dialogue of its own.  Template marks in a text
    are broken up by a space, so a text can't open or close a message.

    Every part is rendered for all participants of the dialogue, also for those
    who are silent in it, and begins with what narrators said in earlier parts.
    A dialogue in which only narrators speak has no participant and gives no sample.
    """
    said = F.coalesce("text", F.lit(""))
    for mark in (START, END):
        said = F.replace(said, F.lit(mark), F.lit(mark.replace("<|", "<| ")))
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"), said.alias("content")
    )
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0))
    rows = turns.select("conv_id", alone.alias("alone"), part.alias("part"), turn.alias("said"))
    grouped = rows.groupBy("conv_id", "alone", "part").agg(F.array_sort(F.collect_set("said")).alias("said"))

    # what the parts of a long dialogue have in common
    long = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last")).filter("first < last").select("conv_id")
    narrated = F.when(F.col("said.speaker").isin(*narrators), F.struct("part", "said"))
    whole = (
        rows.select("conv_id", "said.speaker", narrated.alias("narrated"))
        .join(stored(long, "long-dialogues"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.collect_set("speaker").alias("speakers"), F.array_sort(F.collect_set("narrated")).alias("narrated"))
    )
    earlier = F.transform(F.filter("narrated", lambda n: n["part"] < F.col("part")), lambda n: n["said"])
    speakers = F.coalesce("speakers", F.array_distinct(F.transform("said", lambda t: t["speaker"])))
    samples = grouped.join(stored(whole, "whole-dialogues"), "conv_id", "left").select(
        "conv_id",
        "part",
        F.when(F.col("narrated").isNull(), F.col("said")).otherwise(F.concat(earlier, "said")).alias("said"),
        F.explode(F.filter(speakers, lambda s: ~s.isin(*narrators))).alias("perspective"),
    )

    def message(t: Column) -> Column:
        own, narrated = t["speaker"] == F.col("perspective"), t["speaker"].isin(*narrators)
        return F.struct(
            F.when(own, "assistant").when(narrated, "system").otherwise("user").alias("role"),
            F.when(~own & ~narrated, t["speaker"]).alias("name"),
            t["content"].alias("content"),
            own.alias("trained"),
        )

    def head(m: Column) -> Column:
        return F.concat(F.lit(START), m["role"], F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    def advance(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(head(m))
        end = start + F.char_length(m["content"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return samples.withColumn("messages", F.transform("said", message)).select(
        "conv_id",
        "part",
        "perspective",
        "messages",
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit(END + "\n"))), "").alias("text"),
        F.aggregate("messages", nothing, advance)["spans"].alias("trained"),
    )


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """All conversations, rendered for every participant."""
    return render_perspectives(read_table(spark, tables, "conversations"))
