"""Chat formatting: each dialogue once from the side of every participant.

For each speaker the dialogue is rendered with that speaker as the assistant
and the others as named users.  Spans mark what the assistant says, the only
text a model should learn from in that rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import table

START, END = "<|im_start|>", "<|im_end|>\n"
#: Roles that frame a dialogue and never take part in it.
NARRATORS = ("system",)
#: Turn numbers in one rendering; a longer dialogue goes on in further parts, each with the opening instructions.
TURNS = 256


def rotate(
    turns: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    narrators: tuple[str, ...] = NARRATORS, turns_per_part: int = TURNS,
) -> DataFrame:
    """One row per conversation, participant and part: ``conversation``, ``perspective``, ``part``, ``text``, ``learn``.

    ``learn`` lists the assistant's spans of ``text`` (start, end; code points,
    end exclusive), each with its end marker.  A part holds the turns of
    ``turns_per_part`` consecutive numbers, so no row grows with the length of
    a conversation.  Narrators' turns of part 0 open every other part as well.

    Turns with equal numbers follow in order of role and text, and a row that
    repeats another is rendered once.  A null number counts as 0, a null text
    as empty.  A null or blank role speaks as the user ``unknown`` and gets no
    perspective; a dialogue without participants gives no rows.  A turn without
    a conversation is a dialogue of its own.  Control markers inside texts are
    broken up.  Other columns are ignored.
    """
    number = F.coalesce(F.col(turn_col).cast("long"), F.lit(0).cast("long"))
    said = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"<\|", "< |")
    single = F.when(F.col(conversation_col).isNull(), F.monotonically_increasing_id()).otherwise(-1)
    rows = turns.select(
        F.col(conversation_col).alias("conversation"), single.alias("single"), F.floor(number / turns_per_part).alias("part"),
        number.alias("turn"), F.when(F.trim(role_col) != "", F.trim(role_col)).alias("role"), said.alias("said"))
    key = ["conversation", "single"]
    parts = rows.groupBy(*key, "part").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "said"))).alias("turns"))
    opening = parts.where("part = 0").select(
        F.col("conversation").alias("opened"), F.col("single").alias("opened_single"), F.filter("turns", lambda t: t["role"].isin(*narrators)).alias("opening"))
    opening = opening.where(F.size("opening") > 0)
    same = F.col("conversation").eqNullSafe(F.col("opened")) & (F.col("single") == F.col("opened_single")) & (F.col("part") != 0)
    parts = parts.join(opening, same, "left").withColumn("turns", F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat("opening", "turns")))
    people = rows.where(F.col("role").isNotNull() & ~F.col("role").isin(*narrators)).select(*key, "role").distinct()
    other = people.toDF("other", "other_single", "perspective")
    both = parts.join(other, F.col("conversation").eqNullSafe(F.col("other")) & (F.col("single") == F.col("other_single")))
    heads = F.transform("turns", lambda t: _head(t["role"], narrators))
    bodies = F.transform("turns", lambda t: F.concat(t["said"], F.lit(END)))
    own = F.transform("turns", lambda t: F.coalesce(t["role"] == F.col("perspective"), F.lit(False)))
    segments = F.arrays_zip(heads.alias("head"), bodies.alias("body"), own.alias("own"))
    drawn = both.select("conversation", "perspective", "part", segments.alias("segments"))
    text = F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["body"])), "")
    return drawn.select("conversation", "perspective", "part", text.alias("text"), _learn(F.col("segments")).alias("learn"))


def _head(role: Column, narrators: tuple[str, ...]) -> Column:
    """The opening of a turn, seen from the side of the row's perspective."""
    name = F.regexp_replace(F.coalesce(role, F.lit("unknown")), r"[^\p{L}\p{N}_-]+", "_")
    who = F.when(role == F.col("perspective"), "assistant").when(role.isin(*narrators), role).otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit(START), who, F.lit("\n"))


def _learn(segments: Column) -> Column:
    """Where the bodies of the perspective's own turns lie in the joined text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(so_far: Column, s: Column) -> Column:
        body = so_far["at"] + F.length(s["head"])
        end = body + F.length(s["body"])
        span = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s["own"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(segments, start, step, lambda s: s["spans"])


def rotated_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from the side of each of its participants, with the spans to learn from."""
    return rotate(table(spark, sf_dir, "conversations"))
