"""Training dialogues from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"
# Characters that would end a name's header, and the one that stands for them.
RESERVED = "%<>|\r\n"


def _header_name(speaker: Column) -> Column:
    """A speaker's name with reserved characters as ``%`` and their hexadecimal code, so that different speakers keep different names."""
    for char in RESERVED:
        speaker = F.replace(speaker, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return speaker


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Render each conversation once per participant, who speaks as the assistant; the others are named users.

    One row per conversation, perspective and turn. The rendered dialogue is its ``segment`` texts in
    the order of (turn, turn_key), so a conversation of any length is never gathered into one row.
    ``mask_start`` and ``mask_end`` bound the characters of the segment that count for the loss: the
    words and end mark of the perspective's own turns, nothing (both null) elsewhere. System turns
    are shown to everyone and are nobody's perspective. No text can pass for a mark of the format: its ``<|`` becomes ``<\\|``,
    ``<\\|`` one backslash more, and so on.

    A null speaker is the participant ``unknown``; a null text is an empty turn; null conversation ids
    form one conversation; turns without a number come first. Repeated rows are repeated turns.
    A conversation with system turns alone has no perspective and no rows. Other columns are
    ignored. An empty table gives an empty result.
    """
    given = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("at"),
                         F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNNAMED)).alias("speaker"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("words"))
    people = given.filter(F.col("speaker") != SYSTEM).select(F.col("conv").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own, system = F.col("speaker") == F.col("perspective"), F.col("speaker") == SYSTEM
    name, words = _header_name(F.col("speaker")), F.regexp_replace("words", r"<(\\*)\|", r"<$1\\|")
    header = F.when(own, "<|assistant|>\n").when(system, "<|system|>\n").otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>\n")))
    rendered = given.join(people, F.col("conv").eqNullSafe(F.col("of"))).withColumn("header", header)
    segment = F.concat("header", words, F.lit("<|end|>\n"))
    return rendered.select(
        F.col("conv").alias(conv_col), "perspective", F.col("at").alias(turn_col), F.xxhash64("speaker", "words").alias("turn_key"),
        F.when(own, "assistant").when(system, SYSTEM).otherwise("user").alias("role"),
        F.when(~own & ~system, F.col("speaker")).alias("name"), segment.alias("segment"),
        F.when(own, F.char_length("header")).alias("mask_start"), F.when(own, F.char_length(segment) - 1).alias("mask_end"))
