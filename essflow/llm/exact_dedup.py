"""Exact duplicates by progressive refinement, with built-in functions only.

Documents are grouped by length, then by a hash of their first characters; only members of
groups that still hold two or more documents have their whole content hashed. Which groups
survive is passed back to the scan as a bitmap of fixed size, so texts are never shuffled. Two
groups that share a bit cost a needless hash, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import ascii_lower, fixed, one_of_each, text_key, text_of

PREFIX_CHARS = 128
# Bits of the survivor bitmap: 2 MB, whatever the size of the corpus.
BITMAP_BITS = 1 << 24
# Groups holding more than one in so many rows are sent to every task; there can be no more groups than this.
FREQUENT_GROUPS = 10_000


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, content_hash, and the ``carry`` columns.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The greatest id
    of a group stays. ``content_hash`` is null where length and prefix already proved the text
    unique. Rows that repeat an id with an equal text count in ``group_size`` and share their
    verdict; a null id stays only if its group has no other. ``carry`` adds columns computed from
    ``docs`` in the same scan. Other columns of ``docs`` are ignored. An empty table gives an
    empty result.
    """
    carry = carry or {}
    text = text_of(text_col)
    group = F.xxhash64(F.octet_length(text), ascii_lower(F.substring(text, 1, PREFIX_CHARS)))
    survivors = (docs.select(F.octet_length(text).alias("length"), group.alias("prefix"))
                 .groupBy("length", "prefix").agg(F.count("*").alias("n")).filter("n > 1")
                 .select((F.pmod("prefix", F.lit(BITMAP_BITS)) + 1).alias("slot")))
    bitmap = (survivors.select(F.bitmap_bucket_number("slot").alias("bucket"),
                               F.bitmap_bit_position("slot").alias("position"))
              .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")))
    slot = F.pmod(group, F.lit(BITMAP_BITS)) + 1
    scanned = docs.select(F.col(id_col).alias("id"), text.alias("content"), slot.alias("slot"),
                          *[column.alias(f"carry_{name}") for name, column in carry.items()])
    flagged = scanned.join(F.broadcast(bitmap), F.bitmap_bucket_number("slot") == F.col("bucket"), "left")
    survives = F.col("bits").isNotNull() & _is_set(F.col("bits"), F.bitmap_bit_position("slot"))
    hashed = fixed(flagged.select("id", *[f"carry_{name}" for name in carry],
                                  F.when(survives, F.sha2(ascii_lower(F.col("content")), 256)).alias("content_hash")))
    members = hashed.filter("content_hash is not null")
    groups = members.groupBy("content_hash").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    # Rows of a frequent text stay where they are, so that they don't meet in one task.
    is_frequent = F.col("group_size") > members.count() // FREQUENT_GROUPS
    frequent = F.broadcast(groups.filter(is_frequent))
    shared = members.join(frequent, "content_hash").unionByName(
        members.join(frequent, "content_hash", "left_anti").join(groups.filter(~is_frequent), "content_hash"))
    alone = hashed.filter("content_hash is null").withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    return shared.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "content_hash", *[F.col(f"carry_{name}").alias(name) for name in carry])


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the greatest id, repeated rows once."""
    found = fixed(exact_duplicates(docs, id_col, text_col, carry={"text_key": text_key(text_col)}))
    return one_of_each(docs, found, "content_hash", "keep_id", id_col, text_col)
