"""Steps the text operators share: packed words, reliable cuts in a plan, filters by id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from essflow.session import ensure_checkpoint_dir, ship_package

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fixed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so lost executors cost no repeat."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_workers(spark: SparkSession) -> None:
    """Let this session's Python workers import the package."""
    ship_package(spark)


def text_of(column: str) -> Column:
    """The text column as text, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII takes the quick built-in."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_key(column: str) -> Column:
    """A number that tells texts apart, so that rows which share an id are judged each by its own text."""
    return F.xxhash64(text_of(column))


def matching(docs: DataFrame, rows: DataFrame, how: str, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` whose id and text are in ``rows`` (id, text_key; ``left_semi``) or aren't (``left_anti``). Null ids are equal."""
    listed = rows.select(F.col(id_col).alias("_listed_id"), F.col("text_key").alias("_listed_key")).distinct()
    return docs.join(listed, F.col(id_col).eqNullSafe(F.col("_listed_id")) & (text_key(text_col) == F.col("_listed_key")), how)


def one_of_each(docs: DataFrame, found: DataFrame, group: str, head: str, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with one row of each group: that whose id is ``head``.

    ``found`` has the id, text_key, group and head of every row; a null group holds rows without copies. If several
    rows of a group have the id of its head, the one with the least text_key stays, and one of equal rows.
    """
    is_head = F.col(id_col).eqNullSafe(F.col(head))
    heads = found.filter(is_head & F.col(group).isNotNull())
    several = heads.groupBy(group).agg(F.count("*").alias("n"), F.min("text_key").alias("first_key")).filter("n > 1").select(group, "first_key")
    rivals = fixed(heads.join(several, group).select(id_col, "text_key", "first_key").distinct())
    dropped = found.filter(~is_head).select(id_col, "text_key").union(rivals.filter("text_key > first_key").select(id_col, "text_key"))
    kept = matching(docs, dropped, "left_anti", id_col, text_col)
    repeated = rivals.filter("text_key = first_key")
    if repeated.isEmpty():
        return kept
    once = (matching(kept, repeated, "left_semi", id_col, text_col).withColumn("_repeated_key", text_key(text_col))
            .dropDuplicates([id_col, "_repeated_key"]).select(*docs.columns))
    return matching(kept, repeated, "left_anti", id_col, text_col).unionByName(once)
