"""Near-duplicates by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed, one_of_each, text_key, text_of, with_workers
from essflow.llm.components import connected_components

SEED = 42
# Reference fingerprints; a document's distances to all of them fit one number, eight bits each.
PIVOTS = [random.Random(11 + i).getrandbits(64) - (1 << 63) for i in range(8)]
# Groups of candidates up to this size are compared pair by pair, greater ones by shared neighbours.
PAIRWISE_GROUP = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats included, as a signed number.

    A bit is set if set in over half the shingles' hashes. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        count, shingles = 1, iter([b" ".join(words)])
    else:
        count = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, carry: dict[str, Column]) -> DataFrame:
    """``id`` and ``fingerprint`` (signed) of every row, and the ``carry`` columns."""
    with_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(text, shingle_words) for text in batch.column(0).cast(pa.binary()).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], marks], names=[*batch.schema.names[1:], "fingerprint"])

    given = docs.select(text_of(text_col).alias("text"), F.col(id_col).alias("id"), *[column.alias(f"carry_{name}") for name, column in carry.items()])
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema.fields[1:])
    return given.mapInArrow(run, f"{kinds}, fingerprint bigint")


def _distances() -> Column:
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
    return packed


def close_fingerprints(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` (0 to 2) bits apart.

    Two such fingerprints agree on at least two of ``max_bits + 2`` blocks of bits, so they meet in a
    candidate group. In a group, pairs whose distances to any pivot differ by more than
    ``max_bits`` can't be close and are discarded; the rest are verified. Members of crowded
    groups are linked through the fingerprints one bit away that they share instead: at most 65
    can share one, so no group grows with the data.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits is 0 to 2")
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    keys = [F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(_signed(a | b))).alias("value"))
            for i, (a, b) in enumerate(combinations(masks, 2))]
    table = (marks.select("fingerprint", _distances().alias("distances"), F.explode(F.array(*keys)).alias("key"))
             .select("fingerprint", "distances", "key.*"))
    sizes = table.groupBy("blocks", "value").agg(F.count("*").alias("size")).filter("size > 1")
    grouped = fixed(table.join(sizes, ["blocks", "value"]))
    few = grouped.filter(F.col("size") <= PAIRWISE_GROUP)
    a, b = few.alias("a"), few.alias("b")
    near = (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    for i in range(len(PIVOTS)):
        near &= F.abs(F.shiftright("a.distances", 8 * i).bitwiseAND(F.lit(255)) - F.shiftright("b.distances", 8 * i).bitwiseAND(F.lit(255))) <= max_bits
    near &= F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    pairs = a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    crowded = grouped.filter(F.col("size") > PAIRWISE_GROUP).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64 if max_bits else 0)])
    around = (crowded.select("fingerprint", F.explode(flips).alias("flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("shared")))
    # With a limit of one bit the shared fingerprint must itself occur.
    anchor = F.min("fingerprint") if max_bits == 2 else F.max(F.when(F.col("fingerprint") == F.col("shared"), F.col("shared")))
    anchors = around.groupBy("shared").agg(anchor.alias("b"), F.count("*").alias("n")).filter("n > 1 and b is not null")
    shared = around.join(anchors, "shared").select(F.col("fingerprint").alias("a"), "b").filter("a != b")
    return pairs.union(shared).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2, carry: dict[str, Column] | None = None) -> DataFrame:
    """id, fingerprint, component_id (least id reachable over links), component and the ``carry`` columns for every row.

    ``component`` is the group's least fingerprint, which tells groups apart that have no ids.
    Null and empty texts have fingerprint zero and link like any other. Repeated rows give repeated
    results. Null ids are never a component's id unless it has no other. Other columns of ``docs``
    are ignored. An empty table gives an empty result.
    """
    carry = carry or {}
    rows = fixed(fingerprints(docs, id_col, text_col, shingle_words, carry))
    marks = fixed(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    found = connected_components(close_fingerprints(marks, max_bits))
    labelled = fixed(marks.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                     .withColumn("component", F.coalesce("component", "fingerprint")))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id", "component",
                                                  *[F.col(f"carry_{name}").alias(name) for name in carry])


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                            max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the least id, repeated rows once."""
    found = fixed(near_duplicates(docs, id_col, text_col, shingle_words, max_bits, carry={"text_key": text_key(text_col)}))
    return one_of_each(docs, found, "component", "component_id", id_col, text_col)
