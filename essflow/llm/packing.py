"""Packing documents into fixed-length training sequences by large-item matching.

Pieces above a third of a sequence fit at most two to a sequence: they are matched greedily, the
greatest with the greatest partner that still fits. Smaller pieces then go, greatest first, into
the tightest gap. Only lengths matter for that, so the plan is made on counts of equal lengths:
at most one count per length, however many documents there are. Spark then deals pieces to places.
"""

from __future__ import annotations

import base64
import bisect
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from essflow.llm.common import fixed, text_of, with_workers
from essflow.llm.pretokens import SPLIT_PATTERN, Remembered, spaced_pieces

PLACES = "seat_kind string, seat_length int, first_rank long, end_rank long, per_sequence int, first_sequence long, place int"


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length (1 to ``capacity``).

    Each entry (length, first_rank, end_rank, per_sequence, first_sequence, place) seats the pieces of
    that length ranked first_rank up to end_rank, per_sequence side by side in each of a run of
    sequences from first_sequence on, starting at token ``place``. The number of entries depends
    on the number of lengths, not of pieces.
    """
    left, used, places = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs (first sequence, how many)
    made = 0

    def seat(length: int, pieces: int, each: int, sequence: int, place: int) -> None:
        places.append((length, used[length], used[length] + pieces, each, sequence, place))
        used[length] += pieces
        left[length] -= pieces

    large = sorted((length for length in counts if 3 * length > capacity and counts[length]), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= capacity - length and left[x] - (x == length) > 0), None)
            if partner is None:
                n = left[length]
                seat(length, n, 1, made, 0)
                gaps[capacity - length].append((made, n))
            elif partner == length:
                n = left[length] // 2
                seat(length, 2 * n, 2, made, 0)
                gaps[capacity - 2 * length].append((made, n))
            else:
                n = min(left[length], left[partner])
                seat(length, n, 1, made, 0)
                seat(partner, n, 1, made, length)
                gaps[capacity - length - partner].append((made, n))
            made += n

    open_gaps = sorted(gap for gap in gaps if gap)
    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):  # no gap is wide enough: open as many sequences as these pieces need
                n = -(-left[length] // (capacity // length))
                gaps[capacity].append((made, n))
                made += n
                open_gaps.append(capacity)
            gap = open_gaps[at]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = min(gap // length, left[length])
            taken = min(n, left[length] // each)
            seat(length, taken * each, each, sequence, capacity - gap)
            for room, run in ((gap, (sequence + taken, n - taken)), (gap - each * length, (sequence, taken))):
                if room and run[1]:
                    if not gaps[room]:
                        bisect.insort(open_gaps, room)
                    gaps[room].append(run)
    return places


class Encoder:
    """Token ids of whole texts by a file of byte-level BPE ranks, remembering those of words met lately."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = Remembered(lambda piece: self._ids(" " + piece))

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        first, rest = spaced_pieces(text)
        return self._ids(first) + b"".join(map(self.pieces.__getitem__, rest))


def plan_kinds(counts: dict[tuple[str, int], int], capacity: int) -> list[tuple[str, int, int, int, int, int, int]]:
    """The places of :func:`plan_places`, each after its kind, for pieces counted by kind and length. No sequence is shared by two kinds."""
    kinds: dict[str, dict[int, int]] = defaultdict(dict)
    for (kind, length), n in counts.items():
        kinds[kind][length] = n
    places, made = [], 0
    for kind in sorted(kinds):
        planned = plan_places(kinds[kind], capacity)
        places += [(kind, length, first, end, each, made + sequence, place) for length, first, end, each, sequence, place in planned]
        made += max(sequence - (first - end) // each for _, first, end, each, sequence, _ in planned)
    return places


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, id_col: str, text_col: str, apart_col: str | None = None) -> DataFrame:
    """Pieces of every row's token ids, a closing id 0 included; only longer documents are cut. ``kind`` is the row's ``apart_col``."""
    with_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                source, piece, start, length, check = [], [], [], [], []
                for row, ids in enumerate(map(encoder.encode, batch.column(1).to_pylist())):
                    ids += bytes(4)
                    total = len(ids) // 4
                    ends = range((total - 1) % capacity + 1, total + 1, capacity)
                    for i, end in enumerate(ends):
                        begin = max(0, end - capacity)
                        source.append(row), piece.append(i), start.append(begin), length.append(end - begin)
                        check.append(zlib.crc32(ids[4 * begin:4 * end]))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(at).take(pa.array(source, pa.int32())) for at in (0, 2)], pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int32()), pa.array(check, pa.int64())], names=["id", "kind", "piece", "start", "length", "ids_crc32"])

    given = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"), (text_of(apart_col) if apart_col else F.lit("")).alias("kind"))
    id_type = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {id_type}, kind string, piece int, start long, length int, ids_crc32 long")


def pack(docs: DataFrame, ranks_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
         apart_col: str | None = None) -> DataFrame:
    """One row per piece of every row of ``docs``: where its tokens start, how many, and its place in a sequence.

    ``ranks_path`` names a file of byte-level BPE ranks that executors can read. Each document ends with id 0, so null
    and empty texts are pieces of one token. Repeated rows are packed each on its own. Other columns
    of ``docs`` are ignored. With ``apart_col``, a text column of few different values, only documents that agree in it share a
    sequence; null counts as empty. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = fixed(token_pieces(docs, ranks_path, capacity, id_col, text_col, apart_col))
    counts = {(row["kind"], row["length"]): row["n"] for row in pieces.groupBy("kind", "length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(plan_kinds(counts, capacity), PLACES)
    # Ranks within a kind and length, without sorting a frequent length in one task: count groups, then number within each.
    groups = 512 + sum(counts.values()) // 50_000
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("kind", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("kind", "length", "part").agg(F.count("*").alias("n"))
               .select("kind", "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before")))
    within = Window.partitionBy("kind", "length", "part").orderBy("id", "piece", "start", "length", "ids_crc32")
    ranked = (dealt.withColumn("number", F.row_number().over(within) - 1).join(offsets, ["kind", "length", "part"])
              .withColumn("rank", F.col("number") + F.col("ranked_before")))
    seats = F.broadcast(places)  # bounded by the numbers of kinds and lengths
    seated = ranked.join(seats, (F.col("kind") == F.col("seat_kind")) & (F.col("length") == F.col("seat_length"))
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return seated.select(
        F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))
