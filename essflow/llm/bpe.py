"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is a vocabulary entry is found at once in a minimal perfect hash. Any other is
merged with a heap of adjacent pairs over a linked list of its bytes, in O(n log n) for n bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import text_of, with_workers
from essflow.llm.pretokens import SPLIT_PATTERN, Remembered, spaced_pieces

# Pairs of tokens whose rank a task remembers before it starts afresh; bounds its memory.
REMEMBERED_PAIRS = 400_000
# Documents in one batch of results.
BATCH_ROWS = 500
_MASK = (1 << 64) - 1


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys in n slots, two reads a lookup.

    Keys are dealt to buckets. Each bucket of several keys gets the first seed that sends them all
    to free slots; a bucket of one key points at its slot directly.
    """

    def __init__(self, keys: list[bytes], values: list[int]):
        n = self.size = len(keys)
        buckets: list[list[int]] = [[] for _ in range(n)]
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        for i, h in enumerate(hashes):
            buckets[h % n].append(i)
        self.seeds, self.keys, self.values = [0] * n, [b""] * n, [-1] * n
        taken = bytearray(n)

        def place(bucket: int, seed: int, slots: list[int]) -> None:
            self.seeds[bucket] = seed
            for i, slot in zip(buckets[bucket], slots):
                taken[slot], self.keys[slot], self.values[slot] = 1, keys[i], values[i]

        for b in sorted((b for b in range(n) if len(buckets[b]) > 1), key=lambda b: -len(buckets[b])):
            seed, slots = 0, []
            while len(set(slots)) < len(buckets[b]) or any(taken[slot] for slot in slots):
                seed += 1
                slots = [self._slot(hashes[i], seed) for i in buckets[b]]
            place(b, seed, slots)
        free = [slot for slot in range(n) if not taken[slot]]
        for b in range(n):
            if len(buckets[b]) == 1:
                slot = free.pop()
                place(b, -slot - 1, [slot])

    def _slot(self, h: int, seed: int) -> int:
        mixed = ((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9) & _MASK
        return (mixed >> 29) % self.size

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.size]
        slot = -seed - 1 if seed < 0 else self._slot(h, seed)
        return self.values[slot] if self.keys[slot] == key else None


class Vocabulary:
    """Byte strings and their ranks. A pair merges if its joined bytes have a rank, lowest first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.whole = PerfectHash(list(ranks), list(ranks.values()))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._start()

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a file of lines holding a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _start(self) -> None:
        self.split = regex.compile(self.pattern)
        self.bytes = [self.whole.get(bytes([i])) for i in range(256)]
        self.pairs: dict[tuple[int, int], int] = {}
        self.parts = Remembered(self._encode_part)
        self.pieces = Remembered(self._encode_piece)

    def __getstate__(self) -> dict:
        return {"pattern": self.pattern, "whole": self.whole, "tokens": self.tokens}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def merged(self, left: int, right: int) -> int:
        """Rank of two neighbouring tokens joined, or -1 if they don't merge."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        rank = self.whole.get(self.tokens[left] + self.tokens[right])
        self.pairs[left, right] = rank = -1 if rank is None else rank
        return rank

    def merge(self, piece: bytes) -> list[int]:
        """Ranks of a piece that is no token itself: merge the lowest-ranked, leftmost pair until none is left."""
        known, merged, push = self.pairs.get, self.merged, heapq.heappush
        ids = [*map(self.bytes.__getitem__, piece)]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # ranks[i] is that of the pair which starts at i; the heap may hold outdated ones.
        ranks = [merged(*pair) if (rank := known(pair)) is None else rank for pair in zip(ids, ids[1:])]
        ranks.append(-1)
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            first = heapq.heappop(heap)
            rank, i = first >> 32, first & 0xFFFFFFFF
            if ranks[i] != rank:
                continue
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j], ranks[j] = rank, -1, -1
            if k < end:
                before[k] = i
                pair = rank, ids[k]
                new = ranks[i] = merged(*pair) if (new := known(pair)) is None else new
                if new >= 0:
                    push(heap, new << 32 | i)
            else:
                ranks[i] = -1
            h = before[i]
            if h >= 0:
                pair = ids[h], rank
                new = ranks[h] = merged(*pair) if (new := known(pair)) is None else new
                if new >= 0:
                    push(heap, new << 32 | h)
        return [i for i in ids if i >= 0]

    def _encode_part(self, part: str) -> bytes:
        raw = part.encode()
        whole = self.whole.get(raw)
        return array("i", self.merge(raw) if whole is None else (whole,)).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split.findall(" " + piece)))

    def encode(self, text: str) -> bytes:
        """Ranks of the whole text as 32-bit numbers."""
        first, rest = spaced_pieces(text)
        return b"".join((*map(self.parts.__getitem__, self.split.findall(first)), *map(self.pieces.__getitem__, rest)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """id and ``token_ids`` of every row; no special tokens are added or recognised.

    With ``decoded`` a column of that name holds the bytes the ids stand for, decoded in the same task. Null and
    empty texts have no tokens. Repeated rows and null ids are encoded like any other. Other
    columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    with_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                ids = [shared.value.encode(text) for text in batch.column(1).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                columns = [batch.column(0), lists]
                if decoded:
                    columns.append(_decoded(lists, shared.value))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "token_ids", "decoded"][:len(columns)])

    given = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kinds = f"id {given.schema['id'].dataType.simpleString()}, token_ids array<int>" + ", decoded binary" * decoded
    return given.mapInArrow(run, kinds).withColumnRenamed("id", id_col)


def _decoded(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = ids.flatten().to_numpy()
    return pa.array([vocabulary.decode(values[start:end].tolist()) for start, end in zip([0, *ends], ends)], pa.binary())


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes its token ids stand for. Null ids decode to nothing."""
    with_workers(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return _decoded(ids, shared.value)

    return encoded.withColumn("decoded", decoded(ids_col))
