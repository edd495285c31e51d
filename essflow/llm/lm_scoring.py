"""Language-model scores by deleted interpolation of word n-grams.

The probability of a word mixes its relative frequency after the word before, its frequency in the
corpus, and an even share for every word. How much each counts depends on how often the word
before was seen; expectation-maximisation learns that from a part of the training documents
whose own counts are deleted from the estimates.

Texts are kept as blocks of word numbers. A block asks for the counts of its distinct n-grams once;
Spark sends these keys to the task that adds them up, in packed arrays, and the counts back to the
block. No task or driver holds the counts of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed, text_of, with_workers
from essflow.llm.wordhash import mix, word_hashes

END = np.uint64(0x1F3D5B79A2C4E681)  # closes every text, and stands before its first word
HELD_OUT, TRAIN, DELETED = 0, 1, 2
BLOCK_TOKENS = 1_000_000
KEYS_PER_TASK = 1_500_000
CONTEXT_BUCKETS = 24
# Resolution of the frequencies that learn the mixture weights: steps per power of ten.
STEPS = 8


def pack(values: np.ndarray) -> bytes:
    """An array of 32 or 64-bit numbers, stored byte plane by byte plane and compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def token_blocks(docs: DataFrame, id_col: str, text_col: str, fold: Column) -> DataFrame:
    """Blocks of whole texts of one fold: ids, tokens per text, distinct token hashes, and each token's number among these."""
    given = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"), fold.cast("int").alias("fold"))
    kind = given.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {fold: [[], [], [], 0] for fold in (HELD_OUT, TRAIN, DELETED)}

        def block(fold: int) -> pa.RecordBatch:
            nonlocal number
            ids, lengths, hashes, _ = held[fold]
            held[fold] = [[], [], [], 0]
            words, codes = np.unique(np.concatenate(hashes), return_inverse=True)
            number += 1
            values = [[number], [fold], [pack(words)], [pack(codes.astype(np.uint32))], [pack(np.concatenate(lengths).astype(np.uint32))]]
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            listed = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays([*map(pa.array, values, kinds), pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed)],
                                              names=["block", "fold", "words", "codes", "lengths", "ids"])

        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = batch.column(1).cast(pa.binary()).to_pylist()
                hashes, text, _, _ = word_hashes(texts)
                counts = np.bincount(text, minlength=len(texts))
                hashes = np.insert(hashes, np.cumsum(counts), END)
                folds = np.array(batch.column(2).to_pylist())
                for fold in np.unique(folds):
                    mine = folds == fold
                    kept = held[int(fold)]
                    kept[0].append(batch.column(0).filter(pa.array(mine)))
                    kept[1].append(counts[mine] + 1)
                    kept[2].append(hashes[np.repeat(mine, counts + 1)])
                    kept[3] += len(kept[2][-1])
                    if kept[3] >= BLOCK_TOKENS:
                        yield block(int(fold))
        for fold, kept in held.items():
            if kept[3]:
                yield block(fold)

    return given.mapInArrow(run, f"block long, fold int, words binary, codes binary, lengths binary, ids array<{kind.simpleString()}>")


def _ngrams(words: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes, hashes of the tokens before them, and hashes of both together."""
    tokens = words[codes]
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(lengths) - lengths] = END
    return tokens, before, mix(before * np.uint64(0x9FB21C651E98DF25) ^ (tokens >> np.uint64(7)) ^ (tokens << np.uint64(57)))


def ngram_counts(blocks: DataFrame, tasks: int) -> DataFrame:
    """For every block, how often each of its distinct words and word pairs occurs in training texts.

    ``grams`` is 1 for words and 2 for pairs, ``part`` the range of hashes; ``total`` lists counts in the order of the
    block's hashes, ``rest`` the same without deleted texts. Rows with block -1 sum up the tokens and
    distinct words of a range.
    """
    shift = np.uint64(64 - int(math.log2(tasks)))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, fold, words, codes, lengths in frame.itertuples(index=False):
                words, codes = unpack(words, np.uint64), unpack(codes, np.uint32)
                pairs = _ngrams(words, codes, unpack(lengths, np.uint32))[2]
                rows = []
                for grams, (keys, counts) in enumerate(((words, np.bincount(codes, minlength=len(words))), np.unique(pairs, return_counts=True)), 1):
                    parts = (keys >> shift).astype(np.int64) if tasks > 1 else np.zeros(len(keys), np.int64)
                    cuts = np.flatnonzero(np.diff(parts, prepend=-1))
                    for low, high in zip(cuts, [*cuts[1:], len(keys)]):
                        rows.append((grams, int(parts[low]), block, fold, pack(keys[low:high]), pack(counts[low:high].astype(np.uint32)) if fold else None))
                yield pd.DataFrame(rows, columns=["grams", "part", "block", "fold", "keys", "counts"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack(x, np.uint64) for x in group["keys"]]
        known, where = np.unique(np.concatenate(keys), return_inverse=True)
        at = np.split(where.astype(np.uint32), np.cumsum([len(k) for k in keys])[:-1])
        total, deleted = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        for fold, counts, slots in zip(group["fold"], group["counts"], at):
            if fold != HELD_OUT:
                counts = unpack(counts, np.uint32)
                total[slots] += counts
                if fold == DELETED:
                    deleted[slots] += counts
        grams, part = int(group["grams"].iloc[0]), int(group["part"].iloc[0])
        rows = [(block, grams, part, pack(total[slots]), pack((total - deleted)[slots]) if fold == DELETED else None, None, None)
                for block, fold, slots in zip(group["block"], group["fold"], at)]
        if grams == 1:
            rows.append((-1, grams, part, None, None, int(total.sum()), int(np.count_nonzero(total))))
        return pd.DataFrame(rows, columns=["block", "grams", "part", "total", "rest", "tokens", "distinct_words"])

    asked = blocks.select("block", "fold", "words", "codes", "lengths").mapInPandas(
        ask, "grams int, part int, block long, fold int, keys binary, counts binary")
    return asked.groupBy("grams", "part").applyInPandas(
        answer, "block long, grams int, part int, total binary, rest binary, tokens long, distinct_words long")


def _frequencies(block: pd.Series, counts: pd.DataFrame, column: str) -> tuple[np.ndarray, ...]:
    """Per token: its count, the count of the word before, and of both together; and tokens per text."""
    words, codes, lengths = unpack(block["words"], np.uint64), unpack(block["codes"], np.uint32), unpack(block["lengths"], np.uint32)
    counts = counts.sort_values(["grams", "part"])
    single, double = (np.concatenate([unpack(x, np.int64) for x in counts.loc[counts["grams"] == grams, column]]) for grams in (1, 2))
    tokens, before, pairs = _ngrams(words, codes, lengths)
    del tokens
    context = single[np.searchsorted(words, before)]
    return single[codes], context, double[np.unique(pairs, return_inverse=True)[1]], lengths.astype(np.int64)


def _estimates(token: np.ndarray, context: np.ndarray, pair: np.ndarray, total: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Context bucket, and the three probabilities to be mixed: after the word before, in the corpus, even."""
    bucket = np.minimum(np.log2(context + 1).astype(np.int64), CONTEXT_BUCKETS - 1)
    return bucket, np.stack([pair / np.maximum(context, 1), token / max(total, 1), np.full(len(token), 1 / (words + 1))])


def learn_weights(rows: list[tuple[int, np.ndarray, int]], rounds: int = 60) -> np.ndarray:
    """Mixture weights per context bucket from (bucket, probabilities, how often) of held-out tokens.

    A prior worth ten tokens keeps buckets without held-out tokens at sensible weights.
    """
    prior = np.array([3.0, 5.0, 2.0])
    weights = np.tile(prior / prior.sum(), (CONTEXT_BUCKETS, 1))
    if not rows:
        return weights
    bucket, chances, n = (np.array([row[i] for row in rows]) for i in range(3))
    for _ in range(rounds):
        share = weights[bucket] * chances
        share *= (n / share.sum(1))[:, None]
        mass = np.tile(prior, (CONTEXT_BUCKETS, 1))
        np.add.at(mass, bucket, share)
        weights = mass / mass.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", deleted_share: float = 0.1) -> DataFrame:
    """Log10 probability of every whole text under an interpolated model of the texts not ``held_out``.

    Returns id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-half smoothed word
    frequencies) and score. A text is its words, A-Z lower-cased, and an end token; null and empty
    texts are the end token alone. About ``deleted_share`` of the training texts, chosen by a hash of the text,
    teach the mixture weights. Repeated rows are learned and scored each on its own; a null in ``held_out``
    counts as held out. Without training texts all counts are zero. Other columns of ``docs`` are
    ignored. An empty table gives an empty result.
    """
    with_workers(docs.sparkSession)
    part = F.pmod(F.xxhash64(text_of(text_col)), F.lit(1000)) < int(1000 * deleted_share)
    fold = F.when(F.coalesce(held_out, F.lit(True)), HELD_OUT).when(part, DELETED).otherwise(TRAIN)
    blocks = fixed(token_blocks(docs, id_col, text_col, fold))
    n_blocks = blocks.count()
    tasks = 1 << max(0, math.ceil(math.log2(max(1, n_blocks * BLOCK_TOKENS / KEYS_PER_TASK))))
    counts = fixed(ngram_counts(blocks, tasks))
    sums = counts.filter("block = -1").agg(F.sum("tokens"), F.sum("distinct_words")).first()
    total, words = int(sums[0] or 0), int(sums[1] or 0)
    answers = counts.filter("block != -1").select("block", "grams", "part", "total", "rest")

    # Probabilities of held-out tokens, rounded, with how often each combination occurs: a bounded table.
    lowest = -18 * STEPS

    def rounded(values: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.where(values > 0, np.round(np.log10(values) * STEPS), lowest).astype(np.int64)

    def observe(key: tuple, block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame({"bucket": [], "pair": [], "single": [], "n": []})
        token, context, pair, _ = _frequencies(block.iloc[0], found, "rest")
        bucket, chances = _estimates(token, context, pair, total, words)
        seen, n = np.unique(np.stack([bucket, rounded(chances[0]), rounded(chances[1])]), axis=1, return_counts=True)
        return pd.DataFrame({"bucket": seen[0], "pair": seen[1], "single": seen[2], "n": n})

    observed = (blocks.filter(F.col("fold") == DELETED).groupBy("block").cogroup(answers.filter("rest is not null").groupBy("block"))
                .applyInPandas(observe, "bucket long, pair long, single long, n long")
                .groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).collect())
    value = lambda step: 10 ** (step / STEPS) if step > lowest else 0.0
    weights = learn_weights([(row["bucket"], (value(row["pair"]), value(row["single"]), 1 / (words + 1)), row["n"]) for row in observed])

    id_type = docs.schema[id_col].dataType.simpleString()

    def score(key: tuple, block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        token, context, pair, lengths = _frequencies(row, found, "total")
        starts = np.cumsum(lengths) - lengths
        bucket, chances = _estimates(token, context, pair, total, words)
        mixed = np.log10((weights[bucket].T * chances).sum(0))
        base = np.log10((token + 0.5) / (total + 0.5 * (words + 1)))
        return pd.DataFrame({"id": row["ids"], "held_out": row["fold"] == HELD_OUT, "n_tokens": lengths.astype(np.int64),
                             "n_known": np.add.reduceat((token > 0).astype(np.int64), starts), "train_tokens": total,
                             "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(mixed, starts)})

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
