"""A quality classifier: random Fourier features over document statistics.

Each text is read once and reduced to a few statistics. Cosines of random projections of these
approximate a Gaussian kernel, so a ridge regression on the cosines draws curved borders. Its normal
equations are sums over documents, added up by Spark. Kept apart for five folds, they also give every
labelled document a score by a model that hasn't seen it, and isotonic regression on
these scores turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed, text_key, text_of, with_workers
from essflow.llm.sums import as_matrix, summed
from essflow.llm.wordhash import mix, word_hashes

STATISTICS = ("words", "word_bytes", "word_bytes_spread", "distinct_words", "commonest_word", "distinct_pairs", "distinct_lines", "words_a_line",
              "capitals", "digits", "symbols", "marks", "strokes", "beyond_ascii")
# Characters whose share of the text is a statistic.
CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*+=@\\^_`~", "marks": b"!?.,;:", "strokes": b"|<>{}[]/",
           "beyond_ascii": bytes(range(128, 256))}
FEATURES = 192
FOLDS = 5
# Scores are told apart to this many steps from 0 to 1 when they are calibrated.
STEPS = 500
BATCH_TEXTS = 512


def _distinct(text: np.ndarray, values: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For every text how many different values it has, and how often the commonest occurs."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    first = np.flatnonzero(np.diff(text, prepend=-1) | (np.diff(values, prepend=np.uint64(0)) != 0))
    commonest = np.zeros(texts)
    np.maximum.at(commonest, text[first], np.diff(np.append(first, len(text))))
    return np.bincount(text[first], minlength=texts), commonest


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` for every whole text: logarithms of sizes, and shares from 0 to 1."""
    many = len(texts)
    size = np.array([len(text) for text in texts], float)
    hashes, text, start, end = word_hashes(texts)
    lengths = (end - start).astype(float)
    words = np.bincount(text, minlength=many)
    some = np.maximum(words, 1)
    mean = np.bincount(text, lengths, many) / some
    spread = np.sqrt(np.maximum(np.bincount(text, lengths ** 2, many) / some - mean ** 2, 0))
    distinct, commonest = _distinct(text, hashes, many)
    inside = text[1:] == text[:-1]
    pairs, _ = _distinct(text[1:][inside], mix(hashes[:-1][inside]) + hashes[1:][inside], many)

    # A line is known by the sum of its mixed word hashes and places in it.
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    begins = np.concatenate(([0], np.cumsum(size + 1)))[:-1].astype(np.int64)
    breaks = np.flatnonzero(joined == ord("\n"))
    line = np.searchsorted(breaks, begins[text] + start)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    at = np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line))))
    content = np.add.reduceat(mix(hashes + at.astype(np.uint64)), first) if len(first) else hashes
    lines = np.maximum(np.bincount(text[first], minlength=many), 1)
    different, _ = _distinct(text[first], content, many)

    columns = {"words": np.log1p(words), "word_bytes": np.log1p(mean), "word_bytes_spread": np.log1p(spread), "distinct_words": distinct / some,
               "commonest_word": commonest / some, "distinct_pairs": pairs / np.maximum(words - 1, 1), "distinct_lines": different / lines,
               "words_a_line": np.log1p(words / lines)}
    for name, members in CLASSES.items():
        member = np.zeros(256, bool)
        member[list(members)] = True
        counts = np.add.reduceat(member[joined], begins, dtype=np.int64) if many else np.zeros(0)
        columns[name] = np.sqrt(counts / np.maximum(size, 1))  # the root tells few from none
    return np.stack([columns[name] for name in STATISTICS], axis=1)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None) -> DataFrame:
    """id, text_key and statistics of every whole text, and the ``carry`` columns; stored, as training and scoring both read it."""
    carry = carry or {}
    with_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(at, BATCH_TEXTS)
                found = text_statistics(batch.column(0).cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(list(found), pa.list_(pa.float64()))], names=[*batch.schema.names[1:], "statistics"])

    given = docs.select(text_of(text_col).alias("text"), F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                        *[column.alias(f"carry_{name}") for name, column in carry.items()])
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema.fields[1:])
    return fixed(given.mapInArrow(run, f"{kinds}, statistics array<double>"))


@dataclass
class QualityModel:
    """Ridge weights on cosines of projected statistics, and the steps that turn raw scores into probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(13)
        # The kernel's width grows with the number of statistics, as distances do.
        directions = random.standard_normal((len(self.mean), FEATURES)) / np.sqrt(len(self.mean))
        waves = np.cos(np.clip((statistics - self.mean) / self.spread, -8, 8) @ directions + random.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack((waves * np.sqrt(2 / FEATURES), np.ones((len(statistics), 1))))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality; between two calibrated scores it rises evenly."""
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.chance)


def isotonic(raw: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function closest to the share of good ones, from counts in order of the raw score: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for x, right, many in zip(raw, good, n):
        pools.append([x * many, right, many])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums, right, many = np.array(pools).T
    return sums / many, right / many


def train(labelled: DataFrame, ridge: float = 1e-3) -> QualityModel:
    """Learn from rows with ``statistics``, ``text_key`` and a label ``good`` (0 or 1); all of them count, none is sampled.

    Copies of a text share a fold, so no text is calibrated on what it taught. Without labels every score is 0.5, and with labels
    of one kind it is that kind.
    """
    with_workers(labelled.sparkSession)
    rows = fixed(labelled.select("statistics", F.pmod("text_key", F.lit(FOLDS)).cast("int").alias("fold"), F.col("good").cast("double").alias("good")))
    width = len(STATISTICS)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = as_matrix(batch.column(0))
        return np.concatenate(([len(x), batch.column(2).to_numpy().sum()], x.sum(0), (x ** 2).sum(0)))

    n, good, *sums = summed(rows, moments, 2 + 2 * width)
    if not n or good in (0, n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.array([good / n if n else 0.5]))
    mean, squares = np.array(sums[:width]) / n, np.array(sums[width:]) / n
    spread = np.sqrt(np.maximum(squares - mean ** 2, 0))
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        """For every fold the products of all features with each other and with the label."""
        x, fold, label = model.features(as_matrix(batch.column(0))), batch.column(1).to_numpy(), batch.column(2).to_numpy()
        both = np.hstack((x, label[:, None]))
        return np.concatenate([(x[fold == k].T @ both[fold == k]).ravel() for k in range(FOLDS)])

    parts = summed(rows, equations, FOLDS * (FEATURES + 1) * (FEATURES + 2)).reshape(FOLDS, FEATURES + 1, FEATURES + 2)

    def solved(total: np.ndarray, many: float) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + ridge * max(many, 1) * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    without = np.array([solved(parts.sum(0) - part, n - part[-1, -2]) for part in parts])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(as_matrix(batch.column(0))) * without[batch.column(1).to_numpy()]).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int64)), batch.column(2)], names=["step", "good"])

    steps = sorted(rows.mapInArrow(unseen, "step long, good double").groupBy("step").agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect())
    raw, right, many = np.array(steps, float).T
    model.weights = solved(parts.sum(0), n)
    model.raw, model.chance = isotonic(raw / STEPS, right, many)
    return model


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of :func:`measure` with ``score``, the probability of good quality, in place of the statistics."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(as_matrix(batch.column(batch.num_columns - 1))))],
                                             names=[*batch.schema.names[:-1], "score"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in measured.schema.fields[:-1])
    return measured.mapInArrow(run, f"{kinds}, score double")


def classify_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                     good_from: float = 0.3) -> DataFrame:
    """How likely every whole text is of good quality: id, held_out, score (0 to 1) and predicted (1 from ``good_from`` on).

    Learns from all documents with a label for which ``learn`` holds; a null in it counts as held out. Only the text enters a score.
    Null texts count as empty, and are scored like any other. Repeated rows are scored alike and teach once each; an id
    with several labels teaches their mean. Other columns are ignored. An empty table gives an empty result.
    """
    measured = measure(docs, id_col, text_col, {"learn": F.coalesce(learn, F.lit(False))})
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.avg(F.col(label_col).cast("double")).alias("good"))
    model = train(measured.filter("carry_learn").join(known, "id"))
    return score(measured, model).select(F.col("id").alias(id_col), (~F.col("carry_learn")).alias("held_out"), "score",
                                         (F.col("score") >= good_from).cast("int").alias("predicted"))
