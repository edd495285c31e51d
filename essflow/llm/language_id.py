"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned with follow-the-regularised-leader and an elastic-net penalty; a temperature
fitted on documents kept out of training then calibrates the probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import text_of, with_workers

DIMENSIONS = 1 << 16
UNDETERMINED = "und"
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter; built once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _LETTERS[0]


def ngram_slots(text: str, block: int = 1 << 18) -> Iterator[np.ndarray]:
    """Hashed slots of all character n-grams (1 to 3 characters), for one block of text after another.

    Letters are lower-cased and everything else counts as a space. Yields nothing without letters.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return
    codes = np.where(letters, codes, np.uint32(32))
    for at in range(0, len(codes), block):
        one = codes[max(0, at - 2):at + block]
        own = min(at, 2)  # characters repeated from the block before
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + one[2:]
        for grams, seen in ((one, own), (two, max(own - 1, 0)), (three, 0)):
            mixed = (grams[seen:] ^ (grams[seen:] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (mixed >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights per n-gram slot and language, inverse document frequencies folded in."""

    languages: list[str]
    weights: np.ndarray = field(repr=False)
    bias: np.ndarray = field(repr=False)
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without letters or languages."""
        total, count = np.zeros(len(self.languages)), 0
        for slots in ngram_slots(text):
            total += self.weights[slots].sum(0, dtype=np.float64)
            count += len(slots)
        if not count or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax((total / count + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def fit_ftrl(samples: list[tuple[int, np.ndarray, np.ndarray]], languages: int, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 1e-3, l2: float = 1e-3, epochs: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by FTRL-proximal. Samples are (language index, slots, TF-IDF values); the last slot is the bias."""
    z, n = np.zeros((DIMENSIONS + 1, languages)), np.zeros((DIMENSIONS + 1, languages))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            label, slots, values = samples[i]
            slots, values = np.append(slots, DIMENSIONS), np.append(values, 1.0)
            w = weights(slots)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squared = gradient ** 2
            z[slots] += gradient - (np.sqrt(n[slots] + squared) - np.sqrt(n[slots])) / alpha * w
            n[slots] += squared
    every = weights(slice(None))
    return every[:-1], every[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature from 0.05 to 20 under which held-out labels are most likely."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many documents each slot occurs, and how many documents there are. Counts are summed by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen = np.zeros(DIMENSIONS, bool)
                for slots in ngram_slots(text):
                    seen[slots] = True
                found += seen
                total += 1
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(kept, -1)), pa.array(np.append(found[kept], total))], names=["slot", "n"])

    rows = docs.select(text_of(text_col)).mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    frequency, total = np.zeros(DIMENSIONS), 0
    for slot, n in rows:
        if slot < 0:
            total = n
        else:
            frequency[slot] = n
    return frequency, total


def train(labelled: DataFrame, per_language: int = 500, most_languages: int = 200, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from labelled documents: document frequencies from all, weights from about ``per_language`` of each language.

    Which documents are fitted depends on a hash of their text, not on the size or order of the table, and copies are fitted once.
    One in five of them only sets the temperature. Only the ``most_languages`` most frequent labels are learned, so a
    spoilt label column can't swell the model. Rows without a label or letters teach nothing; if no row teaches, the
    model predicts ``und``.
    """
    with_workers(labelled.sparkSession)
    labelled = labelled.filter(F.col(lang_col).isNotNull())
    sizes = {lang: n for lang, n in labelled.groupBy(lang_col).agg(F.count("*").alias("n")).orderBy(F.desc("n"), lang_col).limit(most_languages).collect()}
    languages = sorted(sizes)
    untaught = LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0))
    if not languages:
        return untaught
    frequency, total = document_frequencies(labelled, text_col)
    idf = np.log((1 + total) / (1 + frequency)) + 1

    draw = F.pmod(F.xxhash64(F.col(text_col)), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))]), F.col(lang_col))
    chosen = labelled.filter(draw < share).select(F.col(lang_col).alias("lang"), text_of(text_col).alias("text")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, shares = [], []
            for text in batch.column(1).to_pylist():
                counts = np.zeros(DIMENSIONS)
                for found in ngram_slots(text):
                    counts += np.bincount(found, minlength=DIMENSIONS)
                kept = np.flatnonzero(counts)
                slots.append(kept.astype(np.int32))
                shares.append((counts[kept] / max(1, counts.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                                             names=["lang", "slots", "shares"])

    # L1-normalised term frequencies are small numbers; the scale lets few passes fit them.
    scale = 20.0
    rows = sorted(chosen.mapInArrow(run, "lang string, slots array<int>, shares array<float>").collect(),
                  key=lambda row: (row["lang"], len(row["slots"]), row["slots"], row["shares"]))
    samples = []
    for row in rows:
        slots = np.array(row["slots"], np.int64)
        if len(slots):
            samples.append((languages.index(row["lang"]), slots, np.array(row["shares"]) * idf[slots] * scale))
    if not samples:
        return untaught
    kept_out, fitted = samples[::5], [x for i, x in enumerate(samples) if i % 5]
    weights, bias = fit_ftrl(fitted, len(languages))
    scores = np.array([values @ weights[slots] + bias for _, slots, values in kept_out])
    temperature = fit_temperature(scores, np.array([label for label, _, _ in kept_out], int))
    return LanguageModel(languages, (weights * idf[:, None] * scale).astype(np.float32), bias, temperature)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """id, lang_pred and score (its probability) of every whole text, and the ``carry`` columns.

    Null texts and texts without letters are ``und`` with score 0. Repeated rows are judged alike.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    carry = carry or {}
    with_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                             names=[*batch.schema.names[1:], "lang_pred", "score"])

    given = docs.select(text_of(text_col).alias("text"), F.col(id_col).alias("id"), *[column.alias(f"carry_{name}") for name, column in carry.items()])
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema.fields[1:])
    found = given.mapInArrow(run, f"{kinds}, lang_pred string, score double")
    return found.select(F.col("id").alias(id_col), "lang_pred", "score", *[F.col(f"carry_{name}").alias(name) for name in carry])
