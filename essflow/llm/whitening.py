"""Whitening of embeddings: principal components scaled to unit variance, by shifted CholeskyQR.

The centred vectors A are factored into orthonormal columns Q and a small triangular R. Each pass over
the data adds up the Gram matrix of the rows as they are so far, its Cholesky factor makes them more
orthogonal through a triangular solve, and the factors multiply to R. The first factor is shifted away
from singular, so ill-conditioned vectors work too. The singular values and right singular vectors
of R are those of A, which gives the components without ever squaring their condition number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed, with_workers
from essflow.llm.sums import as_matrix, summed

BLOCK_ROWS = 4096
UNIT = np.finfo(float).eps / 2
# Directions with less than this share of the greatest singular value are rounding noise.
NOISE = 1e-12


@dataclass
class Whitening:
    """What maps a vector to whitened coordinates: ``(x - sums / n) @ axes``, one column per component."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean. Its whole part is taken off as integers, so great means cost no digits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole).astype(float) - np.array([s % self.n for s in self.sums], float) / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n * x - sums) ** 2``, exact; null beyond 64 bits."""
        low = np.array([s % (1 << 64) for s in self.sums], np.uint64)
        apart = x.astype(np.uint64) * np.uint64(self.n) - low  # modulo 2^64, as are the squares and their sum
        about = ((self.n * self.centred(x)) ** 2).sum(1)
        return [int(exact) if rough < 2.0 ** 64 and exact < 1 << 63 else None for exact, rough in zip((apart * apart).sum(1, dtype=np.uint64), about)]


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """id and x: every entry times ``scale``, rounded down. Rows whose vector is null or holds null, NaN or infinity go."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    return vectors.filter(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x"))


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inverse(factor)`` for an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def shifted_factor(gram: np.ndarray) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted by no more than its rounding errors call for."""
    width = len(gram)
    shift = 11 * width * (BLOCK_ROWS + width + 1) * UNIT * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit(distinct: DataFrame, width: int, components: int) -> Whitening:
    """Learn whitening from a stored table of vectors ``x`` with ``width`` entries, each vector once.

    Components number at most ``components``, fewer where the vectors don't vary in as many directions.
    """
    totals = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()
    found = Whitening(distinct.count(), [int(total) for _, total in sorted(totals)], np.zeros((width, 0)), np.zeros(0))

    def gram(of_block) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            x, total = as_matrix(batch.column(0)), 0.0
            for at in range(0, len(x), BLOCK_ROWS):
                rows = of_block(found.centred(x[at:at + BLOCK_ROWS]))
                total = total + rows.T @ rows
            return total.ravel()

        size = of_block(np.zeros((1, width))).shape[1]
        return summed(distinct, part, size * size).reshape(size, size)

    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solve_upper(rows, factor)
        return rows

    first = gram(orthogonalised)
    if not np.trace(first):
        return found
    factors.append(shifted_factor(first))
    factors.append(shifted_factor(gram(orthogonalised)))
    # Directions in which nothing varies leave the last Gram matrix singular, so its symmetric root stands in for a third Cholesky factor.
    values, vectors = np.linalg.eigh(gram(orthogonalised))
    composed = (vectors * np.sqrt(np.maximum(values, 0))).T @ factors[1] @ factors[0]
    _, lengths, directions = np.linalg.svd(composed)
    kept = min(components, int((lengths > NOISE * lengths[0]).sum()))
    found.axes = directions[:kept].T / (lengths[:kept] / np.sqrt(found.n))
    found.explained = lengths[:kept] ** 2 / (lengths ** 2).sum()
    axes = found.axes
    found.identity_error = float(np.abs(gram(lambda rows: rows @ axes) / found.n - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector: one row per vector and component, greatest variance first.

    Entries are scaled and rounded down to whole numbers x. Mean and covariance come from the distinct x, so copies of a vector
    don't pull at the components. Returns id, component (from 1), n (distinct vectors), deviation (squared distance from the mean,
    times n squared, exact; null beyond 64 bits), whitened, explained (share of the total variance) and identity_error (how far the
    covariance of the whitened coordinates is from the identity).

    Vectors that are null or hold null, NaN or infinity are left out; shorter ones count as filled up with zeros. Repeated rows
    and null ids are returned each on their own. Directions without variance give no component, so a table with a single
    distinct vector, like an empty one, gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    with_workers(spark)
    given = scaled_vectors(vectors, id_col, vector_col, scale)
    width = given.agg(F.max(F.size("x"))).first()[0] or 0
    given = given.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    found = fit(fixed(given.select("x").distinct()), width, components) if width else None
    kept = found.axes.shape[1] if found else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                x = as_matrix(batch.column(1))
                each = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), found.n)), pa.array(found.deviation(x), pa.int64()).take(pa.array(each)),
                    pa.array((found.centred(x) @ found.axes).ravel()), pa.array(np.tile(found.explained, len(x))),
                    pa.array(np.full(len(each), found.identity_error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = given.schema["id"].dataType.simpleString()
    return given.filter(F.lit(bool(kept))).mapInArrow(
        run, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double").withColumnRenamed("id", id_col)
