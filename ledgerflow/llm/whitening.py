"""Whiten embedding vectors: uncorrelated components of unit variance.

The covariance matrix comes from variances alone. For every dimension and every sum of two
dimensions the squares of the centred values are added up as whole numbers, and the differences of
these variances are the covariances: var(a + b) - var(a) - var(b) = 2 cov(a, b). All sums are
exact, so neither the order of the rows nor how they are spread over tasks changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.occurrences import grouped_batches
from ledgerflow.sources.tables import read_table

#: Entries become whole numbers: ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Vectors squared at once; sums over so many stay within 64 bits for entries below ``LARGEST``.
BLOCK = 4096
LARGEST = 1 << 13
#: A component with a smaller share of the variance is rounding noise.
NOISE = 1e-12

SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


@dataclass
class Whitening:
    """A fitted transformation: ``n`` vectors with integer ``sums``, and components by falling eigenvalue."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    axes: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def centre(self) -> np.ndarray:
        """Whole numbers next to the means."""
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """Sums of the values less their centre."""
        return [s - self.n * int(c) for s, c in zip(self.sums, self.centre, strict=True)]

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened components of vectors less their centre; NaN where a component has no variance."""
        exact = centred - np.array([r / self.n for r in self.rest])
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.eigenvalues > NOISE * self.trace, 1 / np.sqrt(self.eigenvalues), np.nan)
        return exact @ self.axes * scale


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole-number vectors of each length with the rows they come from; incomplete vectors are left out."""
    lengths = np.asarray(pc.list_value_length(column).fill_null(0))
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = values[starts[rows][:, None] + np.arange(length)]
        complete = np.isfinite(vectors).all(axis=1)
        rows, vectors = rows[complete], vectors[complete]
        if len(rows) and np.abs(vectors).max() >= LARGEST:
            raise ValueError(f"embedding entries must lie between -{LARGEST} and {LARGEST}")
        yield rows, np.floor(SCALE * vectors).astype(np.int64) + SHIFT


def _centred(batch: pa.RecordBatch, centre: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of vectors of the fitted length less their centre, with their rows."""
    for rows, vectors in _by_length(batch["embedding"]):
        if vectors.shape[1] == len(centre):
            for at in range(0, len(rows), BLOCK):
                yield rows[at : at + BLOCK], vectors[at : at + BLOCK] - centre


def _added(embeddings: DataFrame, measure: Callable, kind: str) -> DataFrame:
    """Element-wise sums, by ``line``, of the lists that ``measure`` returns for a batch as a dictionary.

    Each task sends one list for each line, whatever the number of its vectors.
    """
    schema = f"line int, totals array<{kind}>"
    item = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def lines(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"line": pa.array(list(totals), pa.int32()),
                                           "totals": pa.array([list(t) for t in totals.values()], pa.list_(item))})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in measure(batch):
                totals[line] = totals[line] + values if line in totals else values
        yield lines(totals)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in zip(batch["line"].to_pylist(), batch["totals"].to_pylist(), strict=True):
                values = np.array([v if kind == "double" else int(v) for v in values], object)
                totals[line] = totals[line] + values if line in totals else values
        yield lines(totals)

    return embeddings.mapInArrow(partial, schema).groupBy("line").applyInArrow(grouped_batches(total), schema)


def _sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for rows, vectors in _by_length(batch["embedding"]):
        yield vectors.shape[1], np.array([len(rows), *vectors.sum(axis=0).tolist()], object)


def _squares(centre: np.ndarray) -> Callable:
    """Squares of each dimension (first) and of its sums with the later ones."""
    def measure(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for _, block in _centred(batch, centre):
            block = np.ascontiguousarray(block.T)
            for i, own in enumerate(block):
                sums = own + block[i:]
                sums[0] = own
                yield i, np.einsum("ij,ij->i", sums, sums).astype(object)

    return measure


def _covariances(n: int, rest: list[int], squares: dict[int, list[int]]) -> tuple[np.ndarray, float]:
    """The covariance matrix and its trace, from exact variances of single dimensions and of pairs."""
    size = len(rest)
    own = [n * squares[i][0] - rest[i] ** 2 for i in range(size)]
    matrix = np.diag([v / n**2 for v in own])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * squares[i][j - i] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return matrix, sum(own) / n**2


def fit(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all complete vectors in ``embedding``; None if there are none.

    Vectors that are null or empty, or hold a null, NaN or infinite entry, don't count. If lengths
    differ, the most frequent one counts (of equally frequent ones the shortest). The driver gets one
    number for each pair of dimensions, never a vector.
    """
    embeddings = embeddings.select(F.col("embedding").cast("array<double>"))
    found = _added(embeddings, _sums, "decimal(38,0)").orderBy(F.desc(F.col("totals")[0]), "line").first()
    if found is None:
        return None
    n, *sums = map(int, found["totals"])
    model = Whitening(n, sums, np.empty(0), np.empty((0, 0)), 0.0)
    lines = _added(embeddings, _squares(model.centre), "decimal(38,0)").collect()
    matrix, model.trace = _covariances(n, model.rest, {r["line"]: list(map(int, r["totals"])) for r in lines})
    values, axes = np.linalg.eigh(matrix)
    model.eigenvalues, model.axes = values[::-1][:components], axes[:, ::-1][:, :components]
    model.identity_error = _identity_error(embeddings, model)
    return model


def _identity_error(embeddings: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariances of the whitened vectors and the identity matrix."""
    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for _, block in _centred(batch, model.centre):
            white = model.project(block)
            yield from enumerate(np.vstack([white.T @ white, white.sum(axis=0)]))

    lines = {r["line"]: r["totals"] for r in _added(embeddings, products, "double").collect()}
    size = len(model.eigenvalues)
    mean = np.array(lines[size]) / model.n
    gap = np.array([lines[i] for i in range(size)]) / model.n - np.outer(mean, mean) - np.eye(size)
    return 0.0 if np.isnan(gap).all() else float(np.nanmax(np.abs(gap)))


def whiten(embeddings: DataFrame, model: Whitening | None) -> DataFrame:
    """One row for each complete vector and component: its whitened value and the component's share of variance.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored, and repeated rows
    give repeated results. Vectors that don't count in :func:`fit` have no rows. ``deviation`` is the
    sum over dimensions of ``(n * x - sum)**2``, exact. ``whitened`` is null for a component without
    variance, as when all vectors are equal.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, rest, size = model.n, model.rest, len(model.eigenvalues)
        offset = sum(r * r for r in rest)
        explained = model.eigenvalues / model.trace if model.trace else np.full(size, np.nan)
        for batch in batches:
            for rows, block in _centred(batch, model.centre):
                squares = np.einsum("ij,ij->i", block, block).tolist()
                cross = (block.astype(object) @ np.array(rest, object)).tolist() if n >> 24 else (block @ np.array(rest)).tolist()
                deviation = [n * n * a - 2 * n * b + offset for a, b in zip(squares, cross, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(rows, size))),
                    "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(rows) * size, n),
                    "deviation": pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(rows)), size))),
                    "whitened": pa.array(model.project(block).ravel(), from_pandas=True),
                    "explained": pa.array(np.tile(explained, len(rows)), from_pandas=True)})

    if model is None:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    return embeddings.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(run, SCHEMA)


def whitening_report(spark: SparkSession, tables: str) -> DataFrame:
    """The first components of every vector of the ``embeddings`` table.

    ``deviation`` is null where it exceeds 64 bits.
    """
    embeddings = read_table(spark, tables, "embeddings")
    model = fit(embeddings)
    error = model.identity_error if model else 0.0
    return whiten(embeddings, model).withColumns({"deviation": F.col("deviation").try_cast("long"), "identity_error": F.lit(error)})
