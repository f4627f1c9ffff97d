"""Nearest centroids by a vector-approximation file, and the centroids of a fixed number of rounds.

Every vector is stored with a four-bit cell for each of its components; two cells share a byte.  For a
set of centroids, tables give the least and the largest squared distance that the vectors of a cell can
have from each centroid.  Their sums bound a vector's distance to all centroids from its cells alone.
Most centroids are ruled out that way, and the full vector is compared only where the intervals of
several centroids overlap.  All numbers are integers, so results are exact and don't depend on how the
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playseg.llm.vectors import matrix
from playseg.session import scratch_table

CELLS = 16


def _cell_borders(vectors: DataFrame) -> np.ndarray:
    """For each component the least value of its 16 cells and the largest of all; cells hold about equal shares."""
    steps = F.percentile_approx("col", [i / CELLS for i in range(1, CELLS)], F.lit(1000))
    found = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), steps, F.max("col")).orderBy("pos")
    return np.array([[least, *inner, most] for _, least, inner, most in found.collect()], float).reshape(-1, CELLS + 1)


def _packed(cells: np.ndarray) -> np.ndarray:
    """Two cells in each byte."""
    cells = np.pad(cells, ((0, 0), (0, cells.shape[1] % 2)))
    return (cells[:, ::2] * CELLS + cells[:, 1::2]).astype(np.uint8)


def _with_cells(vectors: DataFrame, borders: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = matrix(batch.column("vector"))
            cells = [np.searchsorted(b[1:-1], x, side="right") for b, x in zip(borders, full.T)]
            packed = _packed(np.array(cells).T) if len(full) else np.zeros((0, 0), np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in packed], pa.binary())], [*batch.schema.names, "cells"])

    return vectors.mapInArrow(run, "vec_id long, vector array<bigint>, cells binary")


def _tables(borders: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest squared distance to each centroid, by place and value of a byte of cells."""
    low, high, at = borders[:, :-1, None], borders[:, 1:, None], centroids.T[:, None, :]
    least = np.maximum(np.maximum(low - at, at - high), 0) ** 2
    most = np.maximum(abs(at - low), abs(at - high)) ** 2

    def paired(table: np.ndarray) -> np.ndarray:
        table = np.pad(table, ((0, len(table) % 2), (0, 0), (0, 0)))
        return (table[::2, :, None] + table[1::2, None, :]).reshape(-1, CELLS * CELLS, table.shape[2])

    return paired(least), paired(most)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Number of each vector's nearest centroid, the smaller one of two that are as near."""
    cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    least, most = (sum(table[byte] for table, byte in zip(bound, cells.T)) for bound in tables)
    possible = least <= most.min(1, keepdims=True)
    found = possible.argmax(1)
    unsure = np.flatnonzero(possible.sum(1) > 1)
    full = matrix(batch.column("vector").take(pa.array(unsure)))
    distance = (full**2).sum(1, keepdims=True) - 2 * full @ centroids.T + (centroids**2).sum(1)
    found[unsure] = np.where(possible[unsure], distance, np.inf).argmin(1)
    return found


def _moved(stored: DataFrame, borders: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of their vectors' mean; those without vectors stay."""
    tables = stored.sparkSession.sparkContext.broadcast(_tables(borders, centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                cluster = _nearest(batch, centroids, tables.value)
                chosen = cluster == np.arange(len(centroids))[:, None]
                sums += (chosen.astype(float) @ matrix(batch.column("vector"))).astype(np.int64)
                counts += chosen.sum(1)
        cluster, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": sums.ravel(), "n": counts[cluster]})

    parts = stored.mapInArrow(run, "cluster long, place long, total long, n long")
    totals = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toArrow()
    cluster, place, total, n = (totals.column(c).to_numpy() for c in ("cluster", "place", "total", "n"))
    centroids = centroids.copy()
    centroids[cluster, place] = total // n
    return centroids


def cluster_vectors(vectors: DataFrame, starts: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster, distance (squared) of every vector, and the centroids after ``rounds`` rounds.

    ``vectors`` has vec_id and vector, as ``integer_vectors`` returns them, all of one size; ``starts``
    has one row for each centroid.  Repeated rows count each time.  Without vectors nothing moves and
    the result is empty.
    """
    borders = _cell_borders(vectors)
    centroids = np.asarray(starts, float)
    if not len(borders):
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    stored = scratch_table(_with_cells(vectors, borders), "vector_cells")
    for _ in range(rounds):
        centroids = _moved(stored, borders, centroids)
    tables = stored.sparkSession.sparkContext.broadcast(_tables(borders, centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster = _nearest(batch, centroids, tables.value)
                distance = ((matrix(batch.column("vector")) - centroids[cluster]) ** 2).sum(1)
                columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(run, "vec_id long, cluster int, distance long"), centroids
