"""Compress vectors to one small code for each part (product quantisation) in whole numbers.

Each part of a vector is replaced by the number of the nearest entry in the codebook of that part. Components
repeat much, so each dimension of a batch is first written as codes into a dictionary of its distinct values.
The squared differences of every such value to all entries are tabulated once; the distances of a part are
then rows gathered from these tables and added. Only codebooks ever reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.vectors import matrix


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part of each vector (ties to the lower number), and the squared distances.

    ``books`` has the axes part, entry and position within the part.
    """
    parts, _, width = books.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = np.empty((len(vectors), parts), np.int64)
    for part in range(parts):
        distances = 0
        for position in range(width):
            values, places = np.unique(vectors[:, part * width + position], return_inverse=True)
            squares = (values.astype(np.int64)[:, None] - books[part, :, position]) ** 2
            distances = distances + squares[places]
        codes[:, part] = distances.argmin(1)
        errors[:, part] = distances.min(1)
    return codes, errors


def _sums(books: np.ndarray):
    """Sum and number of the parts assigned to each entry, once a task."""
    parts, entries, width = books.shape

    def run(batches):
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0)).astype(np.int64)
            if len(vectors):
                codes, _ = nearest(vectors, books)
                for part in range(parts):
                    counts[part] += np.bincount(codes[:, part], minlength=entries)
                    np.add.at(sums[part], codes[:, part], vectors[:, part * width:(part + 1) * width])
        part, entry = np.nonzero(counts)
        for position in range(width):
            yield pa.RecordBatch.from_arrays(
                [pa.array(v.astype(np.int64)) for v in (part, entry, np.full(len(part), position),
                                                       sums[part, entry, position], counts[part, entry])],
                names=["part", "entry", "position", "total", "rows"])
    return run


def learn(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) from all ``vectors`` (``vec_id``, ``vector`` of whole numbers).

    They start as the vectors with the ``entries`` smallest vec_ids, null ids last; with fewer vectors they have
    fewer entries. Each round assigns every part to its nearest entry and moves each entry to the mean of its
    parts, rounded down; entries without parts stay. The length of the vectors is a multiple of ``parts``.
    """
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    if len(start[0].vector) % parts:
        raise ValueError(f"vectors of {len(start[0].vector)} components cannot be cut into {parts} equal parts")
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(
            _sums(books), "part long, entry long, position long, total long, rows long")
        means = sums.groupBy("part", "entry", "position").agg(F.sum("total"), F.sum("rows")).collect()
        books = books.copy()
        for part, entry, position, total, rows in means:
            books[part, entry, position] = total // rows
    return books


def _codes(books: np.ndarray):
    def run(batches):
        for batch in batches:
            codes, errors = np.zeros((0, len(books)), np.int64), np.zeros((0, 1), np.int64)
            if batch.num_rows:
                codes, errors = nearest(matrix(batch.column(2)), books)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                 pa.array(errors.sum(1))], names=["vec_id", "label", "code", "error"])
    return run


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte for each part) and ``error`` (squared distance to the entries)."""
    if books.shape[1] > 256:
        raise ValueError("a code of one byte holds at most 256 entries")
    return vectors.select("vec_id", "label", "vector").mapInArrow(
        _codes(books), "vec_id long, label long, code binary, error long")


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
