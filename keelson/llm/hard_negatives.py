"""Find hard negatives: vectors of another label that score nearly as high as a positive.

Scores are exact. Vectors of whole numbers are reduced modulo several small primes, their products are
computed by fast float32 matrix multiplication, which is exact for numbers this small, and the signed scores
are put together again by the Chinese remainder theorem. Anchors meet all rows in blocks of bounded size; each
block passes on only its best rows, and windows choose among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.store import stored
from keelson.llm.vectors import every_part, one_for_each_id, part_of, ranked, unpack

PRIMES = (251, 241, 239, 233, 229, 227, 223)
#: Float32 holds every whole number up to this one.
EXACT = 1 << 24
#: Anchors and rows that meet in one task, and anchors scored at a time.
ANCHORS, ROWS, STEP = 4096, 8192, 128
NONE = np.iinfo(np.int64).min


def primes_for(bound: int) -> tuple[int, ...]:
    """The fewest primes whose product tells all whole numbers from ``-bound`` to ``bound`` apart."""
    product = 1
    for i, prime in enumerate(PRIMES):
        product *= prime
        if product > 2 * bound:
            return PRIMES[:i + 1]
    raise ValueError("scores are too large")


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """``vectors`` modulo each prime, as the smallest numbers on both sides of zero."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of all rows of two matrices given by their ``residues``."""
    value, product = 0, 1
    for x, y, p in zip(a, b, primes):
        step = (EXACT - 1) // (p // 2) ** 2
        rest = sum((x[:, k:k + step] @ y[:, k:k + step].T).astype(np.int64) for k in range(0, x.shape[1], step))
        value = value + (rest - value) % p * pow(product, -1, p) % p * product
        product *= p
    return np.where(value > product // 2, value - product, value)


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores in each row, ties to the first column."""
    if scores.shape[1] > count:
        scores = np.where(allowed, scores, NONE)
        allowed = allowed & (scores >= np.partition(scores, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[keep], column[keep]


def _scored(anchor_ids: np.ndarray, anchors: np.ndarray, rows: np.ndarray):
    """Slices of the anchors with their scores for all rows. An anchor listed often is multiplied once."""
    if not len(anchors) or not len(rows):
        return
    primes = primes_for(anchors.shape[1] * int(np.abs(anchors).max()) * int(np.abs(rows).max()))
    a, b = residues(anchors, primes), residues(rows, primes)
    for start in range(0, len(anchors), STEP):
        some = slice(start, start + STEP)
        _, first, again = np.unique(anchor_ids[some], return_index=True, return_inverse=True)
        yield some, products([x[some][first] for x in a], b, primes)[again]


def _result(names: list[str], found: list) -> pa.Table:
    columns = zip(*found) if found else [[np.empty(0, np.int64)]] * len(names)
    return pa.table({name: np.concatenate(list(c)) for name, c in zip(names, columns)})


def _positives(count: int):
    """The best rows of a block with the anchor's own label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        (ids, labels, vectors), (others, kinds, matrix) = unpack(anchors), unpack(rows)
        found = []
        for some, scores in _scored(ids, vectors.astype(np.int64), matrix.astype(np.int64)):
            allowed = (labels[some, None] == kinds) & (ids[some, None] != others)
            row, column = best(scores, allowed, count)
            found.append((ids[some][row], others[column], scores[row, column]))
        return _result(["anchor_id", "vec_id", "score"], found)
    return run


def _negatives(count: int, lowest: int, highest: int):
    """The best rows of a block with another label and a score near the positive's."""
    def run(pairs: pa.Table, rows: pa.Table) -> pa.Table:
        others, kinds, matrix = unpack(rows)
        pairs = pairs.sort_by("vec_id")
        ids, labels, positives, wanted = (pairs.column(c).to_numpy() for c in (
            "vec_id", "label", "positive_id", "positive_score"))
        vectors = np.array(pairs.column("vector").to_pylist(), np.int64)
        found = []
        for some, scores in _scored(ids, vectors, matrix.astype(np.int64)):
            limit = wanted[some, None]
            allowed = ((labels[some, None] != kinds) & (lowest * limit <= 100 * scores)
                       & (100 * scores <= highest * limit))
            row, column = best(scores, allowed, count)
            found.append((ids[some][row], positives[some][row], wanted[some][row], others[column],
                          scores[row, column]))
        return _result(["anchor_id", "positive_id", "positive_score", "vec_id", "score"], found)
    return run


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         lowest: int = 80, highest: int = 100) -> DataFrame:
    """Hard negatives for the anchors among ``vectors`` (``vec_id``, ``label``, ``vector`` of whole numbers).

    An anchor's positives are the rows of its label with the highest inner products. For each of them the
    negatives are the highest scoring rows of other labels whose score is from ``lowest`` to ``highest`` percent
    of the positive's. Ties go to the smaller vec_id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label take no part. Rows that share an id count as one, the least by label, then vector.
    An anchor without positives or negatives gives no row, nor does an empty table.
    """
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select("vec_id", "label", "vector")
    anchors = stored(one_for_each_id(rows.where(is_anchor)), "anchors")
    across, down = anchors.count(), rows.count()
    blocks = rows.withColumn("down", part_of("vec_id", down, ROWS)).withColumn(
        "across", every_part(across, ANCHORS)).groupBy("across", "down")

    def against_all(queries: DataFrame):
        return queries.withColumn("across", part_of("vec_id", across, ANCHORS)).withColumn(
            "down", every_part(down, ROWS)).groupBy("across", "down").cogroup(blocks)

    near = against_all(anchors).applyInArrow(_positives(positives), "anchor_id long, vec_id long, score long")
    near = ranked(near, ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = stored(anchors.join(near, anchors["vec_id"] == near["anchor_id"]).drop("anchor_id"), "positives")
    hard = against_all(pairs).applyInArrow(
        _negatives(negatives, lowest, highest),
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return ranked(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
