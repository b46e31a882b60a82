"""Embedding tables as whole numbers, for operators whose results have to be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.store import stored


def whole_numbers(rows: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (the floor of each component times ``scale``), written once.

    Vectors that are null or empty or hold a null, NaN or infinite component are left out, and so are those of
    another length than the commonest (of equally common ones the longest). Other columns are ignored, repeated
    rows stay, an empty table stays empty. Components so large that sums of their squares leave 64 bits
    raise a ValueError.
    """
    usable = rows.where(F.forall(column, lambda x: F.abs(x) < float("inf")) & (F.size(column) > 0))
    common = usable.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usable = usable.where(F.size(column) == F.lit(common["n"] if common else 0))
    table = stored(usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).try_cast("int")).alias("vector")),
        "vectors")
    peak = table.agg(F.max(F.expr("greatest(array_max(vector), -cast(array_min(vector) AS bigint))")),
                     F.count_if(F.exists("vector", lambda x: x.isNull()))).first()
    if peak[1] or common and common["n"] * (2 * (peak[0] or 0)) ** 2 >= 1 << 63:
        raise ValueError("vector components are too large for exact sums in 64 bits")
    return table


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, labels and vectors; of rows that share an id, the one least by label, then vector."""
    ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
    vectors = matrix(table.column("vector"))
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], labels[order], vectors[order]


def one_for_each_id(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the row for each id that ``unpack`` keeps."""
    least = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return least.select("vec_id", "row.label", "row.vector")


def part_of(column: str, rows: int, each: int) -> Column:
    """Number of one of the equal parts, of about ``each`` rows, into which ids are hashed."""
    return F.pmod(F.xxhash64(column), F.lit(max(1, -(-rows // each)))).cast("int")


def every_part(rows: int, each: int) -> Column:
    """One row for each of those parts."""
    return F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-rows // each)) - 1)))


def ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores for each value of ``keys``, ties to the smaller vec_id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
