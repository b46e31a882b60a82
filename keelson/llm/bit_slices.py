"""Exact search for the highest inner products by a bit-sliced index.

The index cuts every dimension of whole-number vectors into bitmaps: one for each binary digit, with a bit for
each row of a block. A query adds the bitmaps of all dimensions, each as often as its own digits ask for, with
full adders made of bitwise operations, which score 64 rows at a time. The highest rows are chosen from the most
significant digit of the sums downward; rows that tie at the boundary are resolved by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.store import stored
from keelson.llm.vectors import every_part, one_for_each_id, part_of, ranked, unpack

#: Rows in a block of the index, and queries that one task runs on a block.
ROWS, QUERIES = 1 << 16, 512
INDEX = "block int, ids binary, low binary, digits int, slices binary"


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis packed into 64-bit words, the last word filled up with zeros."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    missing = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, missing)])).view(np.uint64)


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    ids, _, vectors = unpack(table)
    vectors = vectors.astype(np.int64)
    low = vectors.min(0)
    above = vectors - low
    digits = max(1, int(above.max()).bit_length())
    slices = np.stack([_bitmaps((above.T >> k & 1).astype(bool)) for k in range(digits)], 1)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "ids": pa.array([ids.tobytes()], pa.binary()),
                     "low": pa.array([low.tobytes()], pa.binary()), "digits": pa.array([digits], pa.int32()),
                     "slices": pa.array([slices.tobytes()], pa.binary())})


def build_index(vectors: DataFrame) -> DataFrame:
    """The index of all ``vectors`` (``vec_id``, ``vector`` of whole numbers), one row for each block.

    Rows without an id are left out; of rows that share one, the least by vector stays.
    """
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", F.lit(0).alias("label"), "vector")
    blocks = rows.withColumn("block", part_of("vec_id", rows.count(), ROWS)).groupBy("block")
    return stored(blocks.applyInArrow(_build, INDEX), "bit-slices")


def add(bitmaps: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Bit slices, lowest first, of the sums over ``bitmaps``, each counted 2 to the power of its weight times.

    Full adders turn three bitmaps of one weight into a sum of the same weight and a carry of the next.
    """
    out, carried = [], []
    while carried or len(out) <= weights.max(initial=0):
        level = np.concatenate([bitmaps[weights == len(out)], *carried])
        carried = []
        while len(level) > 2:
            k = len(level) // 3
            a, b, c = level[:k], level[k:2 * k], level[2 * k:3 * k]
            odd = a ^ b
            carried.append(a & b | odd & c)
            level = np.concatenate([odd ^ c, level[3 * k:]])
        if len(level) == 2:
            carried.append(level[:1] & level[1:])
            level = level[:1] ^ level[1:]
        out.append(level[0] if len(level) else np.zeros(bitmaps.shape[1], np.uint64))
    return out


def highest(slices: list[np.ndarray], rows: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest sums among ``rows``, a bitmap; of equal ones the first."""
    sure, tied = np.zeros_like(rows), rows
    for digit in reversed(slices):
        ones = tied & digit
        if int(np.bitwise_count(sure | ones).sum()) > count:
            tied = ones
        else:
            sure, tied = sure | ones, tied & ~digit
    sure = _places(sure)
    return np.sort(np.append(sure, _places(tied)[:count - len(sure)]))


def search_block(block: dict, ids: np.ndarray, queries: np.ndarray, count: int):
    """For each query the ids and scores of its ``count`` best rows in a block, without the query itself."""
    rows, low = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["low"], np.int64)
    digits = block["digits"]
    ones = np.frombuffer(block["slices"], np.uint64).reshape(len(low), digits, -1)
    both = np.stack([ones, ~ones]).reshape(2 * len(low) * digits, -1)
    everyone = _bitmaps(np.ones(len(rows), bool))
    steps = np.arange(digits)
    for own, query in zip(ids, queries):
        # A negative factor counts the complement of the value, which shifts all sums alike.
        size = np.abs(query)
        shift = int(query @ low) - int(size[query < 0].sum()) * ((1 << digits) - 1)
        dim, bit = np.nonzero(size[:, None] >> np.arange(max(1, int(size.max()).bit_length())) & 1)
        chosen = ((query[dim] < 0) * len(low) + dim)[:, None] * digits + steps
        sums = add(both[chosen.ravel()], (bit[:, None] + steps).ravel())
        allowed = everyone.copy()
        place = int(np.searchsorted(rows, own))
        if place < len(rows) and rows[place] == own:
            allowed[place // 64] &= ~(np.uint64(1) << np.uint64(place % 64))
        found = highest(sums, allowed, count)
        score = np.full(len(found), shift, np.int64)
        for k, digit in enumerate(sums):
            score += (digit[found // 64] >> (found % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << k
        yield rows[found], score


def _search(count: int):
    def run(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        ids, _, vectors = unpack(queries)
        found = [(np.full(len(rows), own), rows, score) for block in blocks.to_pylist()
                 for own, (rows, score) in zip(ids, search_block(block, ids, vectors.astype(np.int64), count))]
        columns = zip(*found) if found else [[np.empty(0, np.int64)]] * 3
        return pa.table({n: np.concatenate(list(c)) for n, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def search(index: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` rows of ``index`` with the highest inner product for each of ``queries``.

    Queries have ``vec_id`` and a ``vector`` of whole numbers; the row with a query's own id is no candidate.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller vec_id; all rows if there
    are fewer. Queries without an id are left out; of those that share one, the least by vector counts.
    """
    queries = stored(one_for_each_id(queries.where("vec_id IS NOT NULL").select(
        "vec_id", F.lit(0).alias("label"), "vector")), "queries")
    n, blocks = queries.count(), index.agg(F.coalesce(F.max("block"), F.lit(0)) + 1).first()[0]
    asked = queries.withColumn("part", part_of("vec_id", n, QUERIES)).withColumn("block", every_part(blocks, 1))
    found = asked.groupBy("block", "part").cogroup(
        index.withColumn("part", every_part(n, QUERIES)).groupBy("block", "part")).applyInArrow(
        _search(count), "query_id long, vec_id long, score long")
    return ranked(found, ["query_id"], count).select("query_id", "rank", "vec_id", "score")
