"""Find documents whose word shingles overlap by Jaccard similarity, and their groups.

A size-aware join. Documents with the same set are one node. Small sets enumerate all subsets of
the size that a link needs, so that two sets with a subset in common are linked without further
tests. Large sets scan inverted lists of their rarest shingles: a link needs one of them in common.
Sets near the boundary do both. The boundary is the size from which enumerating costs more.

Rarity is counted exactly. Shingles that only one set has need no list, and a set with enough of them has no
link at all; so what is compared grows with the texts that are alike, not with all texts. Only the few
shingles that a large share of the corpus holds are ordered by a rough count, after all others.

A list or subset that many sets share never yields all its pairs. Its members are compared with the
one that has the fewest rarer shingles; only members without a link to it are compared with the
others. Every pair left out is connected through that one, so groups are exact.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelson.llm.components import connected_components
from keelson.llm.shingles import shingle_set
from keelson.llm.store import stored
from keelson.session import bound_batches

#: Cells of the rough shingle count, a table of fixed size. It finds shingles of very many sets.
CELLS = 1 << 18
#: A cell with more shingles than this, and eight times the mean, holds such a shingle.
FREQUENT = 1 << 16
#: Shingles that are counted exactly in one task.
COUNTED = 1 << 21
#: Texts whose shingles a task sorts by range at a time.
TEXTS = 1000
#: Sets above this size are never enumerated.
MOST_SMALL = 40


def overlap_needed(n: int, m: int, percent: int) -> int:
    """Common shingles with which sets of ``n`` and ``m`` are linked."""
    return -(-percent * (n + m) // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set of ``n`` shares with sets linked to, but not equal to, it."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    needed = {(overlap_needed(n, m, percent), m) for m in partners if m}
    return sorted({c for c, m in needed if c <= min(n, m) and not c == n == m})


def boundary(sizes: dict[int, int], percent: int) -> int:
    """Largest set size at which enumerating subsets costs no more than scanning lists.

    ``sizes`` counts the sets of each size. A set of n scans a list for each shingle of its prefix,
    and longer lists the more sets there are of sizes that it may be linked to.
    """
    for n in range(1, MOST_SMALL + 1):
        near = sum(k for m, k in sizes.items() if percent * n <= 100 * m and percent * m <= 100 * n)
        scan = (n - -(-percent * n // 100) + 1) * (1 + log2(1 + near))
        if sum(comb(n, c) for c in subset_sizes(n, percent)) > scan:
            return n - 1
    return MOST_SMALL


def _signed(values) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def _node(found: np.ndarray) -> int:
    return xxh3_64_intdigest(found.tobytes())


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def _survey(width: int):
    """Node and size of every document, then how many sets have a shingle in each cell."""
    def run(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            ids, nodes, sizes = [], [], []
            for i, text in zip(batch.column(0), batch.column(1)):
                found = shingle_set(text.as_py(), width)
                np.add.at(counts, (found % np.uint64(CELLS)).astype(np.int64), 1)
                ids.append(i.as_py())
                nodes.append(_node(found))
                sizes.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), batch.column(2), pa.array(_signed(nodes)), pa.array(sizes, pa.int64()),
                 pa.array(np.zeros(len(ids), bool))], names=["doc_id", "text_key", "node", "size", "cell"])
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(seen), pa.int64()), pa.nulls(len(seen), pa.int64()), pa.array(seen), pa.array(counts[seen]),
             pa.array(np.ones(len(seen), bool))], names=["doc_id", "text_key", "node", "size", "cell"])
    return run


def _prefix(n: int, percent: int) -> int:
    """Number of rarest shingles of which a linked set has at least one."""
    return n - -(-percent * n // 100) + 1


def _common(found: np.ndarray, counts: np.ndarray, frequent: int) -> np.ndarray:
    """Rough counts of the shingles that very many sets have, 0 for others."""
    rough = counts[(found % np.uint64(CELLS)).astype(np.int64)]
    return np.where(rough > frequent, rough, 0)


def _distinct(batch: pa.RecordBatch, width: int, seen: set, most: int | None = None):
    """Node and set of the texts whose sets this task has not seen, without sets that surely have over ``most``."""
    for text in batch.column(0):
        text = text.as_py()
        # Each distinct word but the last few begins a shingle of its own.
        if most is not None and len(set((text or "").encode().lower().split())) >= most + width:
            continue
        found = shingle_set(text, width)
        node = _node(found)
        if len(found) and node not in seen:
            seen.add(node)
            yield node, found


def _occurrences(width: int, percent: int, small: int, counts, frequent: int, ranges: int):
    """The shingles of large sets by range of their hashes, one row for each batch and range.

    A shingle is known by its range and 32 bits of its hash. ``nodes``, ``sizes`` and ``common`` (how many of its
    shingles are very common) describe each set, ``numbers`` how many of ``hashes`` are its own.
    """
    def run(batches):
        seen = set()
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            nodes, sizes, common, keys = [], [], [], []
            for node, found in _distinct(batch, width, seen):
                if 100 * len(found) > percent * small:
                    rare = found[_common(found, counts.value, frequent) == 0]
                    part = (rare >> np.uint64(32)) % np.uint64(ranges)
                    keys.append(np.unique(part << np.uint64(32) | rare & np.uint64(0xFFFFFFFF)))
                    nodes.append(node)
                    sizes.append(len(found))
                    common.append(len(found) - len(rare))
            if not nodes:
                continue
            owners = np.repeat(np.arange(len(nodes), dtype=np.int32), [len(k) for k in keys])
            keys = np.concatenate(keys)
            parts = (keys >> np.uint64(32)).astype(np.int32)
            order = np.argsort(parts, kind="stable")
            nodes, sizes, common = _signed(nodes), np.array(sizes, np.int32), np.array(common, np.int32)
            rows = []
            for some in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
                if len(some):
                    own, numbers = np.unique(owners[some], return_counts=True)
                    rows.append((parts[some[0]], nodes[own].tobytes(), sizes[own].tobytes(), common[own].tobytes(),
                                 numbers.astype(np.int32).tobytes(), keys[some].astype(np.uint32).tobytes()))
            if rows:
                part, *packed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(part, np.int32)), *[pa.array(c, pa.binary()) for c in packed]],
                    names=["range", "nodes", "sizes", "common", "numbers", "hashes"])
    return run


def _shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The shingles of a range that two or more sets have, with the sets and their number."""
    def column(name, kind):
        return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)])

    hashes, nodes = column("hashes", np.uint32), column("nodes", np.int64)
    owners = np.repeat(np.arange(len(nodes), dtype=np.int32), column("numbers", np.int32))
    order = np.argsort(hashes)
    again = np.diff(hashes[order]) == 0
    order = order[np.append(False, again) | np.append(again, False)]
    order = order[np.lexsort((nodes[owners[order]], hashes[order]))]
    # Copies of one set count once.
    found, holders = hashes[order], nodes[owners[order]]
    first = np.append(True, (np.diff(found) != 0) | (np.diff(holders) != 0))[:len(order)]
    order, found = order[first], found[first]
    _, back, members = np.unique(found, return_inverse=True, return_counts=True)
    keep = members[back] > 1 if len(found) else np.zeros(0, bool)
    owners = owners[order[keep]]
    return pa.table({
        "key": (np.int64(key[0].as_py()) << 32) + found[keep].astype(np.int64), "node": nodes[owners],
        "size": column("sizes", np.int32)[owners], "common": column("common", np.int32)[owners],
        "members": members[back][keep].astype(np.int32) if len(found) else np.zeros(0, np.int32)})


def _rarest(shared: DataFrame, percent: int) -> DataFrame:
    """List entries of each set: those of its rarest shingles that other sets have too.

    ``place`` is the shingle's place in the set by rarity, after the shingles that no other set has.
    """
    own = Window.partitionBy("node")
    alone = F.col("size") - F.col("common") - F.count(F.lit(1)).over(own)
    place = alone + F.row_number().over(own.orderBy("members", "key")) - 1
    return shared.withColumn("place", place.cast("int")).where(
        F.expr(f"place <= size - ceil({percent} * size / 100)")).select("key", "node", "size", "place")


def _index(width: int, percent: int, small: int, counts, frequent: int):
    """Subsets of small sets (``place`` minus the subset's size), and list entries of very common shingles."""
    def entries(found: np.ndarray):
        n = len(found)
        if n <= small:
            hashes, whole = found.tolist(), int(found.sum(dtype=np.uint64))
            for c in subset_sizes(n, percent):
                for left_out in combinations(hashes, n - c):
                    yield (whole - sum(left_out)) * 2654435761 + c & 0xFFFFFFFFFFFFFFFF, -c
        if 100 * n > percent * small:
            common = _common(found, counts.value, frequent)
            rare = int((common == 0).sum())
            if rare < _prefix(n, percent):
                last = found[np.lexsort((found, common))[rare:_prefix(n, percent)]]
                yield from zip(last.tolist(), range(rare, n))

    def run(batches):
        seen, most = set(), None if (counts.value > frequent).any() else small
        for batch in batches:
            keys, nodes, sizes, places = [], [], [], []
            for node, found in _distinct(batch, width, seen, most):
                for key, place in entries(found):
                    keys.append(key)
                    places.append(place)
                nodes += [node] * (len(keys) - len(nodes))
                sizes += [len(found)] * (len(keys) - len(sizes))
            yield _batch(key=_signed(keys), node=_signed(nodes), size=np.array(sizes, np.int32),
                         place=np.array(places, np.int32))
    return run


def _sets(width: int):
    def run(batches):
        for batch in batches:
            # Another text of the same doc_id has another node.
            nodes = batch.column(0).to_pylist()
            sets = [shingle_set(t.as_py(), width) for t in batch.column(1)]
            own = [(n, s.tobytes()) for n, s in zip(nodes, sets) if len(s) and _signed([_node(s)])[0] == n]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in own], pa.int64()),
                                              pa.array([s for _, s in own], pa.binary())], names=["node", "shingles"])
    return run


def _linked(percent: int):
    """Pairs whose sets are similar enough."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(np.array(keep, bool))
    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes, and the shingles left from a common one on, allow a link."""
    n, m = F.col(f"{a}.size"), F.col(f"{b}.size")
    left = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    return (left * (100 + percent) >= (n + m) * percent) & (
        F.least(n, m) * 100 >= F.greatest(n, m) * percent)


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int,
              percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of nodes that are linked, by their sets made anew from texts."""
    pairs = stored(pairs, "shingle-pairs")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = docs.join(ends.join(nodes, "node").select("node", "doc_id"), "doc_id")
    sets = stored(texts.select("node", "text").mapInArrow(
        _sets(width), "node long, shingles binary"), "shingle-sets")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
            .mapInArrow(_linked(percent), "a long, b long"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, frequent: int = FREQUENT) -> DataFrame:
    """Size of the shingle set and group of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable by links. A null or wordless text has no shingles and no links. A null doc_id
    is returned with the group of its text, or null, and never names a group. Repeated rows come
    back as often as they are given. Extra columns are ignored; an empty table gives an empty result.
    ``frequent`` sets which shingles count as very common; it has no influence on the result.
    """
    return _groups(docs, width, percent, frequent).drop("text_key")


def _groups(docs: DataFrame, width: int, percent: int, frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``similar_groups`` with ``text_key``, a hash of the text."""
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    survey = stored(docs.mapInArrow(
        _survey(width), "doc_id long, text_key long, node long, size long, cell boolean"), "shingle-survey")
    members = survey.where("not cell")
    nodes = stored(members.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size")), "shingle-nodes")

    counts = np.zeros(CELLS, np.int64)
    for cell, n in survey.where("cell").groupBy("node").agg(F.sum("size")).toPandas().to_numpy():
        counts[cell] = n
    small_sizes = nodes.where(F.col("size") <= 2 * MOST_SMALL).groupBy("size").count()
    small = boundary({r[0]: r[1] for r in small_sizes.collect()}, percent)
    total, rough = int(counts.sum()), spark.sparkContext.broadcast(counts)
    frequent = max(frequent, 8 * total // CELLS)
    occurrences = docs.select("text").mapInArrow(
        _occurrences(width, percent, small, rough, frequent, total // COUNTED + 1),
        "range int, nodes binary, sizes binary, common binary, numbers binary, hashes binary")
    shared_ones = occurrences.groupBy("range").applyInArrow(
        _shared, "key long, node long, size int, common int, members int")
    index = _rarest(shared_ones, percent).unionByName(docs.select("text").mapInArrow(
        _index(width, percent, small, rough, frequent), "key long, node long, size int, place int"))

    shared = Window.partitionBy("key")
    lists = (index.repartition("key").dropDuplicates(["key", "node"])
             .withColumn("members", F.count(F.lit(1)).over(shared))
             .withColumn("head", F.min(F.struct("place", "size", "node")).over(shared))
             .where("members > 1"))
    lists = stored(lists.drop("members"), "shingle-lists")
    # A common subset is a link if it is as large as the two sizes ask for.
    linked = lists.where((F.col("place") < 0) & (F.col("node") != F.col("head.node")) & (
        -F.col("place") * (100 + percent) >= (F.col("size") + F.col("head.size")) * percent))
    links = [linked.select(F.col("node").alias("a"), F.col("head.node").alias("b"))]

    entries = lists.where("place >= 0")
    to_head = (entries.alias("e").where(_may_link("e", "e.head", percent))
               .where("node <> head.node")
               .select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct())
    near_head = stored(_verified(docs, nodes, to_head, width, percent), "shingle-links")
    links.append(near_head)

    strays = entries.where("node <> head.node").join(
        near_head, (F.col("node") == F.col("a")) & (F.col("head.node") == F.col("b")), "left_anti")
    others = ((F.col("s.key") == F.col("o.key")) & (F.col("s.node") != F.col("o.node"))
              & (F.col("o.node") != F.col("s.head.node")) & _may_link("s", "o", percent))
    pairs = strays.alias("s").join(entries.alias("o"), others).select(
        F.least("s.node", "o.node").alias("a"), F.greatest("s.node", "o.node").alias("b")).distinct()
    links.append(_verified(docs, nodes, pairs, width, percent))

    found = stored(connected_components(links[0].unionByName(links[1]).unionByName(links[2])), "shingle-components")
    names = (found.join(nodes, F.col("id") == F.col("node")).groupBy("component")
             .agg(F.min("doc_id").alias("component_id")))
    found = found.join(names, "component").select(F.col("id").alias("node"), "component_id")
    groups = nodes.join(found, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return members.alias("m").join(groups.alias("g"), "node", "left").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the rows that are similar to one with a smaller doc_id of their group.

    A doc_id with several texts is judged text by text. Rows that repeat doc_id and text share one verdict, and
    rows without a doc_id stay. Columns of any name keep their values.
    """
    drop = _groups(docs, width, percent).where("component_id <> doc_id").select("doc_id", "text_key").distinct()
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    return docs.select(F.struct("*").alias("row")).join(drop, same, "left_anti").select("row.*")
