"""Relational helpers that compose several Spark operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import saved


def present(df: DataFrame, cols, floating=()) -> DataFrame:
    """Rows where every column of ``cols`` is present; NaN in ``floating`` counts as missing."""
    cond = [F.col(c).isNotNull() & (~F.isnan(c) if c in floating else F.lit(True)) for c in cols]
    return df.where(reduce(lambda a, b: a & b, cond))


def split_arms(df: DataFrame, arm: str, values=(0, 1)) -> list[DataFrame]:
    """One frame per arm value, without the arm column."""
    return [df.where(F.col(arm) == v).drop(arm) for v in values]


def label_period(d: Column, cutoff: str, before: str = "pre", after: str = "test") -> Column:
    """``before`` when ``d < cutoff``, ``after`` when ``d >= cutoff``, NULL for a NULL date."""
    c = F.lit(cutoff).cast("date")
    return F.when(d < c, F.lit(before)).when(d >= c, F.lit(after))


def merge_all(dfs: list[DataFrame], on: list[list[str]] | list[str]) -> DataFrame:
    """Full outer merge of several tables, folded left to right, join keys coalesced.

    ``on`` is either one key list shared by every step, or one key list per step. Keys are
    equi-join keys; NULL keys do not match, so callers remove or parse them first.

    A later filter may leave one side of the merge optional. Both sides are sorted and merged even then: a table that
    is small as a file can be far too large to broadcast.
    """
    steps = on if on and isinstance(on[0], (list, tuple)) else [on] * (len(dfs) - 1)
    out = dfs[0]
    for right, keys in zip(dfs[1:], steps):
        l, r = out.alias("l"), right.alias("r")
        cond = reduce(lambda a, b: a & b, [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys])
        joined = l.join(r.hint("merge"), cond, "full")
        key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys]
        rest = ([F.col(f"l.{c}") for c in out.columns if c not in keys]
                + [F.col(f"r.{c}") for c in right.columns if c not in keys])
        out = joined.select(*key_cols, *rest)
    return out


def merge_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer merge on all columns that two tables share; a NULL key matches a NULL key.

    The shared columns come first, then those of ``left`` and of ``right``, NULL where a row has no match. Keys
    with very many rows, such as NULL, are spread over several tasks.
    """
    keys = [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError(f"no common column in {left.columns} and {right.columns}")
    return merge_outer(left, right, keys)


#: Groups into which keys are hashed to find those with very many rows.
_KEY_GROUPS = 1 << 16


def _heavy_keys(left: DataFrame, right: DataFrame, keys: list[str], most: int | None) -> tuple[DataFrame | None, int]:
    """Keys with more than ``most`` rows in a table, with their rows in each (``_n0``, ``_n1``), and ``most``.

    A first pass counts rows in a fixed number of groups of keys; only keys of large groups are counted by themselves.
    Without ``most`` it is a quarter of what each shuffle task gets on average, so there are few such keys.
    """
    spark = left.sparkSession
    group = F.pmod(F.xxhash64(*[f"`{k}`" for k in keys]), F.lit(_KEY_GROUPS))
    sides = [df.select(*[f"`{k}`" for k in keys], group.alias("_group"), F.lit(i).alias("_side"))
             for i, df in enumerate((left, right))]
    rows = sides[0].unionByName(sides[1])
    counts = rows.groupBy("_group", "_side").count().collect()
    if most is None:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        most = max(100_000, sum(r["count"] for r in counts) // (4 * tasks))
    large = sorted({r["_group"] for r in counts if r["count"] > most})
    if not large:
        return None, most
    per_key = rows.where(F.col("_group").isin(large)).groupBy(*keys).agg(
        *[F.count_if(F.col("_side") == i).alias(f"_n{i}") for i in (0, 1)])
    return saved(per_key.where(F.greatest("_n0", "_n1") > most)), most


def merge_outer(left: DataFrame, right: DataFrame, keys: list[str], most: int | None = None) -> DataFrame:
    """Full outer merge on ``keys``, a NULL key matching a NULL key, that no single key can slow down.

    Keys with very many rows (``_heavy_keys``) are joined apart from the others: the rows of each side are dealt
    into slices of about ``most`` rows, and every pair of slices meets in a task of its own. The keys come first,
    then the other columns of ``left`` and of ``right``.
    """
    others = [[c for c in df.columns if c not in keys] for df in (left, right)]

    def same(a: str, b: str, names) -> Column:
        return reduce(lambda x, y: x & y, [F.col(f"{a}.`{k}`").eqNullSafe(F.col(f"{b}.`{k}`")) for k in names])

    def joined(l: DataFrame, r: DataFrame, how: str, more: tuple = ()) -> DataFrame:
        r = r.alias("r").hint("merge") if how == "full" else r.alias("r")  # as in merge_all
        return l.alias("l").join(r, same("l", "r", [*keys, *more]), how).select(
            *[F.coalesce(F.col(f"l.`{k}`"), F.col(f"r.`{k}`")).alias(k) for k in keys],
            *[F.col(f"l.`{c}`") for c in others[0]], *[F.col(f"r.`{c}`") for c in others[1]])

    heavy, most = _heavy_keys(left, right, keys, most)
    if heavy is None:
        return joined(left, right, "full")
    out = joined(*[df.alias("t").join(heavy.alias("h"), same("t", "h", keys), "left_anti") for df in (left, right)],
                 "full")
    parts = []
    for side, df in enumerate((left, right)):
        rows = df.alias("t").join(heavy.alias("h"), same("t", "h", keys)).select(
            "t.*", *[F.ceil(F.col(f"h._n{i}") / most).alias(f"_slices{i}") for i in (0, 1)])
        own, other = f"_slices{side}", f"_slices{1 - side}"
        alone = rows.where(F.col(other) == 0).select(*df.columns)
        out = out.unionByName(joined(alone, right.limit(0), "left") if side == 0 else
                              joined(left.limit(0), alone, "right"))
        parts.append(rows.where(F.col(other) > 0).withColumn(
            f"_slice{side}", F.pmod(F.monotonically_increasing_id(), F.col(own))).withColumn(
            f"_slice{1 - side}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))
    return out.unionByName(joined(*parts, "inner", ("_slice0", "_slice1")))


def attach(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Place the columns of ``other`` beside ``df`` by the row key ``key``, never by position."""
    return df.join(other, key, "left")


def group_means(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Means of ``cols`` per group over complete rows (a row missing any of them is dropped)."""
    return (present(df, cols).groupBy(*keys)
            .agg(*[F.avg(c).alias(c) for c in cols]))


def size_histogram(df: DataFrame, key: str, size_name: str = "size",
                   count_name: str = "groups") -> DataFrame:
    """How many groups of ``key`` have each size (NULL keys are not a group)."""
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(size_name))
    return sizes.groupBy(size_name).agg(F.count(F.lit(1)).alias(count_name))


def append_total(detail: DataFrame, sums: list[str], fill: dict[str, Column]) -> DataFrame:
    """Append one total row: the sums of ``sums`` over the detail rows, other columns from ``fill``.

    An empty detail gives a total row of NULL sums, as an SQL aggregate without GROUP BY does.
    """
    total = detail.agg(*[F.sum(c).alias(c) for c in sums])
    total = total.select(*[
        (F.col(c) if c in sums else fill.get(c, F.lit(None))).cast(detail.schema[c].dataType).alias(c)
        for c in detail.columns])
    return detail.unionByName(total)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Number the rows of an ordered result from 1, without gathering it in one task.

    Rows are range-partitioned on the order, sorted within each partition, numbered there and written
    once to the shared checkpoint folder. Sizes and rows are both read from that copy, so they always agree. A
    row's number is its place in its partition plus the sizes of the partitions before it; those sizes
    are at most ``partitions`` rows. The result keeps its partitions, so ``sortWithinPartitions(name)``
    puts it in order. Rows tied on every order key are numbered in an arbitrary order.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = saved(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("int"))
            .drop("_pid", "_mid", "_off"))


def with_short_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a result that cannot be long, such as one row a month, by one window."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
