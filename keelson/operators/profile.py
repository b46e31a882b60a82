"""Column profiles, exact and approximate quantiles, value counts and count tables.

Exact quantiles never gather a column in one task. A sketch tells between which values each wanted rank lies;
only the values there are counted one by one, and running counts over ranges of them give the exact value.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import saved

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)
#: A sketch marks every thousandth of a column's values, each within a tenth of that distance.
MARKS = 1000


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _FLOATING)


def missing(df: DataFrame, c: str):
    """NULL, or NaN in a floating column."""
    m = F.col(c).isNull()
    return (m | F.isnan(c)) if _is_floating(df, c) else m


def info(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type name, non-missing count; plus the row count."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(~missing(df, c)).alias(f"_nm{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nm{i}").cast("long").alias("non_missing"))
               for i, c in enumerate(df.columns)]
    return (agg.select(F.explode(F.array(*entries)).alias("e"), "_rows")
            .select("e.*", F.col("_rows").cast("long").alias("row_count")))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in order."""
    return [f.name for f in df.schema if isinstance(f.dataType, _NUMERIC)]


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value)`` rows of the non-missing values of ``cols``, as doubles."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols]))
    return (df.select(stacked.alias("s")).select("s.*")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def _marks() -> Column:
    return F.percentile_approx("value", [k / MARKS for k in range(MARKS + 1)], 10 * MARKS).alias("marks")


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), _marks())


def brackets(ranks: set[int], n: int, marks: list[float]) -> list[tuple[float, float]]:
    """Separate ranges of values, in order, in which a sketch of ``n`` values places the ``ranks``."""
    out: list[tuple[float, float]] = []
    for k in sorted(ranks):
        below, above = math.floor(k * MARKS / n) - 1, math.ceil((k + 1) * MARKS / n) + 1
        low = marks[below] if below >= 0 else -math.inf
        high = marks[above] if above <= MARKS else math.inf
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def counted_within(values: DataFrame, ranges: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """How often each value inside the ``ranges`` of its column occurs.

    ``passed`` is the number of ranges below a value. All values between two ranges are one row with a NULL value,
    which comes before those of the next range; so running counts in this order are ranks in the whole column.
    """
    known = values.sparkSession.createDataFrame(
        list(ranges.items()), "column_name string, ranges array<struct<low:double,high:double>>")
    value = F.col("value")
    passed = F.size(F.filter("ranges", lambda r: r["high"] < value))
    inside = F.exists("ranges", lambda r: value.between(r["low"], r["high"]))
    return (values.join(F.broadcast(known), "column_name")
            .select("column_name", passed.alias("passed"), F.when(inside, value).alias("value"))
            .groupBy("column_name", "passed", "value").agg(F.count(F.lit(1)).alias("n")))


def _at_ranks(values: DataFrame, wanted: dict[str, set[int]], ranges: dict) -> dict:
    """The values at the ``wanted`` ranks, as far as they lie in the ``ranges``."""
    spark = values.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["passed", "value"]
    counts = saved(counted_within(values, ranges).repartitionByRange(n, "column_name", *order)
                   .withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("column_name").orderBy("range")
    ranks = spark.createDataFrame([(c, sorted(ks)) for c, ks in wanted.items()],
                                  "column_name string, ranks array<bigint>")

    def within(end: str, size: str):
        return F.filter("ranks", lambda r: (r < F.col(end)) & (r >= F.col(end) - F.col(size)))

    parts = (counts.groupBy("column_name", "range").agg(F.sum("n").alias("size"))
             .withColumn("end", F.sum("size").over(before)).join(F.broadcast(ranks), "column_name")
             .withColumn("ranks", within("end", "size")).where(F.size("ranks") > 0))
    inside = Window.partitionBy("column_name", "range").orderBy(*order)
    found = (counts.join(F.broadcast(parts), ["column_name", "range"])
             .withColumn("upto", F.col("end") - F.col("size") + F.sum("n").over(inside))
             .where(F.col("value").isNotNull())
             .select("column_name", "value", F.explode(within("upto", "n")).alias("rank")))
    return {(r.column_name, r["rank"]): r.value for r in found.collect()}


def exact_order_statistics(values: DataFrame, wanted: dict[str, set[int]],
                           sketches: dict | None = None) -> dict:
    """The ``k``-th smallest value (0-based) per ``(column_name, k)`` of ``wanted``.

    ``sketches`` has ``count`` and ``marks`` of each column, where they are known already. Ranks come from exact counts,
    so a sketch that is off costs a second pass over its column and never a wrong value.
    """
    if sketches is None:
        sketches = {r.column_name: r for r in values.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("count"), _marks()).collect()}
    found = _at_ranks(values, wanted, {c: brackets(ks, sketches[c]["count"], sketches[c]["marks"])
                                       for c, ks in wanted.items()})
    missed = {c: left for c, ks in wanted.items() if (left := {k for k in ks if (c, k) not in found})}
    if missed:
        found |= _at_ranks(values, missed, {c: [(-math.inf, math.inf)] for c in missed})
    return found


def _interpolated(stats: dict, column: str, n: int, p: float):
    if n == 0:
        return None
    h = (n - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    a, b = stats[(column, lo)], stats[(column, hi)]
    return a + (h - lo) * (b - a)


def describe(df: DataFrame, cols: list[str] | None = None,
             probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, interpolated quartiles, max.

    Quartiles interpolate linearly between order statistics at ``(count - 1) * p``.
    """
    cols = cols or numeric_columns(df)
    values = long_values(df, cols)
    moments = {r.column_name: r for r in _moments(values).collect()}
    wanted = {}
    for c in cols:
        n = moments[c]["count"] if c in moments else 0
        if n:
            wanted[c] = {f(((n - 1) * p)) for p in probs for f in (math.floor, math.ceil)}
    stats = exact_order_statistics(values, wanted, moments) if wanted else {}
    rows = []
    for c in cols:
        m = moments.get(c)
        n = m["count"] if m else 0
        qs = [_interpolated(stats, c, n, p) for p in probs]
        rows.append((c, n, m["mean"] if m else None, m["std"] if m else None,
                     m["min"] if m else None, *qs, m["max"] if m else None))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, "
              "q25 double, median double, q75 double, max double")


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """For each group of ``keys`` the number ``n`` of its values and their exact ``quantiles``, an array like ``probs``.

    Quantiles interpolate as in ``describe``. NULL values don't count; NULL is a key like any other. A group of any size
    is spread over many tasks: distinct values are counted in order, and only ranges that hold a wanted rank are
    looked at value by value.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = saved(df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value"))
                   .agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(n, *keys, "_value")
                   .withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    heights = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]
    wanted = F.array_distinct(F.array(*[f(h) for h in heights for f in (F.floor, F.ceil)]))

    def within(end: str, size: str):
        return F.filter("_ranks", lambda r: (r < F.col(end)) & (r >= F.col(end) - F.col(size)))

    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
              .withColumn("_end", F.sum("_size").over(group.orderBy("_range")))
              .withColumn("_total", F.sum("_size").over(group)).withColumn("_ranks", wanted)
              .withColumn("_ranks", within("_end", "_size")).where(F.size("_ranks") > 0))
    same = reduce(lambda a, b: a & b, [F.col(f"c.`{k}`").eqNullSafe(F.col(f"r.`{k}`")) for k in keys],
                  F.col("c._range") == F.col("r._range"))
    rows = counts.alias("c").join(ranges.alias("r"), same).select("c.*", "_size", "_end", "_total", "_ranks")
    upto = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    found = (rows.withColumn("_upto", F.col("_end") - F.col("_size") + upto)
             .select(*keys, "_total", "_value", F.explode(within("_upto", "_n")).alias("_rank"))
             .groupBy(*keys, "_total").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at")))

    def quantile(h):
        low, high = (F.element_at("_at", f(h)) for f in (F.floor, F.ceil))
        return F.when(low == high, low).otherwise(low + (h - F.floor(h)) * (high - low))

    return found.select(*keys, F.col("_total").alias("n"), F.array(*[quantile(h) for h in heights]).alias("quantiles"))


def describe_approx(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As ``describe``, with quartiles from a bounded quantile sketch (rank error ~1/accuracy)."""
    cols = cols or numeric_columns(df)
    values = long_values(df, cols)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    per = values.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), q.alias("q"),
        F.max("value").alias("max"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _pos int")
    return (names.join(per, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max", "_pos")
            .orderBy("_pos").drop("_pos"))


def missing_by(df: DataFrame, col: str, by: str, name: str = "num_missing") -> DataFrame:
    """Rows lacking ``col`` (NULL only), counted per value of ``by``."""
    return (df.where(F.col(col).isNull()).groupBy(by)
            .agg(F.count(F.lit(1)).cast("long").alias(name)).orderBy(by))


def value_counts(df: DataFrame, c, name: str = "num_rows", label: str = "value") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first, ties by value."""
    col = F.col(c) if isinstance(c, str) else c
    return (df.select(col.alias(label)).where(F.col(label).isNotNull())
            .groupBy(label).agg(F.count(F.lit(1)).cast("long").alias(name))
            .orderBy(F.col(name).desc(), F.col(label).asc()))


def level_counts(df: DataFrame, attributes: dict, hue: str) -> DataFrame:
    """Rows per (attribute, level text, hue value) for several attributes in one pass."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute"), expr.cast("string").alias("level"))
        for name, expr in attributes.items()]))
    return (df.select(stacked.alias("a"), F.col(hue))
            .select("a.*", hue)
            .groupBy("attribute", "level", hue)
            .agg(F.count(F.lit(1)).cast("long").alias("num_rows")))


def crosstab(df: DataFrame, x: str, hue: str, hue_levels: list) -> DataFrame:
    """Wide count table: one row per level of ``x``, one column per level of ``hue``."""
    return df.groupBy(x).pivot(hue, hue_levels).count().orderBy(x)


def missing_cells(df: DataFrame) -> DataFrame:
    """Number of missing cells (NULL, or NaN in floating columns) in the whole table."""
    total = reduce(lambda a, b: a + b, [missing(df, c).cast("long") for c in df.columns])
    return df.agg(F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("missing_cells"))
