"""Declared-constraint checks and quarantine.

Spark's readers ignore NOT NULL and primary keys, so a load runs these checks as Spark
aggregates, each in one shuffle keyed by the primary key with map-side partial aggregation: a
key repeated on many rows is combined in every map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import saved

VIOLATIONS_SCHEMA = ("table_name string, column_name string, rule string, "
                     "violations bigint, passed boolean")


def violations(df: DataFrame, table_name: str, key: str,
               not_null: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Count NOT NULL and primary-key violations in raw rows.

    One row per rule: ``not_null`` for each column of ``not_null`` (rows where it is NULL),
    ``null_key`` (rows with a NULL key) and ``duplicate_key`` (distinct non-NULL keys found on
    two or more rows, identical or not). Keys compare as exact text.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(not_null)],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).cast("long").alias(f"nn_{i}")
          for i in range(len(not_null))],
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0))
         .cast("long").alias("null_key"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).cast("long")
         .alias("duplicate_key"),
    )
    entries = [(c, "not_null", f"nn_{i}") for i, c in enumerate(not_null)]
    entries += [(key, "null_key", "null_key"), (key, "duplicate_key", "duplicate_key")]
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(v).alias("violations"))
        for c, rule, v in entries]))
    return (totals.select(rows.alias("r"))
            .select(F.lit(table_name).alias("table_name"), "r.column_name", "r.rule",
                    "r.violations", (F.col("r.violations") == 0).alias("passed")))


def require_clean(checks: DataFrame) -> None:
    """Raise when any rule in a ``violations`` table failed (an action on a tiny table)."""
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}"
                           for r in failed)
        raise ValueError(f"constraint check failed: {detail}")


def _same_row(cols: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"_lo.{c}").eqNullSafe(F.col(f"_hi.{c}")) for c in cols], F.lit(True))


def accept_unique(df: DataFrame, key: str,
                  not_null: list[str] | tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into accepted rows and quarantined rows.

    Rows with a NULL key or a NULL in ``not_null`` are rejected; exact repeats count once;
    every row of a key still found with two different contents is rejected. Accepted rows are
    unique by ``key``, values unchanged. Quarantined rows carry the ``rule`` they broke.

    A key's rows are compared through the smallest and the largest whole row per key: equal
    means one version. Both are combined in each map task before the single shuffle by key, so a
    key, or a group of identical copies, holding a large share of the rows reaches the shuffle as
    one row per task.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    required = [key] + [c for c in not_null if c != key]
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    clean = df.where(ok)
    row = F.struct(*others) if others else F.struct(F.lit(1).alias("_one"))
    per_key = clean.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = _same_row(others)
    accepted = (per_key.where(same)
                .select(key, *[F.col(f"_lo.{c}").alias(c) for c in others])
                .select(*cols))
    conflicting = per_key.where(~same).select(key)
    rule = F.when(F.col(key).isNull(), F.lit("null_key"))
    for c in not_null:
        if c != key:
            rule = rule.when(F.col(c).isNull(), F.lit("not_null"))
    rejected_nulls = df.where(~ok).withColumn("rule", rule)
    rejected_dups = (clean.join(conflicting, key, "left_semi").select(*cols)
                     .withColumn("rule", F.lit("duplicate_key")))
    return accepted, rejected_nulls.unionByName(rejected_dups)


def accept_unique_in_two_passes(df: DataFrame, key: str, not_null: list[str] | tuple[str, ...] = (),
                                small: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """The result of ``accept_unique`` for tables in which few keys repeat.

    A first pass counts the rows of each key, in buffers of fixed width, and writes the keys found twice or more. Only
    their rows are compared whole; all others pass without a sort. Up to ``small`` repeated keys are sent to all tasks,
    more are looked up in hash tables of their own partition.
    """
    required = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in {key, *not_null}])
    repeated = saved(df.where(required).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                     .where("_rows > 1").select(key))
    repeated = F.broadcast(repeated) if repeated.count() <= small else repeated.hint("shuffle_hash")
    accepted, rejected = accept_unique(
        df.where(~required).unionByName(df.where(required).join(repeated, key, "left_semi")), key, not_null)
    single = df.where(required).join(repeated, key, "left_anti")
    return single.select(*df.columns).unionByName(accepted), rejected
