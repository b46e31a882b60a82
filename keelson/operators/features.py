"""Feature columns: indicators, bins, one-hot dummies with a named baseline, interactions.

All are native column expressions. Levels of a one-hot encoding are fixed once (given, or
learned from a bounded distinct scan) and reused on scoring data, so both get the same columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import MONTH_NAMES, WEEKDAY_NAMES, initial


def indicator(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 otherwise (a NULL condition gives 0)."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def month_dummies(d: Column, months=(1, 2, 3)) -> dict[str, Column]:
    """One 0/1 column per calendar month number, named in lower case (``february``)."""
    return {MONTH_NAMES[m - 1].lower(): indicator(F.month(d) == m) for m in months}


def weekday_dummies(d: Column, days=("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                     "Saturday")) -> dict[str, Column]:
    """One 0/1 column per weekday; weekdays left out form the baseline (Sunday by default)."""
    return {w.lower(): indicator(F.dayofweek(d) == (WEEKDAY_NAMES.index(w) + 1) % 7 + 1)
            for w in days}


def all_zero(cols: list[str]) -> Column:
    """1 when every count in ``cols`` is 0 (for example, travelling alone)."""
    return indicator(reduce(lambda a, b: a & b, [F.col(c) == 0 for c in cols]))


def bin_label(x: Column, edges: list[float], labels: list[str]) -> Column:
    """Label by exclusive upper bounds: ``labels[i]`` when ``x < edges[i]``; the last label above.

    NULL and NaN give NULL. ``len(labels) == len(edges) + 1``.
    """
    out = None
    for edge, label in zip(edges, labels):
        out = (F.when(x < edge, F.lit(label)) if out is None
               else out.when(x < edge, F.lit(label)))
    out = out.otherwise(F.lit(labels[-1]))
    return F.when(x.isNotNull() & ~F.isnan(x), out)


def learn_levels(df: DataFrame, columns: dict[str, Column]) -> dict[str, list[str]]:
    """The distinct texts of each of ``columns`` in the rows of ``df``, sorted, found in one pass; NULL is none."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), c.cast("string").alias("level"))
                                for name, c in columns.items()]))
    found = df.select(pairs.alias("p")).select("p.*").where("level IS NOT NULL").distinct().collect()
    return {name: sorted(r["level"] for r in found if r["name"] == name) for name in columns}


def one_hot(c: Column, levels: list[str] | None = None, baseline: str | None = None,
            prefix: str = "", df: DataFrame | None = None) -> dict[str, Column]:
    """0/1 columns for ``levels`` except ``baseline``; any other value (or NULL) is all zeros.

    With ``levels=None`` they are learned from ``df``, the training rows. The columns can then be used on other rows,
    where unseen levels give zeros.
    """
    if levels is None:
        levels = learn_levels(df, {"level": c})["level"]
    return {f"{prefix}{lvl}".lower(): indicator(c == F.lit(lvl))
            for lvl in levels if lvl != baseline}


def interaction(a: Column, b: Column) -> Column:
    """0/1 product of two conditions (a plain AND; NULL counts as false)."""
    return indicator(a & b)


def cabin_type(cabin: Column) -> Column:
    """The deck letter: the first character of a cabin code."""
    return initial(cabin)


def design_vector(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    """Assemble design columns into one MLlib vector column, for use with ``pyspark.ml`` models.

    Rows with a missing (NULL or NaN) feature are skipped, as the fits in this library do.
    """
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol=output,
                           handleInvalid="skip").transform(df)
