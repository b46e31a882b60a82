"""Display-text expressions for reports: right alignment, money and percent labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad(c: Column, width: int, suffix: str = "") -> Column:
    """Right-align ``c`` to at least ``width`` characters, then append ``suffix``.

    A NULL prints as spaces; a longer value is kept whole, never cut.
    """
    template = f"%{width}s" + suffix.replace("%", "%%")
    return F.format_string(template, F.coalesce(c.cast("string"), F.lit("")))


def percent_label(rate: Column) -> Column:
    """``12.50`` -> ``12.50 %``; NULL stays NULL. ``rate`` should be a two-place decimal."""
    return F.concat(rate.cast("string"), F.lit(" %"))


def money_label(amount: Column) -> Column:
    """``12.50`` -> ``$12.50``; NULL stays NULL. No thousands separator."""
    return F.concat(F.lit("$"), amount.cast("string"))


def initial(c: Column) -> Column:
    """First character of a code (``C85`` -> ``C``); NULL for NULL or empty text."""
    return F.when(F.length(c) > 0, F.substring(c, 1, 1))
