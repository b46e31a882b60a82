"""Date expressions: names, numbers, strict parsing and day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_name(d: Column) -> Column:
    """Full English month name, unpadded (``September``)."""
    return F.date_format(d, "MMMM")


def month_number(d: Column) -> Column:
    """Calendar month 1-12, ignoring the year."""
    return F.month(d)


def year_month(d: Column) -> Column:
    """Calendar month with its year as one sortable integer ``yyyy * 100 + mm``."""
    return F.year(d) * 100 + F.month(d)


def month_name_of_number(m: Column) -> Column:
    """Full English name of a month number 1-12 (NULL otherwise)."""
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), m.cast("int"))


def weekday_name(d: Column) -> Column:
    """Full English weekday name (``Monday``)."""
    return F.date_format(d, "EEEE")


def parse_iso_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` text; anything else, or an impossible day, is NULL.

    The shape test rejects ``2014-1-7``, ``20140115`` and ``03/05/2014``; ``try_to_date``
    rejects ``2014-02-30`` without failing the query.
    """
    shaped = (F.length(text) == 10) & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start)
