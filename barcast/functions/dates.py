"""Parsing the date text of delivered bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts a delivered date may take, with the pattern that recognises each one.
DATE_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
)


def strip_space(c: Column) -> Column:
    """Removes leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_date_text(c: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """DATE parsed from text in one of ``layouts``; NULL for anything else.

    Each layout is tried only on text of exactly its shape, and parsing is
    strict, so impossible dates such as 2019-02-30 or month 13 give NULL. A
    time of day is dropped, keeping the date.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = strip_space(c)
    parsed = [
        F.when(t.rlike(shape), F.to_date(F.try_to_timestamp(t, F.lit(fmt))))
        for shape, fmt in layouts
    ]
    return F.coalesce(*parsed)
