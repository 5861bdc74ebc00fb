"""Lossless text cells: every value as a piece of JSON.

CSV can't tell NULL from empty text and has no lists. As JSON, NULL is ``null``, empty text is ``""`` and a list of
structs is an array of objects. Line breaks are escaped, so each record stays on one line and large files can be read
in parts. Numbers are written with as many digits as it takes to read the same number back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How such cells are quoted in CSV files: quotes are doubled, backslashes mean nothing.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def to_cell(value: Column) -> Column:
    """JSON text of a value of any type."""
    listed = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def from_cell(cell: Column, sql_type: str) -> Column:
    """The value of type ``sql_type`` that :func:`to_cell` was given."""
    return F.from_json(F.concat(F.lit("["), cell, F.lit("]")), f"array<{sql_type}>", {"allowNonNumericNumbers": "true"})[0]
