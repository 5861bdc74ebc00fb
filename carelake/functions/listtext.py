"""Reading printed lists back as typed arrays.

Tables exported as text (CSV, spreadsheets) hold list columns as printed
lists: ``['a', "b's"]`` for strings, ``[1.0, 2.5, nan]`` or numpy's
``[1.  2.5 nan]`` (space separated, wrapped over several lines) for numbers.
These expressions turn such cells back into arrays inside Spark's generated
code, without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Element texts that stand for a missing value and are skipped.
MISSING_MARKERS = ["", "nan", "NaN", "None", "null", "NULL", "NA"]

#: One quoted element, single- or double-quoted (quotes of the other kind allowed inside).
QUOTED_ELEMENT = r"""'[^']*'|"[^"]*\""""


def parse_string_list(text: Column) -> Column:
    """array<string> of the quoted elements of a printed list; NULL cell -> NULL.

    Unquoted elements (``nan``, ``None``: missing values) are skipped.
    """
    quoted = F.regexp_extract_all(F.regexp_replace(text, r"[\r\n]+", ""), F.lit(QUOTED_ELEMENT), 0)
    return F.transform(quoted, lambda q: F.substring(q, 2, F.length(q) - 2))


def parse_number_list(text: Column, element_type: str = "double") -> Column:
    """array of numbers of a printed list (comma or space separated).

    Line breaks, brackets and missing markers are skipped; any other token
    that is not a number becomes NULL in its place, so bad cells stay visible.
    """
    body = F.regexp_replace(text, r"[\[\]\r\n]", " ")
    tokens = F.filter(F.split(F.trim(body), r"[\s,]+"), lambda t: ~t.isin(MISSING_MARKERS))
    return F.transform(tokens, lambda t: t.try_cast(element_type))
