"""Column expressions for page requests: raw URL query parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.text import ASCII_WS

# A page number: optional sign, then ASCII digits.
PAGE_NUMBER = "\\A[+-]?[0-9]+\\z"


def first_param(query_string: Column, name: str) -> Column:
    """Raw value of the first parameter named exactly ``name``.

    Parameters are split at ``&`` and name from value at the first ``=``; a
    parameter with no ``=`` has the empty value.  Nothing is decoded or
    trimmed.  Null when no parameter has that name.
    """
    params = F.split(query_string, "&", -1)
    named = F.filter(params, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = F.try_element_at(named, F.lit(1))
    eq = F.instr(first, "=")
    return F.when(first.isNotNull(),
                  F.when(eq > 0, first.substr(eq + 1, F.length(first))).otherwise(F.lit("")))


def page_number(raw: Column) -> Column:
    """The page a raw ``pageindex`` value asks for, as a bigint.

    Missing or empty means 1; an optional sign and digits (ASCII white space
    trimmed) give their value, raised to 1 when below it; anything else is
    null and the request is answered with nothing.  A page number too large
    for any list (over 2**62) is null too: it lies past the end.
    """
    trimmed = F.regexp_replace(raw, f"\\A{ASCII_WS}+|{ASCII_WS}+\\z", "")
    value = trimmed.try_cast("decimal(38,0)")
    numeric = trimmed.rlike(PAGE_NUMBER)
    negative = trimmed.startswith("-")
    return (F.when(raw.isNull() | (raw == ""), F.lit(1).cast("bigint"))
            .when(numeric & value.isNull() & negative, F.lit(1).cast("bigint"))
            .when(numeric & (value < 1), F.lit(1).cast("bigint"))
            .when(numeric & (value <= F.lit(2 ** 62)), value.cast("bigint")))
