"""Strict string-to-number casts that return null on invalid input, and helpers for rendering constants as SQL."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept strings such as "NaN", "1d" and "0x1p3".
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"


def _cast_if_matches(column: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        column.rlike(rf"\A *{pattern} *\z"), F.trim(column).try_cast(data_type)
    )


def to_integer(column: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, ignoring surrounding spaces."""
    return _cast_if_matches(column, _INTEGER, "int")


def to_double(column: Column, exponent: bool = True) -> Column:
    """Parse a number with an optional sign, decimal point and (if enabled) exponent, ignoring surrounding spaces."""
    return _cast_if_matches(
        column, _DECIMAL + (_EXPONENT if exponent else ""), "double"
    )


def sql_literal(value: str | int | Sequence) -> str:
    """Render a value as a SQL literal. One long `expr` needs far fewer JVM calls than chained Column operations."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return (
        f"array({', '.join(map(sql_literal, value))})"
        if isinstance(value, Sequence)
        else str(operator.index(value))
    )


def sql_case(key_expr: str, mapping: Mapping, default: str = "null") -> str:
    """Build a SQL CASE expression that looks up `key_expr` in a small mapping."""
    branches = " ".join(
        f"when {sql_literal(key)} then {sql_literal(value)}"
        for key, value in mapping.items()
    )
    return f"case {key_expr} {branches} else {default} end" if mapping else default


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
