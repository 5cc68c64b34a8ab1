"""Helpers for naming columns and building expressions over very wide DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def quoted(name: str) -> str:
    """Quote a column name for SQL. Generated names can contain minus signs, dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def array_of(column_names: Iterable[str]) -> Column:
    """Combine the named columns into one array, preserving nulls."""
    return F.expr(f"array({', '.join(map(quoted, column_names))})")


def without_codegen(expression: str) -> str:
    """Wrap a SQL expression in a no-op that excludes its projection from whole-stage code generation.

    Whole-stage codegen fuses several dozen columns into one method that the JVM takes a minute to compile, or
    refuses to. Spark does not fuse a projection containing a higher-order function and generates small methods instead.
    """
    return f"aggregate(array(), {expression}, (unchanged, nothing) -> unchanged)"


def alias_expressions(named_exprs: Iterable[tuple[str, str]]) -> list[str]:
    """Build a wide projection from (SQL expression, column name) pairs, bypassing whole-stage codegen."""
    return [
        f"{expr if index else without_codegen(expr)} AS {quoted(name)}"
        for index, (expr, name) in enumerate(named_exprs)
    ]


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal, passing it to the JVM in one call instead of one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet reader."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names))


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
