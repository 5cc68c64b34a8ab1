"""Expressions for validating binary labels and parsing raw ``id,flag`` lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field may be padded, quoted and written as a float. Eighteen digits always fit a bigint.
_PADDING = r"[ \t\r]*+"
_ID_FIELD = rf'{_PADDING}("?)([0-9]{{1,18}})(?:\.0)?\1{_PADDING}'
_FLAG_FIELD = rf'{_PADDING}("?)0{{0,17}}([01])(?:\.0)?\3{_PADDING}'
_VALID_LINE = rf"\A{_ID_FIELD},{_FLAG_FIELD}\z"
_BLANK_LINE = rf"\A{_PADDING}\z"
_ID_GROUP, _FLAG_GROUP = 2, 4


def is_valid_label(label: Column) -> Column:
    """Check that a label is valid for training: 1 (default) or 0 (no default)."""
    return label.isin(0, 1)


def to_binary_label(value: Column) -> Column:
    """Cast a numeric 0 or 1 to an integer label. Any other value becomes null."""
    return F.when(is_valid_label(value), value.cast("int"))


def parse_borrower_id(line: Column) -> Column:
    """Extract the borrower id from a raw line, or return null if any part of the line is invalid."""
    return F.regexp_extract(line, _VALID_LINE, _ID_GROUP).try_cast("bigint")


def parse_label(line: Column) -> Column:
    """Extract the label from a raw line, or return null if any part of the line is invalid."""
    return F.regexp_extract(line, _VALID_LINE, _FLAG_GROUP).try_cast("int")


def is_blank(line: Column) -> Column:
    return line.rlike(_BLANK_LINE)
