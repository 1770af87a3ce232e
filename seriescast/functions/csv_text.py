"""Column expressions to parse and format CSV lines, for text that has per-row headers or must be preserved exactly.

The dialect matches the standalone loggers: fields are comma-delimited and optionally double-quoted, embedded
quotes are escaped by doubling, and a backslash is a literal character.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriescast.functions.numbers import plain_decimal
from seriescast.schemas import DOUBLE, STRING

# Matches one field and its trailing comma. Possessive quantifiers keep matching linear in the line length.
_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def has_balanced_quotes(line: Column) -> Column:
    """Check whether every opening quote in a line has a closing quote."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 0


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field without trimming whitespace. Return null if it is empty."""
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), inner)
        .otherwise(field)
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Placeholders such as ``NA``, ``nan`` or ``--`` become null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_day(text: Column, allow_midnight: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if invalid. ``allow_midnight`` permits a `` 00:00:00`` suffix."""
    pattern = (
        rf"\A{_DATE_PATTERN}(?: 00:00:00)?\z"
        if allow_midnight
        else rf"\A{_DATE_PATTERN}\z"
    )
    return F.when(text.rlike(pattern), text.substr(1, 10).try_cast("date"))


def format_line(schema: StructType) -> Column:
    """Format the columns in ``schema`` as a CSV line with no line terminator. Missing values become empty fields."""
    formatters = {DOUBLE: plain_decimal, STRING: _quote_if_needed}
    fields = (
        formatters.get(column.dataType, _cast_to_string)(F.col(column.name))
        for column in schema
    )
    return F.concat_ws(",", *(F.coalesce(field, F.lit("")) for field in fields))


def _quote_if_needed(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(reduce(or_, map(text.contains, ',"\r\n')), quoted).otherwise(text)


def _cast_to_string(value: Column) -> Column:
    return value.cast("string")
