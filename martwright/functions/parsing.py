"""Parsers from raw text to typed values. Invalid input returns null instead of raising.

Each parser defines its accepted formats with a pattern, because Spark's casts are more permissive
(``NaN``, ``1d``, a date without a time) and depend on the session's ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.dates import epoch

Parser = Callable[[Column], Column]

_SIGNED_TEMPLATE = r"^[ \t\r\n]*+[+-]?{}[ \t\r\n]*+\z"
INT_PATTERN = _SIGNED_TEMPLATE.format(r"\d++\.?+\d*+")
FRACTION_PATTERN = _SIGNED_TEMPLATE.format(r"\.\d*+")
DOUBLE_PATTERN = _SIGNED_TEMPLATE.format(r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?")
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``-3.9`` is -3, and ``.5`` is 0."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(INT_PATTERN), integer_part).when(
        text.rlike(FRACTION_PATTERN), 0
    )


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    value = text.try_cast("double")
    # Adding zero normalises -0.0 to 0.0.
    return F.when(
        text.rlike(DOUBLE_PATTERN) & (F.abs(value) < float("inf")), value + 0.0
    )


def to_boolean(text: Column) -> Column:
    """Parse ``true``, ``false`` and their common short forms, case-insensitively."""
    return text.try_cast("boolean")


def to_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid date and time as ``TIMESTAMP_NTZ``.

    The text must match ``yyyy-MM-dd HH:mm:ss`` exactly unless another Spark ``pattern`` is given.
    Fixed-width fields must be zero-padded, and the year must not be 0.
    """
    if pattern is None:
        return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    text = F.when(text.rlike(_time_format_to_regex(pattern)), text)
    # Parse as UTC so that timestamps in the session time zone's DST gap are not shifted.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def _time_format_to_regex(pattern: str) -> str:
    """Convert a Spark datetime pattern to a regex that matches strings in that format."""
    digits = {"yyyy": r"(?!0000)\d{4}"} | dict.fromkeys(
        ["MM", "dd", "HH", "mm", "ss"], r"\d\d"
    )
    parts = [
        match[0] for match in re.finditer(r"([A-Za-z])\1*|'[^']*'|\[.*\]|.", pattern)
    ]
    wildcards = {part: ".*" for part in parts if part[0].isalpha() or len(part) > 1}
    return (
        "^"
        + "".join((wildcards | digits).get(part, re.escape(part)) for part in parts)
        + r"\z"
    )


@cache
def time_parser(pattern: str | None) -> Parser:
    """Return :func:`to_timestamp` bound to ``pattern``."""
    return partial(to_timestamp, pattern=pattern)


PARSERS: dict[str, Parser] = {
    "int": to_int,
    "double": to_double,
    "boolean": to_boolean,
    "timestamp_ntz": to_timestamp,
}
