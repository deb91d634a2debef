"""Strict string parsers that return null for invalid input.

Spark's casts alone are too permissive: they accept padding, ``NaN``, hexadecimal, ``1d`` and
timestamps without seconds.
"""

# Accepted number and timestamp formats. Only ASCII digits are allowed.
INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
SCIENTIFIC = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def _null_unless_matches(text: str, pattern: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', {text}, NULL)"


def parse_int(text: str) -> str:
    """Parse a 32-bit integer, or return null if invalid."""
    return f"try_cast({_null_unless_matches(text, INTEGER)} AS INT)"


def parse_double(text: str, pattern: str = SCIENTIFIC) -> str:
    """Parse a double, or return null if invalid. Values too large for a double overflow to infinity."""
    return f"try_cast({_null_unless_matches(text, pattern)} AS DOUBLE)"


def parse_time(text: str) -> str:
    """Parse a ``yyyy/M/d H:mm:ss`` timestamp, or return null if invalid. Month, day and hour may be zero-padded."""
    return f"try_cast(replace({_null_unless_matches(text, TIMESTAMP_PATTERN)}, '/', '-') AS TIMESTAMP_NTZ)"


def event_time_text(year: str, month: str, day: str, raw_ts: str) -> str:
    """Build a line's event time string for :func:`parse_time`. Only the second token of ``raw_ts`` is trusted."""
    return f"concat({year}, '/', {month}, '/', {day}, ' ', get(split({raw_ts}, ' ', 3), 1))"
