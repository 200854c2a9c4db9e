"""Parse numbers, hexadecimal codes and categories from dirty strings. Invalid input never raises an error."""

from mendwood.functions.quoting import literal

MISSING_CATEGORY = "Empty"

# Accepted formats for decimal numbers, integers and hexadecimal codes.
NUMBER_PATTERN = r"\A\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\s*+\z"
INTEGER_PATTERN = r"\A[+-]?0*\d{1,19}\z"
HEX_PATTERN = r"\A[+-]?0*\p{XDigit}{1,8}\z"

INT_RANGE = f"BETWEEN {-(2**31)} AND {2**31 - 1}"
BIGINT_RANGE = f"BETWEEN {-(2**63)} AND {2**63 - 1}"


def parse_double(text: str) -> str:
    """Parse `text` as a double, allowing NaN. Return null on invalid input or overflow."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {literal(NUMBER_PATTERN)} AND abs({value}) <> double('Infinity'), {value}, NULL)"


def is_number(text: str) -> str:
    """Check whether `text` parses as a number other than NaN. The result is never null."""
    return f"coalesce({parse_double(text)} <> double('NaN'), false)"


def parse_integer(text: str) -> str:
    """Parse an optionally signed string of digits as DECIMAL(19, 0), or null if invalid."""
    return f"IF({text} RLIKE {literal(INTEGER_PATTERN)}, try_cast({text} AS DECIMAL(19, 0)), NULL)"


def parse_hex(text: str) -> str:
    """Parse a hexadecimal string as a signed 32-bit integer, or null if invalid.

    Parsing is case-insensitive and allows a sign and leading zeros. Whitespace and prefixes such as `#` are invalid.
    """
    digits = f"IF({text} RLIKE {literal(HEX_PATTERN)}, trim(LEADING '+-0' FROM {text}), NULL)"
    magnitude = f"CAST(conv(concat('0', {digits}), 16, 10) AS BIGINT)"
    return f"try_cast(IF(startswith({text}, '-'), -1, 1) * {magnitude} AS INT)"


def parse_hex_or_zero(text: str) -> str:
    """Apply `parse_hex`, defaulting to 0 for missing or invalid input."""
    return f"coalesce({parse_hex(text)}, 0)"


def fill_missing_category(text: str, fill_value: str = MISSING_CATEGORY) -> str:
    """Replace nulls and empty strings with `fill_value`. Whitespace-only values are preserved."""
    return f"IF({text} <> '', {text}, {literal(fill_value)})"
