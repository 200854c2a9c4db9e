"""SQL expressions for parsing and validating CSV text.

All patterns use possessive quantifiers, so they run in linear time and constant stack space on any input.
"""

from mendwood.functions.quoting import literal
from mendwood.functions.text import lower_case, normalize_line_endings

_QUOTED = r'"(?:[^"]++|"")*+"'
_STRICT_FIELD = rf'(?>{_QUOTED}|[^",]*+)'
# Only a leading quote starts a quoted field; quotes elsewhere are treated as literal characters.
_LENIENT_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf"(?=[^\n]){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"


def comma_parity_counts(line: str) -> str:
    """Count a line's commas by quote parity, returning `struct(even, odd, flips)` for field counting.

    `even` and `odd` count the commas with an even and an odd number of quotes to their right.
    `flips` is true if the line contains an odd number of quotes, in which case appending it to
    other text swaps that text's two counts.
    """
    return f"""aggregate(
        split({line}, '"'),
        struct(0 AS even, 0 AS odd, true AS flips),
        (seen, part) -> struct(
            seen.odd + octet_length(part) - octet_length(replace(part, ',', '')) AS even,
            seen.even AS odd,
            NOT seen.flips AS flips))"""


def field_count(line: str) -> str:
    """Count fields, treating commas with an even number of double quotes to their right as delimiters."""
    return f"({comma_parity_counts(line)}.even + 1)"


def is_well_quoted(record: str) -> str:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    pattern = rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
    return f"({record} RLIKE {literal(pattern)})"


def extract_leading_fields(record: str, n_fields: int) -> str:
    """Extract the text of the first `n_fields` fields, or an empty string if the record's quoting is malformed."""
    prefix_pattern = rf"{_STRICT_FIELD}(?:,{_STRICT_FIELD}){{0,{n_fields - 1}}}+"
    pattern = rf"\A({prefix_pattern})(?:,{_STRICT_FIELD})*+\z"
    return f"regexp_extract({record}, {literal(pattern)}, 1)"


def split_records(content: str) -> str:
    """Split file content into non-empty records. Mixed line endings are normalized to LF, even inside quotes."""
    return (
        f"regexp_extract_all({normalize_line_endings(content)}, {literal(_RECORD)}, 0)"
    )


def first_record(content: str) -> str:
    """Extract the first record as defined by `split_records`, or an empty string if there is none."""
    return f"regexp_extract({normalize_line_endings(content)}, {literal(_RECORD)}, 0)"


def split_raw_fields(record: str) -> str:
    """Split a record into any number of fields, preserving their quotes."""
    return f"regexp_extract_all(concat({record}, ','), {literal(f'({_LENIENT_FIELD}),')}, 1)"


def unquote_field(field: str) -> str:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    return f"""IF({field} LIKE '"%"', replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def parse_header(record: str) -> str:
    """Parse a header record into lowercase column names."""
    return f"transform({split_raw_fields(record)}, field -> {lower_case(unquote_field('field'))})"
