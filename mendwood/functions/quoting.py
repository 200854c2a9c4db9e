"""Quote and escape identifiers and string literals for SQL expressions."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Quote a string as a SQL literal. `${` is also escaped to prevent Spark's variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate testing `value` against the strings in `choices`, or `false` if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"
