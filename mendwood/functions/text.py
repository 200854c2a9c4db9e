"""SQL expressions for text normalization, tokenization and stop word removal."""

from collections.abc import Iterable

from mendwood.functions.quoting import is_one_of


def normalize_line_endings(text: str) -> str:
    """Convert CRLF and CR line endings to LF."""
    return rf"regexp_replace({text}, r'\r\n?', '\n')"


def lower_case(text: str) -> str:
    """Lowercase `text` using Unicode rules. A plain `lower` would depend on the executor's JVM locale."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def tokens(text: str) -> str:
    """Lowercase `text` and split it on each ASCII whitespace character.

    As in MLlib's `Tokenizer`, leading and inner empty tokens are kept and trailing ones are dropped.
    Unlike `Tokenizer`, this does not depend on the executor locale, and null yields an empty array.
    """
    normalized = rf"rtrim(regexp_replace({lower_case(text)}, r'[\t-\r]', ' '))"
    return rf"IF({text} IS NULL OR {text} RLIKE r'\A\s++\z', array(), split({normalized}, ' '))"


def is_stop_word(token: str, stop_words: Iterable[str]) -> str:
    """Check whether a lowercase token is a stop word, ignoring the case of `stop_words`."""
    return is_one_of(token, sorted({word.lower() for word in stop_words}))


def without_stop_words(token_array: str, stop_words: Iterable[str]) -> str:
    """Remove stop words from a token array, preserving order and duplicates."""
    return f"filter({token_array}, token -> NOT {is_stop_word('token', stop_words)})"
