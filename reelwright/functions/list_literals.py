"""Parse list literals in CSV exports, such as ``['a', "b's"]``, without evaluating them as code."""

from reelwright.functions.columns import literal, lookup

# A backslash followed by any character, excluding escapes for code points above U+10FFFF.
_ESCAPE = r"\\(?!U(?!000|0010)\p{XDigit}{8})."
# Possessive quantifiers keep matching linear in time and constant in stack depth for any input length.
_STRING = (
    rf"""(?:'[^'\\]*+(?:{_ESCAPE}[^'\\]*+)*+'|"[^"\\]*+(?:{_ESCAPE}[^"\\]*+)*+")"""
)
_LIST = rf"(?s)\A *+\[ *+(?:{_STRING} *+(?:, *+{_STRING} *+)*+)?+\] *+\z"
_SEGMENT = r"(?s)[^\\]++|\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8}|.)"

# Two-character escape sequences and their decoded values.
_ESCAPES = {r"\\": "\\", r"\'": "'", r"\"": '"', r"\n": "\n", r"\r": "\r", r"\t": "\t"}


def is_list_literal(text: str) -> str:
    """Check whether the entire text is a bracketed, comma-separated list of quoted strings."""
    return f"coalesce({text} RLIKE {literal(_LIST)}, false)"


def parse_list_literal(text: str) -> str:
    """Parse a list literal into an array of unescaped strings. Invalid input yields an empty array."""
    strings = f"regexp_extract_all({text}, {literal('(?s)' + _STRING)}, 0)"
    segments = f"regexp_extract_all(substr(quoted, 2, length(quoted) - 2), {literal(_SEGMENT)}, 0)"
    decoded = f"array_join(transform({segments}, piece -> {_unescape('piece')}), '')"
    return f"if({is_list_literal(text)}, transform({strings}, quoted -> {decoded}), array())"


def _unescape(segment: str) -> str:
    """Decode one escape sequence. Plain text, unknown escapes and surrogates are left unchanged."""
    hex_digits = f"upper(lpad(substr({segment}, 3), 8, '0'))"
    is_unicode_escape = (
        rf"startswith({segment}, '\\') AND length({segment}) > 2 "
        f"AND {hex_digits} NOT BETWEEN '0000D800' AND '0000DFFF'"
    )
    character = f"decode(unhex(concat('0000FEFF', {hex_digits})), 'UTF-32')"
    return f"if({is_unicode_escape}, {character}, coalesce({lookup(_ESCAPES, segment)}, {segment}))"
