"""Unicode-aware trimming and tokenization."""

# The code points with the Unicode White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_SPACES = "".join(f"\\u{code_point:04X}" for code_point in _WHITE_SPACE)


def strip(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return f"btrim({text}, '{_SPACES}')"


def tokenize_letters(text: str, min_length: int) -> str:
    """Split on whitespace into lowercase a-z tokens. Other characters are removed without splitting the token."""
    normalized = f"regexp_replace(lower({text}), '[^a-z{_SPACES}]+', '')"
    return f"regexp_extract_all({normalized}, '[a-z]{{{min_length},}}', 0)"


def bigrams(tokens: str) -> str:
    """Join each pair of adjacent tokens with a single space."""
    n_pairs = f"greatest(size({tokens}) - 1, 0)"
    left_tokens = f"slice({tokens}, 1, {n_pairs})"
    right_tokens = f"slice({tokens}, 2, {n_pairs})"
    return f"zip_with({left_tokens}, {right_tokens}, (one, other) -> concat(one, ' ', other))"
