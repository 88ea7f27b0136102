"""Extract candidate credentials: assigned values of any length or character set, and long standalone tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import literal
from reelwright.llm.corpus import ROW_KEY, row_key, text_or_empty
from reelwright.sources.schemas import require_columns

CONTEXT_CHARS = 40

# At least 16 characters from the character sets used to encode keys and tokens.
_TOKEN = "[A-Za-z0-9_+/-]{16,}+"
# Don't treat a URL, or the text after its scheme or port colon, as an assigned value.
_NO_URL = r"(?![a-z0-9+]*+:?//|[0-9]{2,5}/)"
_ASSIGNMENT = r"[=:][ \t]*+"
# (prefix, value) regex pairs for PEM block bodies, URL passwords, quoted and unquoted assigned values, and
# standalone tokens. If a quoted value contains both whitespace and a token, the token is matched instead.
_CANDIDATE_PATTERNS = [
    (
        r"-----BEGIN [A-Z0-9 ]++-----\s*+",
        r"[A-Za-z0-9+/=]++(?:\r?\n[ \t]*+[A-Za-z0-9+/=]++)*+",
    ),
    (r"://[^\s/:@]*+:", r"[^\s/@]++(?=@)"),
    *(
        (
            _ASSIGNMENT + q,
            rf"{_NO_URL}(?:[^{q}\s]++|(?![^{q}\n]*?{_TOKEN})[^{q}\n]++)(?={q})",
        )
        for q in "\"'"
    ),
    (_ASSIGNMENT, rf"""{_NO_URL}[^\s"'=:][^\s"',;]*+"""),
    ("", _TOKEN + r"(?:==?(?!\S))?"),
]
_MATCH_PATTERN = "|".join(prefix + value for prefix, value in _CANDIDATE_PATTERNS)
_PREFIX_PATTERN = (
    f"^(?:{'|'.join(f'{prefix}(?=.)' for prefix, _ in _CANDIDATE_PATTERNS)})"
)


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return each ``candidate`` with its ``doc_id``, ``start``, ``path``, and the text ``before`` and ``after`` it."""
    require_columns("the documents", docs.columns, [path_column])
    split_docs = docs.select(
        "doc_id",
        *row_key(path_column),
        text_or_empty(path_column).alias("path"),
        F.regexp_extract_all(text_or_empty(), F.lit(_MATCH_PATTERN), 0).alias(
            "matches"
        ),
        F.split(text_or_empty(), _MATCH_PATTERN).alias("gaps"),
    )
    before_expr = f"right(concat_ws('', get(gaps, place - 1), get(matches, place - 1), gaps[place]), {CONTEXT_CHARS})"
    after_expr = f"left(concat_ws('', gaps[place + 1], get(matches, place + 1), get(gaps, place + 2)), {CONTEXT_CHARS})"
    match_expr = f"struct(place, found, {before_expr} AS earlier, {after_expr} AS after, length(gaps[place]) AS gap)"
    matches = split_docs.selectExpr(
        "* EXCEPT (matches, gaps)",
        f"inline(transform(matches, (found, place) -> {match_expr}))",
    )
    doc_window = f"OVER (PARTITION BY {', '.join(ROW_KEY)} ORDER BY place)"
    deduplicated = matches.withColumn(
        "previous", F.expr(f"lag(place) {doc_window}")
    ).filter("NOT previous <=> place")
    return deduplicated.selectExpr(
        "*", f"regexp_extract(found, {literal(f'(?s){_PREFIX_PATTERN}')}, 0) AS lead"
    ).selectExpr(
        "doc_id",
        f"sum(gap + length(found)) {doc_window} - length(found) + length(lead) + 1 AS start",
        "substring(found, length(lead) + 1) AS candidate",
        f"right(earlier || lead, {CONTEXT_CHARS}) AS before",
        "after",
        "path",
    )
