"""Split large CSV files into records in parallel, even when quoted fields contain line breaks.

A line ends either inside or outside quotes, depending on its text and its start state. Each line is therefore a state
transition, and so is any sequence of lines. Each file split composes the transitions of its lines for both possible
start states. Composing the per-split transitions then determines the actual start state of each split.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwright.errors import ReelwrightError
from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.runtime.scratch import materialize

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
# Quotes are special only in a field that starts with one.
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
# Transition columns: whether the lines end inside quotes when starting outside and inside quotes, respectively.
_QUOTE_STATES = ("from_outside", "from_within")
_SPLIT_WINDOW = "PARTITION BY file, split ORDER BY line"
_FILE_WINDOW = "PARTITION BY file ORDER BY split"


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check in parallel whether any line is an incomplete record, as when a quoted field contains a line break."""
    lines = spark.read.text(path)
    return not lines.filter(~lines["value"].rlike(_COMPLETE_RECORD)).isEmpty()


def has_split_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file is large enough for Spark to read it in multiple splits."""
    return not spark.read.text(path).filter("_metadata.file_block_start > 0").isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw CSV ``record`` with its ``file`` and an ``is_header`` flag marking the file's first record.

    Records end with LF or CRLF, and blank lines between them are skipped. A file that ends inside quotes is an error.
    No task holds more than one split, and only the lines of multiline records are shuffled a second time.
    """
    lines = materialize(_scan_splits(spark, path))
    numbered_lines = lines.join(_entries(lines), ["file", "split"]).selectExpr(
        "file",
        "struct(split, line, value) AS piece",
        f"{_select_by_start_state('began_{}')} OR {_select_by_start_state('{}')} AS is_broken",
        f"records_before + {_select_by_start_state('records_{}')} AS number",
    )
    record_aggs = to_aliased_columns(
        record=r"array_join(sort_array(collect_list(piece)).value, '\n')"
    )
    multiline_records = (
        numbered_lines.filter("is_broken").groupBy("file", "number").agg(*record_aggs)
    )
    single_line_records = numbered_lines.filter(
        f"NOT is_broken AND {_is_non_blank('piece.value')}"
    ).select("file", "number", "piece.value")
    record_expr = f"regexp_replace(record, {literal(r'\r\z')}, '') AS record"
    return multiline_records.union(single_line_records).selectExpr(
        "file", "number = 1 AS is_header", record_expr
    )


def _scan_splits(spark: SparkSession, path: str) -> DataFrame:
    """Compute each line's start state, end state and running record count for both start states of its split."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
        f"value RLIKE {literal(_UNTERMINATED_RECORD)} AS from_outside",
        f"""concat('"', value) RLIKE {literal(_UNTERMINATED_RECORD)} AS from_within""",
    )
    start_states = (
        f"lag({state}, 1, {state == 'from_within'}) OVER ({_SPLIT_WINDOW}) AS began_{state}"
        for state in _QUOTE_STATES
    )
    starts_record = {
        state: f"NOT began_{state} AND {_is_non_blank('value')}"
        for state in _QUOTE_STATES
    }
    record_counts = (
        f"count_if({starts_record[state]}) OVER ({_SPLIT_WINDOW}) AS records_{state}"
        for state in _QUOTE_STATES
    )
    return (
        _compose_transitions(lines, _SPLIT_WINDOW)
        .selectExpr("*", *start_states)
        .selectExpr("*", *record_counts)
    )


def _entries(lines: DataFrame) -> DataFrame:
    """Materialize each split's start state (``begins_within``) and record offset in its file (``records_before``)."""
    end_states = {state: f"max_by({state}, line)" for state in _QUOTE_STATES}
    record_counts = {
        f"records_{state}": f"max(records_{state})" for state in _QUOTE_STATES
    }
    splits = lines.groupBy("file", "split").agg(
        *to_aliased_columns(**end_states, **record_counts)
    )
    count_expr = _select_by_start_state("records_{}")
    split_states = _compose_transitions(splits, _FILE_WINDOW).selectExpr(
        "*",
        f"lag(from_outside, 1, false) OVER ({_FILE_WINDOW}) AS begins_within",
        f"from_outside AND lead(split) OVER ({_FILE_WINDOW}) IS NULL AS is_cut_off",
    )
    split_offsets = materialize(
        split_states.selectExpr(
            "*",
            f"sum({count_expr}) OVER ({_FILE_WINDOW}) - {count_expr} AS records_before",
        )
    )
    if truncated_split := split_offsets.filter("is_cut_off").first():
        raise ReelwrightError(f"{truncated_split.file} ends within a quoted field")
    return split_offsets.select("file", "split", "begins_within", "records_before")


def _compose_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Replace each row's transition with the composition of all transitions up to and including it.

    A transition preserves, flips or resets the state, so only the latest reset and the flips after it matter.
    """
    flip_count = f"count_if(from_outside AND NOT from_within) OVER ({window}) AS flips"
    last_reset = f"last(if(from_outside = from_within, int(from_outside) + flips, NULL), true) OVER ({window}) AS fixed"
    end_states = (
        f"(coalesce(fixed, {start}) + flips) % 2 = 1 AS {state}"
        for start, state in enumerate(_QUOTE_STATES)
    )
    other_columns = (name for name in transitions.columns if name not in _QUOTE_STATES)
    return (
        transitions.selectExpr("*", flip_count)
        .selectExpr("*", last_reset)
        .selectExpr(*other_columns, *end_states)
    )


def _select_by_start_state(column_template: str) -> str:
    """Return a SQL expression that selects the column matching the split's actual start state."""
    outside_column, within_column = map(column_template.format, _QUOTE_STATES)
    return f"if(begins_within, {within_column}, {outside_column})"


def _is_non_blank(column: str) -> str:
    return f"{column} RLIKE {literal(r'[^\x00-\x20]')}"
