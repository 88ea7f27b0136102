"""Read and write CSV files in the delivery format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.list_literals import parse_list_literal
from reelwright.operators.ranking import number_rows
from reelwright.sources.csv_records import (
    has_multiline_records,
    has_split_files,
    read_records,
)
from reelwright.sources.schemas import SCHEMAS, to_ddl, require_columns

# UTF-8 with a header row. Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps header names used by public rating exports to the declared column names.
HEADER_ALIASES = {
    "userId": "user_id",
    "movieId": "movie_id",
    "timestamp": "ts_epoch",
    "tag": "tag_text",
}

# ``from_csv`` treats U+FFFF as a line separator, so that character is escaped while a record is parsed.
_ESCAPES = [("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1")]
_LIST_TYPE = "array<string>"
_FIELD_EXPR_BY_TYPE = {
    "double": "nanvl({}, NULL)",
    "string": "nullif({}, '')",
    "array": "to_json({})",
    "struct": "to_json({})",
}


def read_csv(
    spark: SparkSession, path: str, dataset: str, number_lines: bool = True
) -> DataFrame:
    """Read a CSV file or directory using the declared schema of ``dataset``.

    Columns are matched by header name and extra columns are ignored. Empty fields become null, list
    literals are parsed into arrays, and a type mismatch fails the job. With ``number_lines``, ratings
    may omit ``line_no``, which is then generated in file and line order.
    Large files are read in parallel, even if quoted fields contain line breaks.
    """
    schema = SCHEMAS[dataset]
    is_multiline = any(
        "string" in data_type for data_type in schema.values()
    ) and has_multiline_records(spark, path)
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=is_multiline, enforceSchema=False, mode="FAILFAST"
    )
    column_by_header = {
        header: HEADER_ALIASES.get(header, header)
        for header in reader.csv(path).columns
    }
    require_columns(
        path,
        column_by_header.values(),
        set(schema) - {"line_no"} if number_lines else schema,
    )

    scalar_types = {
        name: data_type for name, data_type in schema.items() if data_type != _LIST_TYPE
    }
    csv_schema = {
        header: scalar_types.get(name, "string")
        for header, name in column_by_header.items()
    }
    # In multiLine mode, Spark's built-in reader processes each file in a single task.
    if is_multiline and has_split_files(spark, path):
        records = _parse_records(read_records(spark, path), csv_schema)
    else:
        records = reader.schema(to_ddl(csv_schema)).csv(path)
    if "line_no" in schema and "line_no" not in column_by_header:
        records = _number_lines(records)
    return records.withColumnsRenamed(column_by_header).selectExpr(
        *(
            name if name in scalar_types else f"{parse_list_literal(name)} AS {name}"
            for name in schema
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that ``read_csv`` can read.

    Nulls, NaNs and empty strings are written as empty fields; arrays and structs are serialized as JSON.
    """
    field_exprs = [
        _FIELD_EXPR_BY_TYPE.get(data_type.partition("<")[0], "{}").format(f"`{name}`")
        for name, data_type in df.dtypes
    ]
    df.selectExpr(*field_exprs).toDF(*df.columns).write.options(**CSV_OPTIONS).csv(path)


def _parse_records(records: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Parse the output of ``read_records`` into typed columns. A header mismatch in any file fails the job."""
    options = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
    headers = F.from_csv("record", to_ddl(dict.fromkeys(schema, "string")), options)
    header_names = F.array(*(F.lower(headers[header]) for header in schema))
    header_mismatch = ~header_names.eqNullSafe(
        F.lit([header.lower() for header in schema])
    )
    header_error = F.raise_error(
        F.concat("file", F.lit(f" does not have the header {','.join(schema)}"))
    )
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_mismatch, header_error)
        .otherwise(False)
    )
    fields = F.from_csv(
        _apply_replacements(F.col("record"), _ESCAPES), to_ddl(schema), options
    )
    parsed = records.filter(is_data).select(fields.alias("fields"))
    unescapes = [pair[::-1] for pair in reversed(_ESCAPES)]
    values = (
        _apply_replacements(
            parsed["fields"][header], unescapes if data_type == "string" else []
        )
        for header, data_type in schema.items()
    )
    return parsed.select(*values).toDF(*schema)


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _number_lines(records: DataFrame) -> DataFrame:
    position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row)"
    return number_rows(
        records.selectExpr("*", f"{position_expr} AS file_place"),
        ["file_place"],
        "line_no",
        start=1,
    )
