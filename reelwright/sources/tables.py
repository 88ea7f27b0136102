"""Read input tables from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.errors import MissingInputError
from reelwright.operators.frames import union_tables
from reelwright.runtime.files import HadoopFileSystem
from reelwright.sources.csv_files import CSV_OPTIONS, read_csv
from reelwright.sources.schemas import SCHEMAS, to_ddl, require_columns

# Tables that a delivery may omit, in which case they are read as empty.
OPTIONAL_TABLES = frozenset({"movie_tags", "genre_aliases"})
DELIVERED_TABLES = ("ratings", "movies", "movie_tags")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    optional: bool = False,
    number_lines: bool = True,
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``, with the table's declared schema."""
    fs = HadoopFileSystem(spark, str(data_dir))
    schema = SCHEMAS[name]
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if fs.exists(parquet_path):
        df = spark.read.parquet(parquet_path)
        require_columns(parquet_path, df.columns, schema)
        return df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in schema.items()
            )
        )
    if fs.exists(csv_path):
        return read_csv(spark, csv_path, name, number_lines)
    if name == "genre_aliases" and fs.exists(f"{data_dir}/{name}.json"):
        return read_alias_object(spark, f"{data_dir}/{name}.json")
    if optional or name in OPTIONAL_TABLES:
        return spark.createDataFrame([], to_ddl(schema)).limit(0)
    raise MissingInputError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_requests(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given ratings columns from Parquet or, if the path ends in ``.csv``, from a CSV file with a header."""
    path = str(path)
    if not HadoopFileSystem(spark, path).exists(path):
        raise MissingInputError(f"{path} does not exist")
    df = (
        spark.read.options(**CSV_OPTIONS).csv(path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(path, df.columns, columns)
    return df.selectExpr(
        *(
            f"CAST({column} AS {SCHEMAS['ratings'][column]}) AS {column}"
            for column in columns
        )
    )


def read_alias_object(spark: SparkSession, path: str) -> DataFrame:
    """Read genre aliases from a hand-written JSON object that maps each spelling to its genre."""
    aliases_expr = "from_json(value, 'map<string, string>', map('mode', 'FAILFAST'))"
    return spark.read.text(path, wholetext=True).selectExpr(
        f"explode({aliases_expr}) AS (spelling, genre)"
    )


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a delivery's ratings, movies and tags, typed but not cleaned, with the source table in ``dataset``."""
    return union_tables(
        read_table(spark, data_dir, name).selectExpr(f"'{name}' AS dataset", "*")
        for name in DELIVERED_TABLES
    )


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that arrive in ``source_dir`` as a stream with the schema of table ``name``."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(source_dir))
