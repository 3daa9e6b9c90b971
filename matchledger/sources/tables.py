"""Read input tables with their declared schemas."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchledger.schemas import COMPETITIONS, Table
from matchledger.sources import files

# Spreadsheet-style CSV: quotes escaped by doubling, multiline quoted fields, whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default minimum file split size, and the target input size per JSON parsing task.
_MIN_SPLIT_BYTES = 4 * 2**20
_JSON_BYTES_PER_TASK = 400 * 2**10


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet data with a table's declared schema.

    Spark splits files by their size on disk, but compressed JSON is expensive to parse per byte.
    JSON tables with too few input splits to use the available cores are repartitioned first.
    """
    df = spark.read.schema(table.ddl).parquet(*paths)
    cores = spark.sparkContext.defaultParallelism
    if (
        not table.holds_json
        or sum(files.count_entries(spark, path) for path in paths) > cores / 2
    ):
        return df
    size_bytes = sum(files.get_size_bytes(spark, path) for path in paths)
    scan_tasks = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    parse_tasks = min(cores, size_bytes // _JSON_BYTES_PER_TASK)
    return (
        df.repartition(parse_tasks, *table.key)
        if parse_tasks >= 2 * scan_tasks > 0
        else df
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the `<table name>.parquet` file or dataset from an input folder."""
    return read_parquet(spark, table, table_path(folder, table))


def read_competition_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained competitions CSV, failing on a wrong header or malformed row."""
    competitions = spark.read.csv(
        path,
        schema=COMPETITIONS.ddl,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
    return competitions.fillna({"competition_code": ""})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as job arguments or a summary."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
