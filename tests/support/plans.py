"""Helpers for checking partition pruning and shuffles in Spark queries."""

import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

from pyspark.sql import DataFrame

from matchledger.schemas import Table
from matchledger.sources.warehouse import Warehouse


def _get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def get_partition_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PartitionFilters: \[(.+)\]", _get_query_plan(df))


def get_shuffled_columns(df: DataFrame) -> list[str]:
    return re.findall(r"\) Exchange\nInput.*: \[(.+)\]", _get_query_plan(df))


@contextmanager
def unreadable_bucket(warehouse: Warehouse, code: str, *tables: Table):
    """Temporarily corrupt the files in a competition's bucket so any job reading them fails."""
    competition_df = warehouse.spark.sql(f"SELECT '{code}' AS competition_code")
    original_contents = {}
    for table in tables:
        (bucket,) = warehouse.buckets_of(table, competition_df)
        folder = Path(
            warehouse.locate(warehouse.folders(table)[0]).removeprefix("file:")
        )
        (file,) = folder.glob(f"bucket={bucket}/*.parquet")
        original_contents[file] = file.read_bytes()
        # Deliberately corrupt the Parquet file.
        file.write_bytes(b"?" * len(original_contents[file]))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
