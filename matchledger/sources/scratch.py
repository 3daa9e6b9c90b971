"""Scratch storage in the cluster's shared checkpoint directory, `spark.checkpoint.dir`.

Stores intermediate results that are read several times or feed an iterative computation. Unlike
cached data, they survive executor loss and don't need to be unpersisted by the caller.
"""

import tempfile
import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchledger.session import run_in_parallel
from matchledger.sources import files

_CHECKPOINT_DIR_LOCK = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir() or ""
        if shared_dir and not current_dir.startswith(
            files.qualify_path(spark, shared_dir)
        ):
            sc.setCheckpointDir(shared_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            local_dir = files.make_temporary_folder(
                spark, f"file:{tempfile.gettempdir()}"
            )
            sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors and deleted when the application exits."""
    return files.make_temporary_folder(spark, _get_checkpoint_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` once and return a DataFrame backed by a reliable checkpoint."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def scratch_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table so the optimizer has accurate size statistics.

    Iterative computations need this. A checkpoint retains its plan's size estimate, which grows
    so fast over repeated joins that query planning stalls after about twenty iterations.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    clustered_df = rows.hint("rebalance", partition_by) if partition_by else rows
    clustered_df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
