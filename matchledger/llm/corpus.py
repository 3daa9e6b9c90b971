"""Shared helpers for corpus operators: reading tables and invoking kernels."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.llm.kernels.text import SLICE_BYTES, wrap_in_slices
from matchledger.sources import files

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STORED_BYTES_PER_TASK = 2**19
_MAX_REPARTITION_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from `input_dir`.

    A single small file would run as one task. Text processing is CPU-intensive, so such a file is
    repartitioned for parallelism.
    """
    path = f"{input_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if files.count_entries(spark, path) > 1:
        return df
    size_bytes = files.get_size_bytes(spark, path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _STORED_BYTES_PER_TASK
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= _MAX_REPARTITION_BYTES
        else df
    )


def sanitize_text(column: str | Column = "text") -> Column:
    """Prepare text for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` cleaned by `sanitize_text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a scalar Arrow UDF from a kernel that takes text and any additional columns."""
    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(wrap_in_slices(kernel, slice_bytes), return_type)


def map_texts(df: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Run `mapInArrow` with a batch size suited to rows containing full document text."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB, unless the session sets it explicitly.

    Several copies of a batch are in memory at once, and kernels use much smaller slices anyway.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text`, preserving nulls, and update `n_chars` (if present) for changed rows."""
    is_changed = new_text != F.col("text")
    updates = {"text": F.when(is_changed, new_text).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        n_chars = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_changed, n_chars).otherwise(F.col("n_chars"))
    return docs.withColumns(updates)


def broadcast_kernel(spark: SparkSession, kernel: object) -> Broadcast:
    """Broadcast an object with its class definition, which may not be installed on executors."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(kernel)))


@dataclass(frozen=True)
class _PickledByValue:
    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
