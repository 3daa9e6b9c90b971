"""Read a landing folder as a stream and commit each micro-batch to a warehouse exactly once.

These streams do not use watermarks because late-arriving results must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from matchledger.schemas import Table
from matchledger.sources.warehouse import Warehouse

# Cap the micro-batch size so that a large backlog is processed and committed incrementally.
MAX_BATCH_BYTES = 256 * 2**30
# Batch ids are scoped to a query, whose id changes only if its checkpoint is lost.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def read_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern, reading each file once."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def run(
    writer: DataStreamWriter, checkpoint_location: str, trigger_interval: str | None
) -> None:
    """Process all available data, or run indefinitely given a trigger interval like `5 minutes`."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()


def merge_batches(
    stream: DataFrame,
    root: str,
    stream_name: str,
    merge_fn: Callable[[Warehouse, DataFrame], object],
    trigger_interval: str | None = None,
) -> None:
    """Stage each micro-batch's changes with `merge_fn` and commit them to the warehouse at `root`.

    The batch id is committed with the changes. If Spark replays a committed batch because the job
    stopped before updating its checkpoint, the batch is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, root)
        commit_marker = [
            batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
            batch_id,
        ]
        if warehouse.marks.get(stream_name) == commit_marker:
            # Force evaluation: a stateful stream saves its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        merge_fn(warehouse, batch_df)
        warehouse.marks[stream_name] = commit_marker
        warehouse.commit()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    run(writer, f"{root}/_streams/{stream_name}", trigger_interval)
