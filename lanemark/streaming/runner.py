"""Run incremental merges with Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanemark.jobs.merges import Merge, demultiplex_tables, multiplex_tables
from lanemark.sources.deliveries import split_into_even_batches
from lanemark.sources.schemas import SCHEMAS
from lanemark.sources.tables import BatchId


def read_inbox(
    spark: SparkSession, inbox: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``<inbox>/<table>/`` as a stream with the table's declared schema."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(f"{inbox}/{table}")
    )


def start(
    merge: Merge, every: str | None = None, **streams: DataFrame
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``streams``, keyed by table name, to a merge.

    ``every`` is the trigger interval, such as ``"5 minutes"``; without it the query processes all available data and
    stops. The checkpoint is stored in the merge's folder. A micro-batch retried after a failure keeps its batch number,
    which lets the merge detect the replay. The merge's lookups are built or refreshed before the stream starts.
    """
    if streams.keys() != set(merge.delivered):
        raise ValueError(
            f"{type(merge).__name__} needs streams of {list(merge.delivered)}"
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        merge.apply(
            BatchId("stream", batch_number),
            **demultiplex_tables(batch_df, merge.delivered),
        )

    merge.prepare()
    # Multiplex the streams into one query so a single checkpoint holds consistent offsets for all of them.
    multiplexed_df = multiplex_tables(
        {table: streams[table] for table in merge.delivered}
    )
    writer = multiplexed_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{merge.folder}/progress"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_inbox_stream(
    merge: Merge, inbox: str, every: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Start a streaming merge of the files arriving under ``inbox``, which has one subfolder per table."""
    return start(
        merge,
        every,
        **{
            table: read_inbox(merge.spark, inbox, table, max_files)
            for table in merge.delivered
        },
    )


def backfill(merge: Merge, num_batches: int = 3) -> DataFrame:
    """Replay the full source tables through a merge in arrival order and return its result.

    The rows are written to ``<folder>/inbox``, which can receive live data afterwards. The stream stops after each
    batch and restarts from its checkpoint for the next, as it does when run by a scheduler.
    """
    inbox = f"{merge.folder}/inbox"
    batches = {
        table: split_into_even_batches(merge.model.sources, table, num_batches)
        for table in merge.delivered
    }
    for batch_number in range(num_batches):
        for table in merge.delivered:
            batches[table][batch_number].write.mode("append").parquet(
                f"{inbox}/{table}"
            )
        start_inbox_stream(merge, inbox).awaitTermination()
    return merge.read()
