"""Streaming source for the update feed, and sinks shared by the streaming jobs.

Each job processes all available data and then stops, so it can run on any schedule. The next run
resumes from a checkpoint stored alongside the job's outputs. No job uses an event-time watermark,
so late updates are always processed. Keyed state is therefore never evicted, and is stored in
RocksDB on executor disks rather than on the heap.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortwise.operators.scoring import Model
from cohortwise.sources.book import UPDATE_SCHEMA
from cohortwise.sources.output import OutputFolder

# Cap the micro-batch size when processing a backlog to limit the work lost on failure.
_BATCH_BYTES = 256 * 2**30

# Defaults that the session config can override. Changelog checkpointing uploads only each micro-batch's state changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SCORED_SCHEMA = """
    update_id bigint, customer_id bigint, as_of timestamp_ntz,
    cluster int, dist_assigned double, dist_nearest_other double
"""


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a landing directory of Parquet files, as a stream of updates."""
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", _BATCH_BYTES)
    )

    # The file source accepts only directories and globs. Wrapping the name in braces also matches a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(UPDATE_SCHEMA)
        .option(*rate_limit)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def build_scored_stream(
    feed_df: DataFrame, model: Model, output: OutputFolder
) -> DataFrame:
    """Return a stream of each update's IDs, ``as_of``, ``cluster`` and two distances, without deduplication.

    DataFrame-backed models score with joins and aggregations that streaming does not support. Their scored batches
    are appended to a staging directory and read back as a stream. A batch replayed on restart only adds duplicates.
    """
    schema = StructType.fromDDL(_SCORED_SCHEMA)
    if model.takes_streams:
        return model.score(feed_df).select(*schema.names)

    def append_scored_batch(batch_df: DataFrame, _: int) -> None:
        model.score(batch_df).select(*schema.names).write.parquet(
            staging.path, mode="append"
        )

    staging = output / "relay/scored.parquet"
    staging.create()
    apply_batches(feed_df, output / "relay", append_scored_batch)
    return (
        output.spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", _BATCH_BYTES)
        .parquet(staging.path)
    )


def append_distinct(
    updates_df: DataFrame,
    output: OutputFolder,
    name: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Append each ``update_id`` of a stream to a Parquet table exactly once, and return the table.

    Deduplication state retains every ID, and the sink commits each micro-batch's files atomically. Spark reads only
    committed files; other readers may also see uncommitted files from an interrupted batch.
    """
    writer = (
        updates_df.dropDuplicates(["update_id"])
        .writeStream.format("parquet")
        .option("path", output.path_of(name))
    )
    _run_until_caught_up(
        writer.partitionBy(partition_by) if partition_by else writer, output
    )
    return output.read_parquet(name, updates_df.schema)


def apply_batches(
    stream_df: DataFrame,
    output: OutputFolder,
    batch_fn: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_fn`` with each new micro-batch and its 1-based number. A restart may replay the last batch."""
    _run_until_caught_up(
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: batch_fn(df, batch_id + 1)
        ),
        output,
    )


def _run_until_caught_up(writer: DataStreamWriter, output: OutputFolder) -> None:
    """Process all available data. The query copies the session config on start, so defaults are unset right after."""
    conf = output.spark.conf
    missing_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    for key in missing_keys:
        conf.set(key, _STATE_SETTINGS[key])
    try:
        query = (
            writer.option("checkpointLocation", output.path_of("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in missing_keys:
            conf.unset(key)
    query.awaitTermination()
