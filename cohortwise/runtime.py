"""Spark session helpers: shared scratch storage, checkpointing and size-limited collects and broadcasts."""

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row limit for broadcasting a lookup table. Larger tables use a shuffle join.
BROADCAST_ROWS = 100_000

# Row limit for collecting fitted state (centres, per-cluster statistics) to the driver.
MODEL_ROWS = 1_000_000

# Up to this input size, scanning twice is cheaper than checkpointing a small result first.
CHEAP_INPUT_BYTES = 1 << 30


class TooLargeError(ValueError):
    """A table that should scale with model size rather than customer count exceeded its row limit."""


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for jobs with many short steps. These settings do not affect results."""
    return (
        SparkSession.builder.appName("cohortwise")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. The setting is required on a cluster,
    where a temporary directory would be visible to only one node.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder on shared storage")
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{shared_folder(spark)}/cohortwise/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that later scans can prune columns and partitions.

    Iterative joins must use this: a checkpoint retains its plan's size estimate, and joins multiply the estimates.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    write_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.write.options(**write_options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Run garbage collection so that Spark frees the shuffle files and broadcasts of unreferenced plans.

    Spark frees them only after the driver garbage-collects their handles, and it forces a GC only every 30 minutes.
    Jobs with hundreds of steps should call this between phases. It also shrinks the driver heap.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_partition_count(spark: SparkSession, rows: int, per_task: int) -> int:
    """Return a partition count that uses all cores and keeps each task within ``per_task`` rows."""
    return max(get_parallelism(spark), math.ceil(rows / per_task))


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a scanned, staged or checkpointed DataFrame."""
    return df.rdd.getNumPartitions()


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum Spark's size estimates for the plan's input tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored DataFrame across all cores only if it would leave at least half of them idle."""
    parallelism = get_parallelism(df.sparkSession)
    return df.repartition(parallelism) if 2 * partition_count(df) <= parallelism else df


def collect_if_small(df: DataFrame, limit: int | None = None) -> pa.Table | None:
    """Collect a DataFrame to Arrow, or return None if it exceeds ``limit`` rows (default ``MODEL_ROWS``)."""
    limit = MODEL_ROWS if limit is None else limit
    table = df.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def collect_bounded(
    df: DataFrame, description: str, limit: int | None = None
) -> pa.Table:
    """Collect a DataFrame to Arrow, raising instead of truncating if it exceeds the row limit."""
    if (table := collect_if_small(df, limit)) is None:
        raise TooLargeError(
            f"More than {MODEL_ROWS if limit is None else limit:,} {description}"
        )
    return table


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame for reuse: in memory if it is small enough to broadcast, otherwise as a checkpoint.

    If the input is large, the result is checkpointed before the size check so that the input is scanned only once.
    """
    if df.isLocal():
        return df
    checkpointed_df = (
        checkpoint(df) if estimate_input_bytes(df) > CHEAP_INPUT_BYTES else None
    )
    head = (
        (df if checkpointed_df is None else checkpointed_df)
        .limit(BROADCAST_ROWS + 1)
        .toArrow()
    )
    if head.num_rows > BROADCAST_ROWS:
        return checkpoint(df) if checkpointed_df is None else checkpointed_df
    return df.sparkSession.createDataFrame(head, df.schema.toNullable())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a join input and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    df = materialise(df)
    return broadcast(df) if df.isLocal() else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples or mappings without launching Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
