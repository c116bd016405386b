"""Distributed nearest-neighbour search with spatial pruning, for tables too large to broadcast.

Each query row first searches its home block. The result bounds the search radius, so only the other (remote)
blocks within that radius are searched next. Blocks with many queries are replicated across tasks to handle skew.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
)

from cohortwise.functions.arrays import column, columns_to_matrix
from cohortwise.operators.directory import Directory
from cohortwise.operators.neighbours import Blocks, select_halo_candidates
from cohortwise.operators.points import count_duplicates
from cohortwise.runtime import (
    broadcast_if_small,
    get_parallelism,
    create_local_dataframe,
    trigger_context_cleanup,
    stage,
)

# Target number of query rows per task.
ROWS_PER_TASK = 100_000

# Takes a block's points and query rows, and returns columns with one value per query. The first is the ``distance``
# to minimise. A query's ``_reach`` (search radius) is infinite in its home block and the home distance elsewhere.
BlockSearchFn = Callable[[pa.Table, pa.Table], dict[str, np.ndarray]]


def with_best_search_result(
    blocks: Blocks, queries_df: DataFrame, search_fn: BlockSearchFn, schema: str
) -> DataFrame:
    """Add the structs ``home`` (the result from the row's own ``block``) and ``best`` (the minimum over all blocks).

    ``queries_df`` must have the blocks' coordinate columns. A result's ``distance`` must never be less than the
    distance to the block's bounding box.
    """
    results_df = _search_blocks(
        blocks, queries_df, search_fn, schema, blocks.directory, F.min("_away")
    )
    return results_df.withColumn("best", least("home", "_away")).drop("_away")


def with_all_search_results(
    blocks: Blocks,
    queries_df: DataFrame,
    search_fn: BlockSearchFn,
    schema: str,
    directory: Directory | None = None,
) -> DataFrame:
    """Add ``answers``: the results from the row's own ``block`` and all blocks nearer than the home ``distance``.

    Distances to blocks come from ``directory``, which defaults to ``blocks.directory``.
    """
    results_df = _search_blocks(
        blocks,
        queries_df,
        search_fn,
        schema,
        directory or blocks.directory,
        collect_list("_away"),
    )
    all_results = expr("array_append(sort_array(coalesce(_away, array())), home)")
    return results_df.withColumn("answers", all_results).drop("home", "_away")


def with_pooled_knn_result(
    blocks: Blocks,
    queries_df: DataFrame,
    neighbours: int,
    search_fn: BlockSearchFn,
    schema: str,
) -> DataFrame:
    """Add result columns computed from each row's k nearest ``neighbours`` across all blocks.

    ``queries_df`` must hold materialised, deduplicated vectors. The ``distance`` returned by ``search_fn`` is an upper
    bound on the neighbour distances and is not part of ``schema``. Queries with a remote block within that radius are
    rerun against their home block plus halo points from the remote blocks. Halo points are deduplicated per
    destination block, and per-row neighbour lists are never written. The result is materialised.
    """
    dims = blocks.dims
    directory = blocks.directory
    input_columns = queries_df.columns
    result_schema = f"{queries_df.schema.toNullable().toDDL()}, {schema}"

    def append_results(queries: pa.Table, results: dict) -> pa.Table:
        result_columns = {
            name: values for name, values in results.items() if name != "distance"
        }
        return pa.table(
            {name: queries[name] for name in input_columns} | result_columns
        )

    def search_home_block(block_points: pa.Table, queries: pa.Table) -> pa.Table:
        results = search_fn(block_points, queries)
        remote_blocks = _onward(
            directory,
            columns_to_matrix(queries, dims),
            results["distance"],
            block_points["block"][0].as_py(),
        )
        radius = pa.array(results["distance"], mask=np.diff(remote_blocks.offsets) == 0)
        return append_results(
            queries,
            results
            | {"block": queries["block"], "_reach": radius, "_onward": remote_blocks},
        )

    def run_per_block(
        target_blocks: Blocks,
        df: DataFrame,
        block_fn: Callable[..., pa.Table],
        output_schema: str,
    ) -> DataFrame:
        return _apply_per_block(
            target_blocks, df, block_fn, output_schema, dealt_by=dims
        )

    def cleanup_and_stage(df: DataFrame) -> DataFrame:
        trigger_context_cleanup(df.sparkSession)
        return stage(df)

    home_queries_df = blocks.layout.place(queries_df)
    home_results_df = cleanup_and_stage(
        run_per_block(
            blocks,
            home_queries_df,
            search_home_block,
            f"{result_schema}, block int, _reach double, _onward array<int>",
        )
    )
    remote_queries_df = home_results_df.selectExpr(
        *dims, "block AS home", "_reach AS reach", "explode(_onward) AS block"
    )
    halo_schema = blocks.points.drop("block").schema.toNullable()

    def select_halo_points(block_points: pa.Table, queries: pa.Table) -> pa.Table:
        return select_halo_candidates(
            block_points.select(halo_schema.names), queries, dims, neighbours
        )

    halo_df = run_per_block(
        blocks,
        remote_queries_df,
        select_halo_points,
        f"block int, {halo_schema.toDDL()}",
    ).distinct()
    blocks_with_halo = blocks.narrowed(blocks.points.unionByName(halo_df))
    boundary_queries_df = home_results_df.filter("size(_onward) > 0").select(
        *input_columns, "block"
    )
    boundary_results_df = cleanup_and_stage(
        run_per_block(
            blocks_with_halo,
            boundary_queries_df,
            lambda block_points, queries: append_results(
                queries, search_fn(block_points, queries)
            ),
            result_schema,
        )
    )
    return (
        home_results_df.filter("size(_onward) = 0")
        .select(boundary_results_df.columns)
        .union(boundary_results_df)
    )


def _onward(
    directory: Directory, points: np.ndarray, reach: np.ndarray, home: int
) -> pa.ListArray:
    """Return the IDs of the blocks within each point's search radius (``reach``), excluding ``home``."""
    query_idx, block_ids = directory.within(points, reach)
    remote_idx = np.flatnonzero(block_ids != home)
    remote_idx = remote_idx[np.argsort(query_idx[remote_idx])]
    offsets = np.searchsorted(query_idx[remote_idx], np.arange(len(points) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, block_ids[remote_idx].astype(np.int32))


def _search_blocks(
    blocks: Blocks,
    queries_df: DataFrame,
    search_fn: BlockSearchFn,
    schema: str,
    directory: Directory,
    agg_expr: Column,
) -> DataFrame:
    """Add ``home`` (the home block result) and ``_away`` (aggregated results from any remote blocks in the search radius)."""
    dims = blocks.dims
    result_type = f"struct<{schema}>"

    def search_as_struct(block_points: pa.Table, queries: pa.Table) -> pa.StructArray:
        results = search_fn(block_points, queries)
        return pa.StructArray.from_arrays(list(results.values()), list(results))

    def search_home_block(block_points: pa.Table, queries: pa.Table) -> pa.Table:
        home_results = search_as_struct(block_points, queries)
        remote_blocks = _onward(
            directory,
            columns_to_matrix(queries, dims),
            home_results.field("distance").to_numpy(),
            block_points["block"][0].as_py(),
        )
        passthrough = queries.drop_columns(["_task", "_reach", "block"])
        return passthrough.append_column("home", [home_results]).append_column(
            "_onward", [remote_blocks]
        )

    def search_remote_block(block_points: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table(
            {"_row": queries["_row"], "_away": search_as_struct(block_points, queries)}
        )

    indexed_df = stage(queries_df.withColumn("_row", monotonically_increasing_id()))
    passthrough_schema = indexed_df.drop("block").schema
    home_queries_df = indexed_df.withColumn("_reach", lit(np.inf))
    home_results_df = stage(
        _apply_per_block(
            blocks,
            home_queries_df,
            search_home_block,
            f"{passthrough_schema.toDDL()}, home {result_type}, _onward array<int>",
        )
    )
    remote_queries_df = home_results_df.select(
        *passthrough_schema.names,
        expr("home.distance AS _reach"),
        explode("_onward").alias("block"),
    )
    remote_results_df = _apply_per_block(
        blocks,
        remote_queries_df,
        search_remote_block,
        f"_row bigint, _away {result_type}",
    )
    return home_results_df.join(
        remote_results_df.groupBy("_row").agg(agg_expr.alias("_away")), "_row", "left"
    ).drop("_row", "_onward")


def _apply_per_block(
    blocks: Blocks,
    queries_df: DataFrame,
    block_fn: Callable[..., pa.Table],
    schema: str,
    dealt_by: Sequence[str] = ("_row",),
) -> DataFrame:
    """Apply ``block_fn`` to every block that has queries, salting by the ``dealt_by`` columns to limit rows per task."""
    spark = queries_df.sparkSession
    query_counts = count_duplicates(queries_df, ["block"]).toArrow()
    replica_counts = -(-column(query_counts, "weight") // ROWS_PER_TASK)
    task_ranges = zip(
        column(query_counts, "block"),
        np.cumsum(replica_counts) - replica_counts,
        replica_counts,
    )
    task_ranges_df = broadcast_if_small(
        create_local_dataframe(spark, task_ranges, "block int, _first int, _copies int")
    )
    replica_task_ids = expr("explode(sequence(_first, _first + _copies - 1))")
    replicated_points_df = blocks.points.join(task_ranges_df, "block").withColumn(
        "_task", replica_task_ids
    )
    task_id = col("_first") + pmod(F.hash(*dealt_by), "_copies")
    salted_queries_df = queries_df.join(task_ranges_df, "block").select(
        *queries_df.columns, task_id.alias("_task")
    )
    n_partitions = max(min(int(replica_counts.sum()), 16 * get_parallelism(spark)), 1)
    replicated_points_df, salted_queries_df = (
        df.toDF(*df.columns).repartitionById(n_partitions, "_task")
        for df in (replicated_points_df, salted_queries_df)
    )
    return (
        replicated_points_df.groupBy("_task")
        .cogroup(salted_queries_df.groupBy("_task"))
        .applyInArrow(block_fn, schema)
    )
