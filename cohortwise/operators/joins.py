"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cohortwise.functions.sql import quote_identifier
from cohortwise.runtime import checkpoint, materialise, stage

# A key with more rows than this is treated as a hot key.
HOT_KEY_ROWS = 10_000

# Maximum number of hot keys to broadcast. Any key beyond this limit has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    sizes: DataFrame | None = None,
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per join key and may be equally large.

    Rows with hot keys use a broadcast join to avoid a shuffle; all others use a shuffle join.
    ``sizes`` holds the row count per key as ``weight``, and is computed if omitted.
    Set ``is_stored`` if the lookup is already materialised, so it is read twice without checkpointing.
    """
    on = list(on)
    if sizes is None:
        sizes = rows.groupBy(*on).agg(expr("count(*) AS weight"))
    hot_key_counts = (
        sizes.filter(f"weight > {HOT_KEY_ROWS}")
        .orderBy(desc("weight"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = materialise(hot_key_counts.select(*on))
    if hot_keys.isEmpty():
        return rows.join(lookup, on, how)
    hot_keys = broadcast(hot_keys)
    lookup = lookup if is_stored else checkpoint(lookup)
    broadcast_joined = rows.join(hot_keys, on, "left_semi").join(
        broadcast(lookup.join(hot_keys, on, "left_semi")), on, how
    )
    return broadcast_joined.unionByName(
        rows.join(hot_keys, on, "left_anti").join(lookup, on, how)
    )


def with_cluster_stats(
    rows: DataFrame, cluster_stats: DataFrame, key: str = "cluster", **stat_exprs: str
) -> DataFrame:
    """Left join named SQL expressions over ``cluster_stats`` onto ``rows``, matching ``key`` to ``cluster``.

    Unmatched rows get nulls. The statistics are broadcast if small. Otherwise ``rows`` is staged, and only the
    statistics for hot clusters are broadcast.
    """
    cluster_stats = materialise(cluster_stats)
    lookup = cluster_stats.selectExpr(
        f"cluster AS {key}", *(f"{sql} AS {name}" for name, sql in stat_exprs.items())
    )
    if cluster_stats.isLocal():
        joined = rows.join(broadcast(lookup), key, "left")
    else:
        joined = join_skewed(stage(rows), lookup, [key], how="left")
    return joined.selectExpr(*map(quote_identifier, rows.columns), *stat_exprs)
