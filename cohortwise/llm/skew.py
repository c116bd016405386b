"""Joins and pair generation that stay balanced under key skew. All are plain DataFrame plans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from cohortwise import runtime

# Target number of rows per salt value of a key.
ROWS_PER_SALT = 256

# Caps both the number of hot keys salted and the salts per key. Keys past the cap each hold under 1/4,096 of the rows.
_MAX_SALTED_KEYS = 4096


def is_broadcastable(staged: DataFrame) -> bool:
    """Return whether a staged table with fixed-width rows is small enough to broadcast."""
    return staged.count() <= runtime.BROADCAST_ROWS


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Stage a table with fixed-width rows for a join with one that is much larger in bytes, such as the texts.

    Uses a broadcast join if the table is small and a shuffle hash join otherwise, so the large side is never sorted.
    """
    staged = runtime.stage(df)
    return (
        broadcast(staged) if is_broadcastable(staged) else staged.hint("shuffle_hash")
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys to spread them across tasks.

    The ``weight`` column of ``lookup`` holds each key's row count and is dropped from the result. Each row's salt
    is derived from a hash of its ``spread_by`` column.
    """
    salt_count_expr = least(
        ceil(col("weight") / ROWS_PER_SALT), lit(_MAX_SALTED_KEYS)
    ).alias("_salts")
    hot_keys = (
        lookup.filter(col("weight") > ROWS_PER_SALT)
        .orderBy(desc("weight"), on)
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(on, salt_count_expr))
    n_salts = coalesce("_salts", lit(1))
    salted_rows = rows.join(salt_counts, on, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    salted_lookup = lookup.join(salt_counts, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(salted_lookup.drop("_salts", "weight"), [on, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with fixed-width rows, broadcasting it if small and using :func:`join_salted` if not."""
    staged = runtime.stage(lookup)
    if is_broadcastable(staged):
        return rows.join(broadcast(staged.drop("weight")), on, how)
    return join_salted(rows, staged, on, spread_by, how)


def compute_degrees(pairs: DataFrame, name: str) -> DataFrame:
    """Return each vertex in columns ``a`` and ``b`` as column ``name``, with its degree as ``weight``."""
    return (
        pairs.select(explode(array("a", "b")).alias(name))
        .groupBy(name)
        .agg(count("*").alias("weight"))
    )


def join_endpoints(pairs: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Add the ``value`` of endpoints ``a`` and ``b`` to each pair as ``first`` and ``second``.

    ``lookup`` has one row per endpoint, with its ``weight`` from :func:`compute_degrees`. High-degree vertices are
    salted to spread their pairs across tasks.
    """
    for join_key, spread_by, output_col in (("a", "b", "first"), ("b", "a", "second")):
        pairs = join_salted(
            pairs,
            lookup.selectExpr(
                f"{on} AS {join_key}", "weight", f"value AS {output_col}"
            ),
            join_key,
            spread_by,
        )
    return pairs


def tiled(rows: DataFrame, spread_by: str) -> DataFrame:
    """Replicate the rows of large groups into tiles so that any two rows of a group are paired in exactly one tile.

    The ``parts`` column holds the number of partitions in a row's group, and each pair of partitions forms a ``tile``.
    Two rows in a tile are paired if their ``side`` values sum to 0.
    """
    partitioned = rows.withColumn("_part", pmod(xxhash64(spread_by), "parts"))
    replicated = partitioned.withColumn(
        "_other", explode(sequence(lit(0), col("parts") - 1))
    )
    tile = least("_part", "_other") * col("parts") + greatest("_part", "_other")
    side = signum(col("_part") - col("_other")).cast("tinyint")
    return replicated.withColumns({"tile": tile, "side": side}).drop(
        "parts", "_part", "_other"
    )
