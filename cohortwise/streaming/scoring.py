"""Score customer updates as they arrive."""

from pyspark.sql import DataFrame

from cohortwise.operators.scoring import Model, near_boundary
from cohortwise.sources.output import OutputFolder
from cohortwise.streaming.source import append_distinct, build_scored_stream


def score_stream(feed_df: DataFrame, model: Model, output: OutputFolder) -> DataFrame:
    """Append each distinct update once, with its cluster, distances and boundary flag, and return the table.

    Streaming state deduplicates updates by ID, however late they arrive, so a micro-batch never reads the table.
    """
    scored_df = build_scored_stream(feed_df, model, output).selectExpr(
        "*", f"{near_boundary()} AS near_boundary"
    )
    return append_distinct(scored_df, output, "scored.parquet")
