"""Compare clusters with the legacy score-based segments.

Nearly every table here derives from one aggregate over the members, :func:`count_by_segment`, with one
row per cluster and segment. Segment matching is case- and whitespace-sensitive.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, desc, expr

from cohortwise.columns import (
    LOW_SEGMENTS,
    NOISE_LABEL,
    PREMIUM_SEGMENTS,
    SEGMENT_COLUMN,
    SEGMENTS,
    CLTV_COLUMN,
)
from cohortwise.functions.sql import (
    escape_csv_field,
    finite_or_null,
    is_in,
    to_sql_literal,
    percent,
    zero_if_constant,
)
from cohortwise.operators.quantiles import unpivot_values
from cohortwise.operators.ranking import with_row_number
from cohortwise.runtime import (
    collect_if_small,
    create_local_dataframe,
    materialise,
    stage,
)

# Maximum number of segments in a SQL literal or in a single row's array.
MAX_SEGMENTS = 10_000

# A mean this small relative to the mean absolute value is floating-point error and is treated as 0.
_CANCELLATION_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ValueTiers:
    """The highest- and lowest-value clusters, each sorted by descending mean CLTV. Tiers overlap with few clusters."""

    high: list[int]
    low: list[int]
    mean_values: dict[int, float]

    @property
    def is_high(self) -> str:
        """SQL predicate for whether a row's ``cluster`` is in the high tier."""
        return is_in("cluster", self.high)

    @property
    def is_low(self) -> str:
        """SQL predicate for whether a row's ``cluster`` is in the low tier."""
        return is_in("cluster", self.low)


def count_by_segment(members: DataFrame) -> DataFrame:
    """Count the members (``n``) by cluster and segment, with the sum and count of their finite CLTV values."""
    cltv_expr = (
        finite_or_null(CLTV_COLUMN)
        if CLTV_COLUMN in members.columns
        else "double(NULL)"
    )
    agg_exprs = (
        "count(*) AS n",
        f"sum({cltv_expr}) AS value_sum",
        f"count({cltv_expr}) AS value_count",
    )
    return materialise(
        members.groupBy(
            "cluster", expr(f"string({SEGMENT_COLUMN}) AS {SEGMENT_COLUMN}")
        ).agg(*map(expr, agg_exprs))
    )


def select_value_tiers(counts: DataFrame, size: int = 3) -> ValueTiers:
    """Select the top and bottom ``size`` clusters by mean CLTV. On ties, the lower cluster id ranks higher."""
    means = counts.groupBy("cluster").agg(
        expr("try_divide(sum(value_sum), sum(value_count)) AS mean")
    )
    means = means.filter("mean IS NOT NULL")
    descending = means.orderBy(desc("mean"), "cluster")
    ascending = means.orderBy("mean", desc("cluster"))
    selected = descending.limit(size).union(ascending.limit(size)).toArrow().to_pydict()
    mean_values = dict(zip(selected["cluster"], selected["mean"]))
    ranked_clusters = sorted(
        mean_values, key=lambda cluster: (-mean_values[cluster], cluster)
    )
    return ValueTiers(ranked_clusters[:size], ranked_clusters[-size:], mean_values)


def largest_share(counts: DataFrame) -> float | None:
    """Return the largest cluster's share of all members, noise included; None if all are noise."""
    sizes = (
        (counts.coalesce(1) if counts.isLocal() else counts)
        .groupBy("cluster")
        .agg(expr("sum(n) AS size"))
    )
    return sizes.selectExpr(
        f"max(size) FILTER (WHERE cluster != {NOISE_LABEL}) / sum(size)"
    ).first()[0]


def format_crosstab_csv(composition: DataFrame) -> DataFrame:
    """Format :func:`compute_cluster_composition` counts as one CSV ``line`` per ``cluster``, segments sorted by name.

    The header row has a null cluster. Segments are not pivoted into columns, so there may be any number of them.
    """
    header_stub = create_local_dataframe(
        composition.sparkSession,
        [(None, None, None)],
        f"cluster int, {SEGMENT_COLUMN} string, cell string",
    )
    header_cells = composition.selectExpr(
        "int(NULL)", SEGMENT_COLUMN, escape_csv_field(SEGMENT_COLUMN)
    ).distinct()
    return (
        header_stub.union(header_cells)
        .union(composition.selectExpr("cluster", SEGMENT_COLUMN, "string(n_customers)"))
        .groupBy("cluster")
        .agg(expr(f"sort_array(collect_list(struct({SEGMENT_COLUMN}, cell))) AS cells"))
        .selectExpr(
            "cluster",
            "concat_ws(',', coalesce(string(cluster), 'cluster'), cells.cell) AS line",
        )
    )


def compute_cluster_composition(counts: DataFrame) -> DataFrame:
    """Compute each cluster's distribution over all observed segments, including zero counts and ignoring nulls."""
    counts = (counts.coalesce(1) if counts.isLocal() else counts).filter(
        f"{SEGMENT_COLUMN} IS NOT NULL"
    )
    segments = counts.select(SEGMENT_COLUMN).distinct()
    collected = collect_if_small(segments, MAX_SEGMENTS)
    return _fill_missing_counts(
        counts, segments if collected is None else collected[SEGMENT_COLUMN].to_pylist()
    ).selectExpr(
        "cluster",
        SEGMENT_COLUMN,
        "n AS n_customers",
        f"{percent('n', 'sum(n) OVER (PARTITION BY cluster)')} AS pct_of_cluster",
    )


def migration_matrix(
    counts: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute the count and percentage of each given segment's members per cluster, including zero counts."""
    return (
        _fill_missing_counts(counts, segments)
        .filter(is_in(SEGMENT_COLUMN, segments))
        .selectExpr(
            SEGMENT_COLUMN,
            _segment_order_expr(segments),
            "cluster",
            "n AS n_customers",
            f"{percent('n', f'sum(n) OVER (PARTITION BY {SEGMENT_COLUMN})')} AS pct_of_segment",
        )
    )


def tier_penetration(
    counts: DataFrame, tiers: ValueTiers, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute the count and percentage of each given segment in the high and low tiers, including empty segments."""
    zero_counts = create_local_dataframe(
        counts.sparkSession,
        [(segment, 0) for segment in segments],
        f"{SEGMENT_COLUMN} string, n bigint",
    )
    return (
        counts.filter(is_in(SEGMENT_COLUMN, segments))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(SEGMENT_COLUMN)
        .agg(
            expr("sum(n) AS n_customers"),
            expr(f"sum(if({tiers.is_high}, n, 0)) AS n_high"),
            expr(f"sum(if({tiers.is_low}, n, 0)) AS n_low"),
        )
        .selectExpr(
            SEGMENT_COLUMN,
            _segment_order_expr(segments),
            "n_customers",
            "n_high",
            f"coalesce({percent('n_high', 'n_customers')}, 0D) AS pct_high",
            "n_low",
            f"coalesce({percent('n_low', 'n_customers')}, 0D) AS pct_low",
        )
    )


def tier_composition(
    counts: DataFrame, tiers: ValueTiers, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Break down each high- and low-tier cluster by the given segments. Percentages exclude null segments."""
    rows = [
        (tier, cluster, tiers.mean_values[cluster])
        for tier in ("high", "low")
        for cluster in getattr(tiers, tier)
    ]
    tier_lookup = create_local_dataframe(
        counts.sparkSession, rows, "tier string, cluster int, mean_cltv double"
    )
    non_null_total = f"sum(nvl2({SEGMENT_COLUMN}, n, 0)) OVER (PARTITION BY cluster)"
    return (
        _fill_missing_counts(
            counts.filter(f"{tiers.is_high} OR {tiers.is_low}"), segments
        )
        .selectExpr(
            "*", f"coalesce({percent('n', non_null_total)}, 0D) AS pct_of_cluster"
        )
        .filter(is_in(SEGMENT_COLUMN, segments))
        .join(broadcast(tier_lookup), "cluster")
        .selectExpr(
            "tier",
            "cluster",
            SEGMENT_COLUMN,
            "mean_cltv",
            "n AS n_customers",
            "pct_of_cluster",
        )
    )


def summarise_alignment(counts: DataFrame, tiers: ValueTiers) -> DataFrame:
    """Return a one-row summary of how well premium and low segments align with high- and low-tier clusters."""
    is_premium = is_in(SEGMENT_COLUMN, PREMIUM_SEGMENTS)
    is_low_segment = is_in(SEGMENT_COLUMN, LOW_SEGMENTS)

    def count_expr(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    premium_in_high = count_expr(f"{is_premium} AND {tiers.is_high}")
    low_in_low = count_expr(f"{is_low_segment} AND {tiers.is_low}")
    return counts.selectExpr(
        f"{count_expr('true')} AS n_customers",
        f"'{','.join(map(str, tiers.high))}' AS high_clusters",
        f"'{','.join(map(str, tiers.low))}' AS low_clusters",
        f"{count_expr(is_premium)} AS n_premium",
        f"{premium_in_high} AS premium_in_high",
        f"{percent(premium_in_high, count_expr(is_premium))} AS premium_capture_pct",
        f"{count_expr(is_low_segment)} AS n_low_segment",
        f"{low_in_low} AS low_in_low",
        f"{percent(low_in_low, count_expr(is_low_segment))} AS low_separation_pct",
        f"{count_expr(f'{is_low_segment} AND {tiers.is_high}')} AS hidden_gems",
        f"{count_expr(f'{is_premium} AND {tiers.is_low}')} AS at_risk",
    )


def find_segment_mismatches(members: DataFrame, tiers: ValueTiers) -> DataFrame:
    """Return members flagged as 'hidden_gem' (low segment, high tier) or 'at_risk' (premium segment, low tier)."""
    return members.selectExpr(
        "*",
        f"""CASE WHEN {is_in(SEGMENT_COLUMN, LOW_SEGMENTS)} AND {tiers.is_high} THEN 'hidden_gem'
                 WHEN {is_in(SEGMENT_COLUMN, PREMIUM_SEGMENTS)} AND {tiers.is_low} THEN 'at_risk' END AS mismatch""",
    ).filter("mismatch IS NOT NULL")


def major_flows(
    counts: DataFrame, segments: Sequence[str] = SEGMENTS, above: int = 500
) -> DataFrame:
    """Compute flows from ``segments`` to clusters. Flows larger than ``above`` get cumulative offsets on both sides."""
    window_keys = {
        "segment": (SEGMENT_COLUMN, "cluster"),
        "cluster": ("cluster", SEGMENT_COLUMN),
    }
    flows = counts.selectExpr(
        SEGMENT_COLUMN,
        "cluster",
        "n AS n_customers",
        f"n > {above} AS is_major",
        *(
            f"n / sum(n) OVER (PARTITION BY {partition_col}) AS {side}_share"
            for side, (partition_col, _) in window_keys.items()
        ),
    ).filter(is_in(SEGMENT_COLUMN, segments))
    offset_exprs = []
    for side, (partition_col, order_col) in window_keys.items():
        window_spec = f"PARTITION BY {partition_col} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        start_expr = f"if(is_major, coalesce(sum(if(is_major, {side}_share, 0D)) OVER ({window_spec}), 0D), NULL)"
        offset_exprs += [
            f"{start_expr} AS {side}_start",
            f"{start_expr} + {side}_share AS {side}_end",
        ]
    return flows.selectExpr("*", *offset_exprs)


def explode_to_groups(
    members: DataFrame, segments: Sequence[str], clusters: Sequence[int] | None = None
) -> DataFrame:
    """Explode each member into segment and cluster rows (``group_type``, ``group_name``), keeping selected groups."""
    cluster_filter = "true" if clusters is None else is_in("cluster", clusters)
    return members.selectExpr(
        "*",
        f"""stack(2, 'segment', if({is_in(SEGMENT_COLUMN, segments)}, {SEGMENT_COLUMN}, NULL),
                     'cluster', if({cluster_filter}, string(cluster), NULL)) AS (group_type, group_name)""",
    ).filter("group_name IS NOT NULL")


def group_homogeneity(
    members: DataFrame, features: Sequence[str], segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute each feature's mean and coefficient of variation for every given segment and every cluster."""
    group_keys = ["group_type", "group_name"]
    placeholders = create_local_dataframe(
        members.sparkSession,
        [
            ("segment", segment, feature_index, None)
            for segment in segments
            for feature_index in range(len(features))
        ],
        "group_type string, group_name string, slot int, value double",
    )
    return (
        unpivot_values(explode_to_groups(members, segments), features, group_keys)
        .union(placeholders.coalesce(1))
        .groupBy(*group_keys, "slot")
        .agg(
            expr("count(value) AS n_values"),
            expr(
                f"if(abs(avg(value)) <= {_CANCELLATION_TOLERANCE}D * avg(abs(value)), 0D, avg(value)) AS mean_value"
            ),
            expr(f"{zero_if_constant('stddev_samp', 'value')} AS deviation"),
        )
        .selectExpr(
            *group_keys,
            f"{to_sql_literal(features)}[slot] AS feature",
            "n_values",
            "mean_value",
            "if(mean_value = 0, 0D, deviation / abs(mean_value)) AS variation",
        )
    )


def _fill_missing_counts(
    counts: DataFrame, segments: Sequence[str] | DataFrame
) -> DataFrame:
    """Add a zero count for each missing combination of an observed cluster and ``segments`` (a list or DataFrame)."""
    clusters = counts.select("cluster").distinct()
    if isinstance(segments, DataFrame):
        grouped_by_page = with_row_number(segments, "place", [SEGMENT_COLUMN]).groupBy(
            expr(f"(place - 1) DIV {MAX_SEGMENTS} AS page")
        )
        pages = stage(grouped_by_page.agg(collect_list(SEGMENT_COLUMN).alias("listed")))
        page_expr = f"explode(sequence(0L, {pages.count() - 1})) AS page"
        clusters = clusters.selectExpr("cluster", page_expr).join(pages, "page")
    else:
        clusters = clusters.selectExpr(
            "cluster", f"{to_sql_literal(segments)} AS listed"
        )
    zero_counts = clusters.selectExpr(
        "cluster", f"explode(listed) AS {SEGMENT_COLUMN}", "0L AS n"
    )
    return (
        counts.select("cluster", SEGMENT_COLUMN, "n")
        .union(zero_counts)
        .groupBy("cluster", SEGMENT_COLUMN)
        .agg(expr("sum(n) AS n"))
    )


def _segment_order_expr(segments: Sequence[str]) -> str:
    return f"int(array_position({to_sql_literal(segments)}, {SEGMENT_COLUMN})) AS segment_order"
