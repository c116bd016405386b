"""Column names and column groups of the customer export."""

CUSTOMER_ID = "customer_id"
CLTV_COLUMN = "actual_cltv"
TENURE_COLUMN = "actual_lifetime_duration"
PRODUCT_COUNT_COLUMN = "num_cross_sold_ly"
SEGMENT_COLUMN = "customer_segment"
INSPECTION_FLAG_COLUMN = "insp_flag"

# Input features for clustering.
MONETARY_FEATURES = (CLTV_COLUMN, "current_year_fap", "future_lifetime_value")
FEATURES = (
    *MONETARY_FEATURES,
    TENURE_COLUMN,
    PRODUCT_COUNT_COLUMN,
    "clm_over_profit_hitcount",
)
LIFETIME_VALUE_COLUMNS = (CLTV_COLUMN, "future_lifetime_value")

# Explanatory columns are only used to profile clusters: categorical columns by mode, numeric columns by mean.
CATEGORICAL_COLUMNS = (SEGMENT_COLUMN, "customer_portfolio", "active_customer")
NUMERIC_COLUMNS = (
    "current_gwp",
    "last_year_gwp",
    "gep_fin_full",
    "gec_fin_full",
    "clm_inc_full",
    "weighted_plan_loss_ratio",
    "actual_loss_ratio",
    "expected_lifetime_value",
    "total_score",
)
EXPLANATORY_COLUMNS = (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)

TEXT_COLUMNS = (*CATEGORICAL_COLUMNS, INSPECTION_FLAG_COLUMN)
EXPORT_COLUMNS = (
    CUSTOMER_ID,
    "client_name",
    *FEATURES,
    *TEXT_COLUMNS,
    *NUMERIC_COLUMNS,
)

# Legacy score-based segments, ordered best to worst. Segment C is neither premium nor low.
SEGMENTS = ("A+", "A", "A-", "B", "C", "D", "E", "F")
PREMIUM_SEGMENTS = ("A+", "A", "A-", "B")
LOW_SEGMENTS = ("D", "E", "F")
PORTFOLIOS = ("MID", "DIGITAL")

# Label for customers that density-based clustering does not assign to any cluster.
NOISE_LABEL = -1


def get_dimension_columns(count: int) -> tuple[str, ...]:
    """Return the column names for the dimensions of a feature vector: x1, x2 and so on."""
    return tuple(f"x{index}" for index in range(1, count + 1))
