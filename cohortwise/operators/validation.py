"""Data quality checks to run on an export before clustering."""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import NumericType

from cohortwise.columns import (
    FEATURES,
    INSPECTION_FLAG_COLUMN,
    PORTFOLIOS,
    SEGMENT_COLUMN,
    SEGMENTS,
)
from cohortwise.functions.sql import finite_or_null, is_in, quote_identifier
from cohortwise.runtime import create_local_dataframe

# Allowed values for each string column.
_FLAGS = ("Y", "y", "N", "n")
ALLOWED_TEXT = {
    SEGMENT_COLUMN: SEGMENTS,
    "customer_portfolio": PORTFOLIOS,
    "active_customer": _FLAGS,
    INSPECTION_FLAG_COLUMN: _FLAGS,
}


class UnusableFeatureWarning(UserWarning):
    """A feature column is missing from the export or is not numeric."""


def find_unusable_features(
    export: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, str]:
    """Map each unusable feature to its reason, 'absent' or 'not numeric', and emit a warning for each."""
    column_types = {field.name: field.dataType for field in export.schema}
    problems = {
        name: "not numeric" if name in column_types else "absent"
        for name in features
        if not isinstance(column_types.get(name), NumericType)
    }
    for name, problem in problems.items():
        warnings.warn(
            f"The feature {name!r} is {problem}", UnusableFeatureWarning, stacklevel=2
        )
    return problems


def profile_columns(
    export: DataFrame, allowed_values: Mapping[str, Sequence[str]] = ALLOWED_TEXT
) -> DataFrame:
    """Return one row per column with its null, invalid and negative counts and its min, mean and max, in a single scan.

    Invalid values are NaN, infinities, and strings outside the column's ``allowed_values``.
    """

    def build_stack_args(index: int, field) -> str:
        name = quote_identifier(field.name)
        if isinstance(field.dataType, NumericType):
            value_sql = finite_or_null(name)
            is_valid_sql = f"{finite_or_null(name)} IS NOT NULL"
        else:
            value_sql = "double(NULL)"
            is_valid_sql = (
                is_in(name, allowed_values[field.name])
                if field.name in allowed_values
                else "true"
            )
        return f"{index}, {name} IS NULL, {is_valid_sql}, {value_sql}"

    fields = list(enumerate(export.schema))
    stats_df = (
        export.selectExpr(
            f"stack({len(fields)}, {', '.join(build_stack_args(*field) for field in fields)}) AS (slot, absent, usable, value)"
        )
        .groupBy("slot")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(absent) AS n_null"),
            expr("count_if(NOT absent AND NOT usable) AS n_invalid"),
            expr("count_if(value < 0) AS n_negative"),
            expr("min(value) AS min_value"),
            expr("avg(value) AS mean_value"),
            expr("max(value) AS max_value"),
        )
    )
    columns_df = create_local_dataframe(
        export.sparkSession,
        [
            (index, field.name, isinstance(field.dataType, NumericType))
            for index, field in fields
        ],
        "slot int, column_name string, is_numeric boolean",
    )
    return columns_df.join(broadcast(stats_df), "slot", "left").selectExpr(
        "column_name",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in ("n_rows", "n_null", "n_invalid")
        ),
        "if(is_numeric, coalesce(n_negative, 0), NULL) AS n_negative",
        "min_value",
        "mean_value",
        "max_value",
    )
