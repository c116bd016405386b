"""Row filtering, column selection and numeric cleaning for a run."""

import re
import warnings
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import FloatType, IntegralType

from cohortwise.columns import INSPECTION_FLAG_COLUMN, NOISE_LABEL
from cohortwise.functions.sql import (
    DECIMAL_PATTERN,
    clamp,
    finite_or_null,
    to_sql_literal,
    quote_identifier,
)
from cohortwise.operators.quantiles import quantiles
from cohortwise.operators.ranking import with_row_number
from cohortwise.runtime import checkpoint

# Limits up to this size use a top-k query; larger limits filter on a global row number.
TOP_K_ROWS = 1_000_000


class SkippedSettingWarning(UserWarning):
    """A configured filter or column is invalid for the DataFrame and was skipped."""


def _warn_or_raise(message: str, strict: bool) -> None:
    if strict:
        raise ValueError(message)
    warnings.warn(f"{message}; skipped", SkippedSettingWarning, stacklevel=3)


def resolve_columns(
    df: DataFrame, names: Iterable[str], strict: bool = False
) -> tuple[str, ...]:
    """Resolve column names case-insensitively. Skip unknown names with a warning, or raise if ``strict``."""
    columns_by_lower_name = {name.lower(): name for name in df.columns}
    resolved = []
    for name in dict.fromkeys(name.lower() for name in names):
        if name in columns_by_lower_name:
            resolved.append(columns_by_lower_name[name])
        else:
            _warn_or_raise(f"The table has no column {name!r}", strict)
    return tuple(resolved)


def apply_filters(
    df: DataFrame, filters: Iterable[str], strict: bool = False
) -> DataFrame:
    """Return the rows that match every ``COLUMN=VALUE`` filter.

    Y and N match case-insensitively, numbers are compared numerically, and all other values are
    compared as strings. Nulls never match. A filter with no equals sign or an unknown column is
    skipped with a warning, or raises if ``strict``.
    """
    fields = {field.name.lower(): field for field in df.schema}
    for filter_spec in filters:
        name, separator, value = (part.strip() for part in filter_spec.partition("="))
        if not separator:
            _warn_or_raise(
                f"The filter {filter_spec!r} is not of the form COLUMN=VALUE", strict
            )
        elif name.lower() not in fields:
            _warn_or_raise(
                f"The filter {filter_spec!r} names an unknown column", strict
            )
        else:
            field = fields[name.lower()]
            df = df.filter(
                _equality_predicate(quote_identifier(field.name), field.dataType, value)
            )
    return df


def _equality_predicate(column: str, kind: object, value: str) -> str:
    """Build a SQL equality predicate, using the column's native type where possible for Parquet predicate pushdown."""
    if value in ("Y", "y", "N", "n"):
        return f"string({column}) IN ('{value.upper()}', '{value.lower()}')"
    if not re.fullmatch(DECIMAL_PATTERN, value):
        return f"string({column}) = {to_sql_literal(value)}"
    if isinstance(kind, IntegralType):
        number = Decimal(value)
        return (
            f"{column} = {int(number)}"
            if -(2**63) <= number < 2**63 and number == int(number)
            else "false"
        )
    if isinstance(kind, FloatType):
        return f"{column} = float({to_sql_literal(float(value))})"
    return f"try_cast({column} AS double) = {to_sql_literal(float(value))}"


def exclude_flagged(
    df: DataFrame, flag_column: str = INSPECTION_FLAG_COLUMN
) -> DataFrame:
    """Drop rows flagged Y or y, keeping null flags. Return the input unchanged if the column is missing."""
    if flag_column.lower() not in (name.lower() for name in df.columns):
        return df
    return df.filter(
        f"{quote_identifier(flag_column)} IS NULL OR string({quote_identifier(flag_column)}) NOT IN ('Y', 'y')"
    )


def drop_noise(labelled_df: DataFrame) -> DataFrame:
    """Drop the rows that belong to no cluster."""
    return labelled_df.filter(f"cluster != {NOISE_LABEL}")


def take_first_rows(df: DataFrame, count: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order``, with a zero-based ``row_no`` column."""
    if count <= TOP_K_ROWS:
        row_number_expr = f"row_number() OVER (PARTITION BY 0 ORDER BY {', '.join(map(quote_identifier, order))})"
        return (
            df.orderBy(*order)
            .limit(count)
            .selectExpr("*", f"bigint({row_number_expr}) - 1 AS row_no")
        )
    numbered_df = with_row_number(df, "row_no", order)
    return numbered_df.filter(f"row_no <= {count}").withColumn(
        "row_no", expr("row_no - 1")
    )


def with_generated_id(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based sequential ID in read order. The order is checkpointed to keep the IDs stable."""
    checkpointed_df = checkpoint(
        df.selectExpr("*", "monotonically_increasing_id() AS _read")
    )
    return (
        with_row_number(checkpointed_df, name, ["_read"])
        .withColumn(name, expr(f"{quote_identifier(name)} - 1"))
        .drop("_read")
    )


def _replace(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{expressions.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def missing_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns`` (all by default), preserving data types."""
    target_columns = df.columns if columns is None else columns
    float_dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in ("double", "float") and name in target_columns
    }
    return _replace(
        df,
        {
            name: f"{dtype}({finite_or_null(quote_identifier(name))})"
            for name, dtype in float_dtypes.items()
        },
    )


def downcast_floats(df: DataFrame) -> DataFrame:
    """Cast double columns to float; non-finite and overflowing values become null."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return missing_as_null(
        _replace(
            df, {name: f"float({quote_identifier(name)})" for name in double_columns}
        )
    )


def clip_range(
    df: DataFrame, columns: Sequence[str], low: float, high: float
) -> DataFrame:
    """Clamp columns to a fixed range, as doubles; non-finite values become null."""
    return _replace(
        df,
        {
            name: clamp(finite_or_null(quote_identifier(name)), low, high)
            for name in columns
        },
    )


def cap_at_quantile(
    df: DataFrame, columns: Sequence[str], probability: float
) -> DataFrame:
    """Cap each column at its exact quantile over all rows; non-finite values become null."""
    caps = quantiles(df, {name: (name, probability) for name in columns}).first()
    return _replace(
        df,
        {
            name: clamp(finite_or_null(quote_identifier(name)), high=caps[name])
            for name in columns
        },
    )
