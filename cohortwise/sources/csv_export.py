"""Strict line-by-line parsing of raw CSV exports, with a validation status for each line.

Spark's CSV reader pads short records, reads past unclosed quotes and parses ``1d`` or ``0x10``
as numbers. This parser rejects such lines and treats such numbers as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortwise.columns import CUSTOMER_ID, EXPORT_COLUMNS, FEATURES, NUMERIC_COLUMNS
from cohortwise.functions.sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_in,
    to_sql_literal,
    without_codegen,
)
from cohortwise.operators.rows import missing_as_null
from cohortwise.runtime import broadcast_if_small
from cohortwise.sources.tables import (
    QUOTED_FIELD_PATTERN,
    FIELD_PATTERN,
    NULL_MARKERS,
    UNCLOSED_QUOTE_PATTERN,
)

ACCEPTED = "ok"
BAD_SHAPE = "bad_shape"
BAD_ID = "bad_id"

# Record schema. Counts are also doubles because exports write them as "2.0".
RECORD_TYPES = {
    name: (
        "bigint"
        if name == CUSTOMER_ID
        else "double" if name in FEATURES + NUMERIC_COLUMNS else "string"
    )
    for name in EXPORT_COLUMNS
}

_INTEGER = rf"^{INTEGER_PATTERN}\z"
_NUMBER = rf"^ *{DECIMAL_PATTERN} *\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as rows of ``file_name``, ``line_no`` (1-based per file) and ``line_text``.

    An initial scan counts the lines in each file split, so lines are numbered without shuffling or storing the text.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        expr("count(*) AS size"), expr("min(serial) AS first")
    )
    splits_df = splits_df.selectExpr(
        "*", "sum(size) OVER (PARTITION BY file_name ORDER BY split) - size AS before"
    )
    line_no_sql = """if(serial - first BETWEEN 0 AND size - 1, before + serial - first + 1,
        raise_error(concat(file_name, ' changed or was split differently between two scans'))) AS line_no"""
    joined_df = lines_df.join(
        broadcast_if_small(splits_df), ["file_name", "split"], "left"
    )
    return joined_df.selectExpr("file_name", line_no_sql, "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed columns with a validation ``status``, skipping headers and empty lines.

    A line is ``bad_shape`` if it has the wrong number of fields or an unclosed quote, and ``bad_id``
    if its first field is not a 64-bit integer. Only rejected lines keep their ``line_text``, and all
    their record columns are null. An invalid number becomes null without rejecting the line.
    """
    raw_fields_sql = f"regexp_extract_all(concat(',', line_text), {to_sql_literal(f',({FIELD_PATTERN})')})"
    unquote_sql = (
        f"""if(startswith(f, '"') AND f RLIKE {to_sql_literal("^" + QUOTED_FIELD_PATTERN)}, """
        """replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    fields_sql = f"""CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
                      WHEN line_text RLIKE {to_sql_literal(UNCLOSED_QUOTE_PATTERN)} THEN array()
                      ELSE transform({raw_fields_sql}, f -> {unquote_sql}) END"""
    status_sql = f"""CASE WHEN size(fields) != {len(RECORD_TYPES)} THEN '{BAD_SHAPE}'
                      WHEN {_cast_field_sql("get(fields, 0)", "bigint")} IS NULL THEN '{BAD_ID}' ELSE '{ACCEPTED}' END"""

    # The explode blocks predicate pushdown, so filtering on status does not split each line a second time.
    validated_df = (
        lines_df.filter("line_no != 1 AND line_text != ''")
        .selectExpr(
            "file_name",
            "line_no",
            "line_text",
            f"explode(array({fields_sql})) AS fields",
        )
        .selectExpr("*", f"{status_sql} AS status")
    )
    record_exprs = (
        f"if(status = '{ACCEPTED}', {without_codegen(_cast_field_sql(f'get(fields, {position})', dtype))}, NULL) AS {name}"
        for position, (name, dtype) in enumerate(RECORD_TYPES.items())
    )
    raw_text_sql = f"if(status = '{ACCEPTED}', NULL, line_text) AS line_text"
    return missing_as_null(
        validated_df.selectExpr(
            "file_name", "line_no", "status", *record_exprs, raw_text_sql
        )
    )


def _cast_field_sql(field: str, dtype: str) -> str:
    if dtype == "bigint":
        return f"if({field} RLIKE {to_sql_literal(_INTEGER)}, try_cast({field} AS bigint), NULL)"
    if dtype == "double":
        return f"if({field} RLIKE {to_sql_literal(_NUMBER)}, try_cast({field} AS double), NULL)"
    return f"if({is_in(field, NULL_MARKERS)}, NULL, {field})"
