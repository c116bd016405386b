"""Read customer exports from Parquet or CSV."""

import csv
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_csv, inline

from cohortwise.columns import FEATURES, NUMERIC_COLUMNS
from cohortwise.functions.sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    finite_or_null,
    is_in,
    to_sql_literal,
    quote_identifier,
)
from cohortwise.runtime import stage
from cohortwise.sources.csv_records import read_records

# Strings that represent missing values in exports.
NULL_MARKERS = ("", "NULL", "NA", "N/A", "NaN")

# CSV with a header and RFC 4180 quoting: embedded quotes are doubled, and there is no other escape character.
CSV_QUOTING = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Type inference picks the first type whose pattern matches every value in a CSV column.
_TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": rf"{DECIMAL_PATTERN}|[+-]?(?i:inf|infinity)",
    "string": "(?s).*",
}

# A field is quoted only if it starts and ends with a quote; other quotes are literal. Possessive
# quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
QUOTED_FIELD_PATTERN = _QUOTED_TEXT_PATTERN + r'"(?=,|\z)'
FIELD_PATTERN = rf"(?>{QUOTED_FIELD_PATTERN}|[^,]*+)"
UNCLOSED_QUOTE_PATTERN = (
    rf"^(?:(?!{_QUOTED_TEXT_PATTERN}\z){FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"
)


def is_parquet(path: str) -> bool:
    """Return whether a file or directory path has a ``.parquet`` suffix."""
    return path.rstrip("/").lower().endswith(".parquet")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a file or directory as Parquet if its name ends in ``.parquet``, otherwise as CSV with a header.

    Column names are lowercased. Without a ``schema``, CSV types are inferred in an extra pass.
    Files are split across tasks even when quoted fields span lines. An unclosed quote raises an error.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        df = (
            reader.parquet(path) if is_parquet(path) else _read_csv(spark, path, schema)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from error
        raise
    if any(name != name.lower() for name in df.columns):
        df = df.toDF(*(name.lower() for name in df.columns))
    return df if is_parquet(path) or schema else _with_inferred_types(df)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export that will be scanned several times.

    CSV is parsed once and staged. Known numeric columns stay numeric, with unparseable values set to null.
    """
    export_df = read_table(spark, path)
    if is_parquet(path):
        return export_df
    cols_to_cast = [
        name
        for name, dtype in export_df.dtypes
        if dtype == "string" and name in FEATURES + NUMERIC_COLUMNS
    ]
    return stage(
        export_df.withColumns(
            {name: expr(finite_or_null(name)) for name in cols_to_cast}
        )
    )


def _read_csv(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Read CSV, reassembling any multiline records first because Spark's ``multiLine`` mode is not splittable."""
    quoted_lines_df = spark.read.text(path).filter("contains(value, '\"')")
    if quoted_lines_df.filter(col("value").rlike(UNCLOSED_QUOTE_PATTERN)).isEmpty():
        return spark.read.csv(path, schema, **CSV_QUOTING)
    records_df = read_records(spark, path)
    schema = schema or _build_string_schema(
        records_df.filter("record_no = 0").orderBy("file_name").first().record
    )
    parsed_record = from_csv(
        "record", schema, {name: str(value) for name, value in CSV_QUOTING.items()}
    )

    # The generator blocks projection pushdown, so each record is parsed once however many fields are selected.
    return records_df.filter("record_no > 0 AND trim(record) != ''").select(
        inline(array(parsed_record))
    )


def _build_string_schema(header: str) -> str:
    """Build an all-string DDL schema, disambiguating empty or duplicate names by column index as Spark does."""
    [names] = csv.reader([header])
    name_counts = Counter(map(str.lower, names))
    names = [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]
    return ", ".join(f"{quote_identifier(name)} string" for name in names)


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Infer and cast column types. Spark's inference supports one null marker and treats the others as strings."""
    names = list(map(quote_identifier, raw_df.columns))
    dtypes = list(_TYPE_PATTERNS)
    raw_df = raw_df.selectExpr(
        *(f"if({is_in(name, NULL_MARKERS)}, NULL, {name}) AS {name}" for name in names)
    )
    conditions = [
        f"text RLIKE {to_sql_literal(rf'^ *(?:{pattern}) *\z')}"
        for pattern in _TYPE_PATTERNS.values()
    ]
    when_clauses = " ".join(
        f"WHEN {condition} AND try_cast(text AS {dtype}) IS NOT NULL THEN {type_index}"
        for type_index, (dtype, condition) in enumerate(zip(dtypes, conditions))
    )
    values_df = raw_df.selectExpr(
        f"posexplode(array({', '.join(names)})) AS (slot, text)"
    ).filter("text IS NOT NULL")
    type_indices = dict(
        values_df.groupBy("slot").agg(expr(f"max(CASE {when_clauses} END)")).collect()
    )
    return raw_df.selectExpr(
        *(
            f"{dtypes[type_indices.get(i, -1)]}({name}) AS {name}"
            for i, name in enumerate(names)
        )
    )
