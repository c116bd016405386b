"""Tests for reading exports and writing results. The malformed CSV lines are synthetic test data."""

import csv
import math
from pathlib import Path
from random import Random

import pandas as pd
import pytest

from cohortwise.columns import EXPORT_COLUMNS
from cohortwise.queries import exports
from cohortwise.runtime import partition_count
from cohortwise.sources.csv_export import RECORD_TYPES, parse_lines
from cohortwise.sources.models import (
    IncompleteModelError,
    parse_centres_table,
    parse_recipe_table,
)
from cohortwise.sources.tables import read_export, read_table
from cohortwise.sources.versions import VersionedTable
from tests.tables import assert_same_rows, to_pandas


def _make_csv_line(
    key: str = "7", name: str = "Acme", value: str = "1", last: str = "0"
) -> str:
    return ",".join([key, name, value, *["0"] * 17, last])


# Each case pairs an input line with its expected status, id, name and lifetime value.
CSV_LINE_CASES = [
    (
        _make_csv_line(name='"A, ""B"""', value='" -1.5e2 "'),
        ("ok", 7, 'A, "B"', -150.0),
    ),
    (
        _make_csv_line(key='"+7"', name='6" pipes', value=".5"),
        ("ok", 7, '6" pipes', 0.5),
    ),
    (_make_csv_line(name='"Old" Mill', value="5."), ("ok", 7, '"Old" Mill', 5.0)),
    (_make_csv_line(name=" NA ", value="1d"), ("ok", 7, " NA ", None)),
    (_make_csv_line(name='"N/A"', value="1e999"), ("ok", 7, None, None)),
    (_make_csv_line(name='""', value="Infinity"), ("ok", 7, None, None)),
    (
        _make_csv_line(name='"two\nlines"', value='"£1,000"'),
        ("ok", 7, "two\nlines", None),
    ),
    (
        _make_csv_line(name='"' + 'x""' * 50_000 + '"', value="0x10"),
        ("ok", 7, 'x"' * 50_000, None),
    ),
    (_make_csv_line(key="-9223372036854775808"), ("ok", -(2**63), "Acme", 1.0)),
    (_make_csv_line(key="9223372036854775808"), ("bad_id", None, None, None)),
    (_make_csv_line(key=" 7"), ("bad_id", None, None, None)),
    (_make_csv_line(key="7.0"), ("bad_id", None, None, None)),
    (_make_csv_line(key="٧"), ("bad_id", None, None, None)),
    (",".join(EXPORT_COLUMNS).upper(), ("bad_id", None, None, None)),
    (_make_csv_line(name='"unclosed'), ("bad_shape", None, None, None)),
    (_make_csv_line(last='"unclosed""'), ("bad_shape", None, None, None)),
    (_make_csv_line() + ",", ("bad_shape", None, None, None)),
    (" ", ("bad_shape", None, None, None)),
]


def test_parse_lines_returns_expected_status_and_values(spark):
    texts = ["header", *(text for text, _ in CSV_LINE_CASES), "", None]
    lines = spark.createDataFrame(
        [("f", *line) for line in enumerate(texts, 1)],
        ["file_name", "line_no", "line_text"],
    )
    parsed = (
        parse_lines(lines)
        .orderBy("line_no")
        .select("status", *EXPORT_COLUMNS[:3])
        .collect()
    )
    assert [tuple(row) for row in parsed] == [
        expected for _, expected in CSV_LINE_CASES
    ]


def test_csv_export_ingest_matches_csv_module(spark, data_dir):
    def cast_field(field: str, data_type: str) -> object:
        if field in ("", "NULL", "NA", "N/A", "NaN"):
            return None
        try:
            value = {"string": str, "bigint": int, "double": float}[data_type](field)
        except ValueError:
            return None
        return None if data_type == "double" and math.isinf(value) else value

    expected = []
    for file_name, line_no, text in pd.read_parquet(
        data_dir / "sf0.01/export_lines.parquet"
    ).to_numpy():
        if text and line_no > 1:
            [fields] = csv.reader([text])
            status = (
                "bad_shape"
                if len(fields) != 21
                else "ok" if fields[0].isdigit() else "bad_id"
            )
            record = (
                map(cast_field, fields, RECORD_TYPES.values())
                if status == "ok"
                else [None] * 21
            )
            expected.append((file_name, line_no, status, *record))
    result = exports.csv_export_ingest(spark, str(data_dir / "sf0.01"))
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_read_table_infers_format_from_extension(spark, tmp_path):
    (tmp_path / "export.txt").write_text(
        'ID,Name,VALUE\n1,"a, ""b""",2.5\n2,NULL,N/A\n3,4d,-inf\n'
    )
    df = read_table(spark, str(tmp_path / "export.txt"))
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("value", "double")]
    assert df.collect() == [(1, 'a, "b"', 2.5), (2, None, None), (3, "4d", -math.inf)]
    df.write.parquet(str(tmp_path / "export.PARQUET"))
    assert read_table(spark, str(tmp_path / "export.PARQUET")).collect() == df.collect()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent.csv"))


def test_read_export_handles_multiline_fields_by_default(spark, tmp_path):
    text = '\ufeffCUSTOMER_ID,CLIENT_NAME,ACTUAL_CLTV\n1,"two\nlines",£5\n2,plain,7\n'
    (tmp_path / "export.csv").write_text(text, "utf-8")
    export = read_export(spark, str(tmp_path / "export.csv"))
    assert export.columns == list(EXPORT_COLUMNS[:3])
    assert sorted(export.collect()) == [(1, "two\nlines", None), (2, "plain", 7.0)]


@pytest.fixture
def export_with(spark, tmp_path):
    """Yield a writer for a 1,000-record CSV that is read in many splits, with the given name in the 11th record."""

    def write_export(name: str) -> str:
        lines = [
            ",".join(EXPORT_COLUMNS),
            *(
                _make_csv_line(str(key), name if key == 10 else "Acme")
                for key in range(1000)
            ),
        ]
        (tmp_path / "export.csv").write_text("\n".join(lines), "utf-8")
        return str(tmp_path / "export.csv")

    spark.conf.set("spark.sql.files.maxPartitionBytes", 7000)
    yield write_export
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quote_in_unquoted_field_is_literal_and_keeps_file_splittable(
    spark, export_with
):
    df = read_table(spark, export_with('5" Pipes'))
    assert partition_count(df) > 5
    assert (
        to_pandas(df)["client_name"].tolist()
        == ["Acme"] * 10 + ['5" Pipes'] + ["Acme"] * 989
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, output):
    rng = Random(0)
    tokens = [*"\",\\#' \t\n\r\x00\x85\ufeff\u2028aé", "NULL", "\U0001f600"]
    rows = list(
        enumerate(
            [
                None,
                *(
                    "".join(rng.choices(tokens, k=rng.randrange(5)))
                    for _ in range(3000)
                ),
            ]
        )
    )
    df = spark.createDataFrame(
        [(key, text, text) for key, text in rows], "id int, middle string, last string"
    )
    output.write_csv("texts.csv", df)
    assert (
        sorted(output.read_csv("texts.csv", df.schema, line_breaks=True).collect())
        == df.collect()
    )


def test_write_json_preserves_nulls_and_other_files(output):
    output.write_text("notes.txt", "kept")
    output.write_json(
        "scores.json", {"none": None, "nan": math.nan, "name": "Débutants"}
    )
    assert output.read_json("scores.json") == {
        "none": None,
        "nan": None,
        "name": "Débutants",
    }
    assert Path(output.path_of("notes.txt")).read_text() == "kept"


def test_incomplete_model_raises_error(book):
    with pytest.raises(IncompleteModelError, match="actual_cltv"):
        parse_recipe_table(
            book.table("model_features").where(
                "run_name = 'main' AND feature != 'actual_cltv'"
            )
        )
    with pytest.raises(IncompleteModelError, match="at least two"):
        parse_centres_table(
            book.table("model_centers").where("run_name = 'main' AND cluster = 0")
        )


def test_interrupted_write_preserves_previous_version(spark, output):
    table = VersionedTable(output, "id bigint")
    table.replace(0, spark.range(3))
    spark.range(99).write.parquet(output.path_of("snapshot-1"))
    assert (table.latest_version(), table.read().count()) == (0, 3)
    table.replace(1, spark.range(5))
    table.replace(1, spark.range(7))
    assert (
        table.latest_version(),
        table.read().count(),
        table.read(before=1).count(),
    ) == (1, 5, 3)
