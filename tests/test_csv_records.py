"""Tests that multiline CSV read across many splits matches Python's csv module. All data is synthetic."""

import csv
import io
from random import Random

import pytest

from cohortwise.runtime import partition_count
from cohortwise.sources.csv_records import UnclosedQuoteError, read_records
from cohortwise.sources.tables import read_table

CSV_FRAGMENTS = [
    *'"",\\# \t\n\n\raé',
    "\r\n",
    '\n1,"looks like",a record\r\n',
    "\U0001f600",
]


@pytest.fixture
def export(spark, tmp_path):
    """Yield a CSV path with Spark configured for 997-byte splits and 7-line Arrow batches."""
    settings = {
        "spark.sql.files.maxPartitionBytes": 997,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield tmp_path / "export.csv"
    for name in settings:
        spark.conf.unset(name)


def parse_csv(text: str) -> list[list[str]]:
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def test_multiline_csv_round_trips_across_many_partitions(spark, export):
    rng, buffer = Random(0), io.StringIO()
    names = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(1, 6))) for _ in range(600)
    ]
    rows = list(zip(range(300), names[::2], names[1::2]))
    rows[100] = (100, "a field without quotes,\n\n" * 150, "that covers whole splits")
    csv.writer(buffer).writerows([("ID", "Two\nlines", "Last"), *rows])
    export.write_bytes(("\ufeff" + buffer.getvalue()).encode())
    assert partition_count(spark.read.text(str(export))) > 10
    df = read_table(spark, str(export))
    assert df.columns == ["id", "two\nlines", "last"] and sorted(df.collect()) == rows


def test_records_with_embedded_quotes_are_numbered_per_file(spark, export):
    rng = Random(1)
    fields = [
        '5" pipe',
        'a""b',
        '"Old" Mill',
        '"x\n""\n"',
        '",\r\n\r\n,"',
        '""',
        "",
        '"""\n"',
        "plain",
    ]
    records = [
        ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n", "\n\r\n"])
        for _ in range(400)
    ]
    file_contents = {
        "a.csv": "".join(records[:350]),
        "b.csv": "".join(records[350:]) + '"no\nend"',
    }
    for name, text in (file_contents | {"empty.csv": ""}).items():
        export.with_name(name).write_bytes(text.encode())
    rows = sorted(read_records(spark, str(export.parent)).collect())
    assert [
        (path.rpartition("/")[2], index, *parse_csv(record))
        for path, index, record in rows
    ] == [
        (name, *record)
        for name, text in file_contents.items()
        for record in enumerate(parse_csv(text))
    ]


def test_unclosed_quote_raises_despite_later_quoted_field(spark, export):
    export.write_text(
        'id,name\n1,"Old Mill\n' + "2,plain\n" * 300 + '3,"Smith"\n4,last\n'
    )
    with pytest.raises(UnclosedQuoteError, match="export.csv"):
        read_table(spark, str(export))
