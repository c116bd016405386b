"""Splittable reader for CSV files with multiline quoted fields.

A task that starts mid-file cannot know whether it is inside quotes. The first scan therefore evaluates each split from
both start states and reports the end state and record count for each. Chaining these summaries resolves the actual
start state and first record number of every split. The second scan assembles lines into records, shuffling only the
fragments of records that cross a split boundary.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwise.functions.arrays import column
from cohortwise.runtime import collect_bounded, stage

# Maximum number of split summaries collected to the driver: about 500 TB of input at Spark's default split size.
MAX_SPLITS = 4_000_000

# Quoting begins only at the start of a field. Embedded quotes are doubled; text after the closing quote is unquoted.
_QUOTED_TEXT = '(?:[^"]|"")*'
_CLOSING_QUOTE = '"(?:[^",][^,]*)?'
_UP_TO_OPEN_FIELD = (
    f'(?:(?:"{_QUOTED_TEXT}{_CLOSING_QUOTE}|[^",][^,]*)?,)*"{_QUOTED_TEXT}'
)
_ENTERS_QUOTES = f"^{_UP_TO_OPEN_FIELD}$"
_STAYS_IN_QUOTES = f"^{_QUOTED_TEXT}(?:{_CLOSING_QUOTE},{_UP_TO_OPEN_FIELD})?$"
_CLOSES_IN_MID_FIELD = rf'^{_QUOTED_TEXT}"(?:[^",\r]|\r.)'

_SPLIT_OUTCOME_TYPE = pa.struct(
    {"inside": pa.bool_(), "records": pa.int64(), "broken": pa.bool_()}
)
_SPLIT_FIELDS = {"split": pa.int64(), "file_name": pa.string(), "start": pa.int64()}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_FIELDS | {"outcomes": pa.list_(_SPLIT_OUTCOME_TYPE)}
)


class UnclosedQuoteError(ValueError):
    """A CSV file has an unclosed quote, so subsequent records would be read as part of that field."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as rows of ``file_name``, ``record_no`` (0 for each header) and the full ``record`` text.

    Records end at an LF or CRLF outside quotes. Line breaks inside quotes are preserved, and empty lines between
    records are skipped. A multiline field must end with its closing quote; otherwise its opening quote is treated as
    unmatched and :class:`UnclosedQuoteError` is raised.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS split",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS start",
        "binary(value) AS line",
    )
    summaries_df = lines_df.mapInArrow(
        _summarise_splits, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )
    start_states = spark.sparkContext.broadcast(
        _resolve_split_start_states(collect_bounded(summaries_df, "splits", MAX_SPLITS))
    )

    def assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (split_id, file_name, start), line_batches in _group_by_split(batches):
            if split_id not in start_states.value:
                raise OSError(
                    f"{file_name} changed or was split differently between two scans"
                )
            for record_numbers, texts, is_whole in _iter_record_fragments(
                line_batches, *start_states.value[split_id]
            ):
                split_columns = {
                    "file_name": pa.repeat(file_name, len(texts)),
                    "start": pa.repeat(start, len(texts)),
                }
                yield pa.record_batch(
                    split_columns
                    | {"record_no": record_numbers, "text": texts, "is_whole": is_whole}
                )

    schema = "file_name string, start bigint, record_no bigint, text binary, is_whole boolean"
    fragments_df = stage(lines_df.mapInArrow(assemble_records, schema)).withColumn(
        "text", col("text").cast("string")
    )
    merged_text = expr(
        "array_join(sort_array(collect_list(struct(start, text))).text, '\\n') AS text"
    )
    cross_split_df = (
        fragments_df.where("NOT is_whole")
        .groupBy("file_name", "record_no")
        .agg(merged_text)
    )
    records_df = (
        fragments_df.where("is_whole")
        .select(cross_split_df.columns)
        .union(cross_split_df)
    )
    strip_cr_sql = (
        "if(endswith(text, '\\r'), left(text, length(text) - 1), text) AS record"
    )
    return records_df.selectExpr("file_name", "record_no", strip_cr_sql)


class _LineBatch:
    """Consecutive lines and their quote state transitions. Each line preserves, toggles or sets the state."""

    def __init__(self, lines: pa.BinaryArray) -> None:
        self.lines = lines
        self._is_blank = _match_regex(lines, r"^\r?$")
        opens_quote = _match_regex(lines, _ENTERS_QUOTES)
        indices = np.arange(len(lines))
        last_set_index = np.maximum.accumulate(
            np.where(opens_quote == _match_regex(lines, _STAYS_IN_QUOTES), indices, -1)
        )
        toggles = np.append(0, np.cumsum(opens_quote))
        self._from_outside = (
            toggles[1:] - toggles[np.maximum(last_set_index, 0)]
        ) % 2 == 1
        self._is_set = last_set_index >= 0

    def follow(self, in_quotes: bool) -> tuple[np.ndarray, np.ndarray]:
        """Given the initial quote state, return masks of lines that end inside quotes and lines that end a record."""
        ends_in_quotes = self._from_outside ^ (in_quotes & ~self._is_set)
        return ends_in_quotes, ~ends_in_quotes & ~self._is_blank


def _match_regex(lines: pa.BinaryArray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[_LineBatch]]]:
    """Yield the key (id, file name, start offset) and line batches of each split in a task."""

    def iter_line_batches() -> Iterator[tuple[tuple, _LineBatch]]:
        for batch in filter(len, batches):
            starts = [
                0,
                *(np.flatnonzero(np.diff(column(batch, "split"))) + 1).tolist(),
            ]
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                split_key = tuple(batch[name][start].as_py() for name in _SPLIT_FIELDS)
                yield split_key, _LineBatch(batch["line"][start:stop])

    return (
        (split_key, map(itemgetter(1), group))
        for split_key, group in groupby(iter_line_batches(), itemgetter(0))
    )


def _summarise_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summarise each split for both possible start states: outside and inside quotes."""
    for split_key, line_batches in _group_by_split(batches):
        outcomes = [
            {"inside": in_quotes, "records": 0, "broken": False}
            for in_quotes in (False, True)
        ]
        for line_batch in line_batches:
            closes_mid_field = _match_regex(line_batch.lines, _CLOSES_IN_MID_FIELD)
            for outcome in outcomes:
                ends_in_quotes, ends_record = line_batch.follow(outcome["inside"])
                outcome["broken"] |= bool(
                    (
                        np.append(outcome["inside"], ends_in_quotes[:-1])
                        & closes_mid_field
                    ).any()
                )
                outcome["records"] += int(ends_record.sum())
                outcome["inside"] = bool(ends_in_quotes[-1])
        yield pa.record_batch(
            [[value] for value in (*split_key, outcomes)], _SPLIT_SUMMARY_SCHEMA
        )


def _resolve_split_start_states(summaries: pa.Table) -> dict[int, tuple[bool, int]]:
    """Map each split id to its initial quote state and first record number."""
    start_states = {}
    batches = summaries.sort_by(
        [("file_name", "ascending"), ("start", "ascending")]
    ).to_batches(1 << 16)
    for file_name, splits in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file_name")
    ):
        in_quotes, record_no = False, 0
        for split in splits:
            start_states[split["split"]], outcome = (in_quotes, record_no), split[
                "outcomes"
            ][in_quotes]
            in_quotes = outcome["inside"] or outcome["broken"]
            record_no = record_no + outcome["records"]
            if outcome["broken"]:
                break
        if in_quotes:
            raise UnclosedQuoteError(
                f"{file_name} has a quote that no field closes. To set broken lines aside, run the 'ingest' job first."
            )
    return start_states


def _iter_record_fragments(
    line_batches: Iterable[_LineBatch], in_quotes: bool, record_no: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield a split's record numbers, record texts and a mask of the records fully contained in the split."""
    continued_record_no = record_no if in_quotes else -1
    pending_lines = pa.array([], pa.binary())
    for line_batch in line_batches:
        ends_in_quotes, ends_record = line_batch.follow(in_quotes)
        lines = pa.concat_arrays(
            [pending_lines, line_batch.lines.filter(ends_in_quotes | ends_record)]
        )
        offsets = np.append(
            0,
            len(pending_lines)
            + np.flatnonzero(ends_record[ends_in_quotes | ends_record])
            + 1,
        )
        record_numbers = record_no + np.arange(len(offsets) - 1)
        yield record_numbers, _join_lines(
            lines, offsets
        ), record_numbers != continued_record_no
        pending_lines = lines[offsets[-1] :]
        in_quotes = bool(ends_in_quotes[-1])
        record_no = record_no + len(record_numbers)
    if len(pending_lines):
        yield np.array([record_no]), _join_lines(
            pending_lines, np.array([0, len(pending_lines)])
        ), np.array([False])


def _join_lines(lines: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), lines), b"\n"
    )
