"""Test that update feed jobs give the same results regardless of batching, arrival order and restarts."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from cohortwise.plans.refresh import refresh_export
from cohortwise.queries import monitoring_sql
from cohortwise.streaming.moves import track_moves
from cohortwise.streaming.scoring import score_stream
from cohortwise.streaming.source import read_feed
from tests.tables import assert_same_rows


class OutOfOrderFeed:
    """Update feed split into three shuffled, overlapping files to simulate late and duplicate records."""

    def __init__(self, spark, book, feed_dir: Path) -> None:
        self._spark, self._folder = spark, feed_dir
        table = pq.read_table(book.path("customer_updates"))
        order = np.random.default_rng(5).permutation(table.num_rows)
        self._pending = [
            table.take(np.append(indices, order[:40]))
            for indices in np.array_split(order, 3)
        ]
        feed_dir.mkdir()

    def stream(self, n_new_files: int):
        for _ in range(n_new_files):
            pq.write_table(
                self._pending.pop(), self._folder / f"part-{len(self._pending)}.parquet"
            )
        return read_feed(self._spark, str(self._folder), files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Use fewer shuffle partitions, since a stream opens and commits one state store per partition."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def arrivals(spark, book, tmp_path) -> OutOfOrderFeed:
    return OutOfOrderFeed(spark, book, tmp_path / "feed")


@pytest.fixture(scope="module")
def model(book):
    return book.model()


def _run_score_stream(feed, model, _, output):
    return score_stream(feed, model, output)


def _run_track_moves(feed, model, _, output):
    return track_moves(feed, model, output)


def test_merging_overlapping_batches_matches_single_merge(book, output, sql):
    for batch_filter in ("pmod(update_id, 3) != 0", "pmod(update_id, 3) != 1"):
        merged_df = refresh_export(
            book.export, book.updates.where(batch_filter), output
        )
    assert_same_rows(merged_df, sql(monitoring_sql.EXPORT_REFRESH_MERGE))
