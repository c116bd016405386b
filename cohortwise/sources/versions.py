"""Versioned Parquet tables with atomic commits."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortwise.sources import files
from cohortwise.sources.output import OutputFolder

_SNAPSHOT, _CHANGES = "snapshot-", "changes-"
_COMMIT_MARKER = "_COMMITTED"

# Maximum number of change sets a reader has to merge.
COMPACT_AFTER = 10


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: ``snapshot-N`` holds all rows at version N, and ``changes-N`` only its changed rows.

    A directory is visible only once its commit marker exists, so an interrupted write leaves the
    previous version readable, and rewriting a committed version is a no-op. ``merge`` reduces a
    snapshot and later changes, each row tagged with its ``_version``, to the current rows. Directories
    older than the latest snapshot are no longer read and can be expired by a retention policy.
    """

    folder: OutputFolder
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] | None = None

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._parts()
        return commits[-1][0] if commits else None

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table as it was just prior to version ``before``."""
        commits = self._parts(before)
        df = self._rows(commits)
        return (self.merge(df) if len(commits) > 1 else df).drop("_version")

    def replace(self, version: int, snapshot_df: DataFrame) -> DataFrame:
        """Commit a full snapshot as ``version`` and return the committed rows."""
        return self._commit(f"{_SNAPSHOT}{version}", snapshot_df)

    def upsert(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Commit changed rows, at most one per key, as ``version`` and return the committed rows."""
        committed_df = self._commit(f"{_CHANGES}{version}", changes_df)
        if len(self._parts()) > COMPACT_AFTER:
            self.compact()
        return committed_df

    def compact(self) -> DataFrame:
        """Compact the table into a single snapshot that any Parquet reader can use, and return it."""
        return self.replace(self.latest_version() or 0, self.read())

    def _commit(self, name: str, df: DataFrame) -> DataFrame:
        if not self._is_committed(name):
            self.folder.write_parquet(name, df)
            self.folder.write_text(f"{name}/{_COMMIT_MARKER}", "")
        return self.folder.read_parquet(name, self.schema)

    def _is_committed(self, name: str) -> bool:
        return self.folder.has(f"{name}/{_COMMIT_MARKER}")

    def _parts(self, before: int | None = None) -> list[tuple[int, str]]:
        """List the latest committed snapshot and the change sets committed after it."""

        def iter_commits(prefix: str, after: int) -> Iterator[tuple[int, str]]:
            for version in reversed(
                files.list_child_numbers(self.folder.spark, self.folder.path, prefix)
            ):
                name = f"{prefix}{version}"
                if (
                    after < version
                    and (before is None or version < before)
                    and self._is_committed(name)
                ):
                    yield version, name

        snapshot = next(iter_commits(_SNAPSHOT, -1), None)
        changes = sorted(iter_commits(_CHANGES, snapshot[0] if snapshot else -1))
        return [snapshot, *changes] if snapshot else changes

    def _rows(self, commits: list[tuple[int, str]]) -> DataFrame:
        versioned_dfs = [
            (version, self.folder.read_parquet(name, self.schema))
            for version, name in commits
        ]
        versioned_dfs = versioned_dfs or [
            (0, self.folder.spark.createDataFrame([], self.schema).limit(0))
        ]
        return reduce(
            DataFrame.union,
            (
                df.selectExpr("*", f"{version}L AS _version")
                for version, df in versioned_dfs
            ),
        )
