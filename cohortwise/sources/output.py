"""Readers and writers for a job's output directory."""

from dataclasses import dataclass
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cohortwise.functions.sql import quote_identifier
from cohortwise.runtime import new_scratch_path
from cohortwise.sources import files
from cohortwise.sources.tables import CSV_QUOTING

# Disable whitespace trimming and line ending conversion so that strings round-trip unchanged.
_CSV_DIALECT = CSV_QUOTING | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is always read as null. Setting nullValue to an unused string preserves a quoted "".
_UNUSED_SENTINEL = "\ufffe\uffff"


def to_single_sorted_partition(df: DataFrame, *sort_exprs: str) -> DataFrame:
    """Sort a small table (one row per cluster or chart element) by SQL expressions for single-file output."""
    return df.repartition(1).sortWithinPartitions(*map(expr, sort_exprs))


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named job outputs.

    Each write overwrites only the output with the same name, so an interrupted job is safe to rerun.
    Tables are stored as directories of part files.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "OutputFolder":
        """Return a new output folder in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, purpose))

    def __truediv__(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.path.rstrip('/')}/{name}"

    def create(self) -> None:
        """Create the directory so that it can be read before the first write."""
        files.make_folder(self.spark, self.path)

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return files.exists(self.spark, self.path_of(name))

    def write_csv(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a DataFrame as CSV with a header, preserving any sort order across part files."""
        self._writer(df, partition_by).options(**_CSV_DIALECT).csv(self.path_of(name))

    def write_csv_lines(self, name: str, lines_df: DataFrame) -> None:
        """Write preformatted CSV lines, including the header, for a table too wide for one column per field."""
        self._writer(lines_df, None).text(self.path_of(name))
        files.change_suffixes(self.spark, self.path_of(name), ".txt", ".csv")

    def read_csv(
        self, name: str, schema: StructType | str, line_breaks: bool = False
    ) -> DataFrame:
        """Read a CSV output. ``line_breaks`` allows multiline fields but limits parallelism to one task per file."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_DIALECT, multiLine=line_breaks
        )
        return reader.csv(self.path_of(name), nullValue=_UNUSED_SENTINEL)

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        self._writer(df, partition_by).parquet(self.path_of(name))
        return self.read_parquet(name, df.schema).selectExpr(
            *map(quote_identifier, df.columns)
        )

    def write_partitions(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path_of(name))

    def read_parquet(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet output."""
        return self.spark.read.schema(schema).parquet(self.path_of(name))

    def write_json(self, name: str, document: dict | list) -> None:
        """Write a JSON document."""
        files.write_json(self.spark, self.path_of(name), document)

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as JSON Lines, including null fields."""
        self._writer(df, None).json(self.path_of(name), ignoreNullFields=False)

    def read_json(self, name: str) -> dict | list:
        """Read a JSON document."""
        return files.read_json(self.spark, self.path_of(name))

    def try_read_json(self, name: str) -> dict | list | None:
        """Read a JSON document, or return None if it is missing or was truncated by an interrupted write."""
        try:
            return self.read_json(name)
        except (FileNotFoundError, JSONDecodeError):
            return None

    def write_text(self, name: str, text: str) -> None:
        """Write a text file."""
        files.write_text(self.spark, self.path_of(name), text)

    @staticmethod
    def _writer(df: DataFrame, partition_by: str | None):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        return writer.partitionBy(partition_by) if partition_by else writer
