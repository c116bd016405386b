"""Saved segmentation runs, the input to all reporting jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from cohortwise.columns import CUSTOMER_ID
from cohortwise.operators.scoring import Model
from cohortwise.sources.models import load_model
from cohortwise.sources.output import OutputFolder

ASSIGNMENTS_FILE = "assignments.csv"
MANIFEST_FILE = "run.json"


class UnfinishedRunError(FileNotFoundError):
    """Raised when a run is missing or was interrupted before writing all its outputs."""


@dataclass(frozen=True)
class SavedRun:
    """The ``cluster`` assignment for each ``customer_id``, with an optional model and business names."""

    assignments: DataFrame
    model: Model | None = None
    names: DataFrame | None = None
    id_col: str = CUSTOMER_ID

    @classmethod
    def load(
        cls, folder: OutputFolder, names_df: DataFrame | None = None
    ) -> "SavedRun":
        """Load a run from the main job's output folder."""
        assignments_df = read_assignments(folder)
        id_col = folder.read_json(MANIFEST_FILE)["id_col"]
        assignments_df = assignments_df.select(id_col, "cluster").toDF(
            CUSTOMER_ID, "cluster"
        )
        return cls(assignments_df, load_model(folder), names_df, id_col)

    def members(self, export_df: DataFrame) -> DataFrame:
        """Inner join the export with the assignments to add each customer's ``cluster``."""
        if self.id_col != CUSTOMER_ID:
            export_df = export_df.drop(CUSTOMER_ID).withColumnRenamed(
                self.id_col, CUSTOMER_ID
            )
        return export_df.drop("cluster").join(self.assignments, CUSTOMER_ID)


def mark_started(folder: OutputFolder) -> None:
    """Mark the run as in progress so that its outputs are not read while being overwritten."""
    folder.write_json(MANIFEST_FILE, {"finished": False})


def mark_finished(
    folder: OutputFolder, assignments_schema: StructType, id_col: str, settings: dict
) -> None:
    """Mark the run as finished and record the assignments schema, ID column and settings in the manifest."""
    ddl = assignments_schema.toNullable().toDDL()
    folder.write_json(
        MANIFEST_FILE,
        {"finished": True, "assignments": ddl, "id_col": id_col, "settings": settings},
    )


def is_finished(folder: OutputFolder) -> bool:
    """Return whether the folder contains a finished run."""
    return (folder.try_read_json(MANIFEST_FILE) or {}).get("finished", False)


def read_assignments(folder: OutputFolder) -> DataFrame:
    """Read the assignments of a finished run."""
    if not is_finished(folder):
        raise UnfinishedRunError(f"No finished run in {folder.path}")
    schema = StructType.fromDDL(folder.read_json(MANIFEST_FILE)["assignments"])
    return folder.read_csv(
        ASSIGNMENTS_FILE,
        schema,
        line_breaks=any(field.dataType == StringType() for field in schema),
    )
