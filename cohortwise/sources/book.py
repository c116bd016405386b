"""Data catalog for a directory of Parquet tables: the customer export, the update feed and previous runs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import to_sql_literal
from cohortwise.operators.recipes import ContinuousRecipe
from cohortwise.operators.scoring import Model
from cohortwise.runtime import collect_bounded, run_concurrently
from cohortwise.sources.models import parse_centres_table, parse_recipe_table
from cohortwise.sources.runs import SavedRun
from cohortwise.sources.tables import read_table

ACTIVE_RUN = "main"

UPDATE_SCHEMA = """
    update_id bigint, customer_id bigint, as_of timestamp_ntz, exported_at timestamp_ntz,
    actual_cltv double, current_year_fap double, future_lifetime_value double,
    actual_lifetime_duration double, num_cross_sold_ly bigint, clm_over_profit_hitcount bigint,
    customer_segment string, customer_portfolio string, active_customer string, insp_flag string
"""

# The export has no declared schema, so a missing column is detected instead of being read as nulls.
SCHEMAS = {
    "customer_updates": UPDATE_SCHEMA,
    "export_lines": "file_name string, line_no bigint, line_text string",
    "saved_assignments": "customer_id bigint, run_name string, cluster int",
    "cluster_names": "run_name string, cluster int, cluster_label string",
    "model_features": """
        run_name string, feature string, fill_value double, take_log boolean, center_value double, scale_value double
    """,
    "model_centers": "run_name string, cluster int, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double",
}


@dataclass(frozen=True)
class DataCatalog:
    """Read access to the tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        return read_table(self.spark, self.path(name), SCHEMAS.get(name))

    @cached_property
    def export(self) -> DataFrame:
        """The customer export, with one row per customer."""
        return self.table("customer_export")

    @cached_property
    def updates(self) -> DataFrame:
        """The customer update feed as a batch DataFrame."""
        return self.table("customer_updates")

    @cached_property
    def all_assignments(self) -> DataFrame:
        """Customer cluster assignments for all saved runs."""
        return self.table("saved_assignments")

    def assignments(self, run_name: str = ACTIVE_RUN) -> DataFrame:
        """Return a run's ``customer_id`` and ``cluster``."""
        return self._of_run("saved_assignments", run_name)

    def names(self, run_name: str = ACTIVE_RUN) -> DataFrame:
        """Return a run's ``cluster`` and ``cluster_label``."""
        return self._of_run("cluster_names", run_name)

    def members(self, run_name: str = ACTIVE_RUN) -> DataFrame:
        """Return the exported customers that have an assignment in a run, with their ``cluster``."""
        return SavedRun(self.assignments(run_name)).members(self.export)

    def recipe(self, run_name: str = ACTIVE_RUN) -> ContinuousRecipe:
        """Load a run's preprocessing recipe."""
        return parse_recipe_table(self._of_run("model_features", run_name))

    def model(self, run_name: str = ACTIVE_RUN) -> Model:
        """Load a run's model, raising if it is missing a feature or has fewer than two centres."""
        centres_df = self._of_run("model_centers", run_name)
        return Model(
            *run_concurrently(
                self.spark,
                lambda: self.recipe(run_name),
                lambda: parse_centres_table(centres_df),
            )
        )

    def models(self) -> dict[str, Model]:
        """Load the model of every run that has centres."""
        run_names = collect_bounded(
            self.table("model_centers").select("run_name"), "model centres"
        )["run_name"]
        return {
            run_name: self.model(run_name)
            for run_name in sorted(set(run_names.to_pylist()))
        }

    def run(self, run_name: str = ACTIVE_RUN) -> SavedRun:
        """Load a run's assignments, model and cluster names."""
        return SavedRun(
            self.assignments(run_name), self.model(run_name), self.names(run_name)
        )

    def _of_run(self, table: str, run_name: str) -> DataFrame:
        return (
            self.table(table)
            .filter(f"run_name = {to_sql_literal(run_name)}")
            .drop("run_name")
        )
