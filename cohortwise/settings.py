"""Settings for a segmentation run, supplied in code, in a file or on the command line."""

import json
import tomllib
from dataclasses import dataclass, fields
from importlib import resources
from pathlib import Path

from cohortwise.columns import (
    CATEGORICAL_COLUMNS,
    CUSTOMER_ID,
    EXPLANATORY_COLUMNS,
    FEATURES,
)

CHOICES = {
    "recipe": ("continuous", "discretised"),
    "scaler": ("robust", "standard", "none"),
    "algorithm": ("auto", "kmeans", "mbkmeans", "hdbscan", "agglomerative"),
    "k_select": ("composite", "silhouette"),
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a segmentation run. Column names are case-insensitive.

    By default, every step uses all customers. Sampling is opt-in through the three sample size settings.
    """

    # Row selection. The limit keeps the smallest ids and is applied before the filters.
    id_col: str = CUSTOMER_ID
    rows_limit: int | None = None
    filters: tuple[str, ...] = ()
    exclude_inspection_only: bool = False
    cast_float32: bool = False

    # Column selection. In strict mode, a missing column or invalid filter is an error instead of a warning.
    features: tuple[str, ...] = FEATURES
    explanatory: tuple[str, ...] = EXPLANATORY_COLUMNS
    categories: tuple[str, ...] = CATEGORICAL_COLUMNS
    strict: bool = False

    # Preprocessing. Scaling and whitening apply to the continuous recipe; binning and SVD to the discretised recipe.
    recipe: str = "continuous"
    log1p: tuple[str, ...] = ()
    scaler: str = "robust"
    pca_whiten: bool = False
    pca_variance: float = 0.95
    n_bins: int = 7
    svd_components: int | None = None

    # Algorithm. 'auto' and 'hdbscan' fall back to k-means if they find fewer than two clusters.
    algorithm: str = "auto"
    random_state: int = 42
    k_min: int = 3
    k_max: int = 12
    k_select: str = "composite"
    kmeans_n_init: int = 10
    mbk_batch_size: int = 8192
    mbk_max_iter: int = 100
    hdbscan_min_cluster_size: int = 100
    hdbscan_min_samples: int | None = None

    # K-means may stop once an iteration reassigns at most this fraction of customers. Use 0 for full convergence.
    kmeans_tolerance: float = 0.002

    # Ward's method is exact by default. If set, it starts from this many micro-clusters and takes only two passes.
    ward_resolution: int | None = None

    # Surrogate forest for explanations. The default depth grows with the number of clusters.
    # Full-depth trees ignore forest_depth and grow with the dataset.
    disable_explanation: bool = False
    disable_shap: bool = False
    forest_trees: int = 300
    forest_depth: int | None = None
    forest_full_depth: bool = False
    test_size: float = 0.25

    # Optional sample sizes. explain_sample_size limits only the forest's training set.
    kselect_sample_size: int | None = None
    silhouette_sample_size: int | None = None
    explain_sample_size: int | None = None

    def __post_init__(self) -> None:
        for name in ("features", "explanatory", "categories", "log1p"):
            columns = getattr(self, name) or ()
            columns = columns.split(",") if isinstance(columns, str) else columns
            object.__setattr__(
                self,
                name,
                tuple(column.strip().lower() for column in columns if column.strip()),
            )
        filters = [self.filters] if isinstance(self.filters, str) else self.filters
        object.__setattr__(self, "filters", tuple(filters or ()))
        object.__setattr__(self, "id_col", self.id_col.lower())
        for name in CHOICES:
            check_choices(name, getattr(self, name))
        if not 1 <= self.k_min <= self.k_max:
            raise ValueError(
                f"k must range from at least 1 upwards, not from {self.k_min} to {self.k_max}"
            )
        if not 0 <= self.kmeans_tolerance < 1:
            raise ValueError(
                "The k-means tolerance is a share of the customers, from 0 to below 1"
            )
        if self.hdbscan_min_cluster_size < 2:
            raise ValueError("A density cluster needs at least two customers")

    @property
    def k_values(self) -> range:
        """The candidate cluster counts."""
        return range(self.k_min, self.k_max + 1)

    @classmethod
    def from_file(cls, path: str | Path, **overrides: object) -> "Settings":
        """Load a TOML, JSON or YAML file keyed by field name. Keyword arguments override file values."""
        file_values = _parse_settings_file(
            Path(path) if isinstance(path, str) else path
        )
        values = {
            name: value for name, value in file_values.items() if value is not None
        } | overrides
        if unknown := sorted(values.keys() - {field.name for field in fields(cls)}):
            raise ValueError(f"Unknown settings: {', '.join(unknown)}")
        return cls(**values)

    @classmethod
    def preset(cls, name: str, **overrides: object) -> "Settings":
        """Load a preset bundled with the package."""
        return cls.from_file(preset_file(name), **overrides)


def check_choices(name: str, *values: str) -> None:
    """Raise ValueError if any value is not a valid choice for the setting."""
    for value in values:
        if value not in CHOICES[name]:
            raise ValueError(
                f"Unknown {name} {value!r}; choose from {', '.join(CHOICES[name])}"
            )


def preset_file(name: str) -> Path:
    """Return the path of a preset bundled with the package."""
    return resources.files("cohortwise") / "presets" / f"{name}.toml"


def _parse_settings_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    suffix = path.name.rpartition(".")[2].lower()
    if suffix == "toml":
        return tomllib.loads(text)
    if suffix == "json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML settings need PyYAML; TOML and JSON work without it"
        ) from error
    return yaml.safe_load(text) or {}
