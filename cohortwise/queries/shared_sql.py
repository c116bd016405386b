"""Common table expressions and SQL helpers shared by the DuckDB query definitions."""

from collections.abc import Sequence

from cohortwise.columns import FEATURES


def finite_or_null(name: str) -> str:
    """Build SQL that replaces NaN and infinity in a column with null."""
    return f"CASE WHEN isfinite({name}) THEN {name} END"


def each(
    template: str, columns: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Render a template for each column with its {name}, finite-or-null value {clean} and 1-based index {i}."""
    return separator.join(
        template.format(name=name, clean=finite_or_null(name), i=i)
        for i, name in enumerate(columns, 1)
    )


def unpivot_features(
    source: str, id_columns: str, value_columns: Sequence[str] = FEATURES
) -> str:
    """Build SQL that unpivots columns into ``feature``, ``feature_no`` and ``v``."""
    template = f"SELECT {id_columns}, '{{name}}' AS feature, {{i}} AS feature_no, ({{clean}})::DOUBLE AS v FROM {source}"
    return each(template, value_columns, " UNION ALL ")


def model_vectors(source: str) -> str:
    """Build SQL that adds ``run_name`` and the scaled feature vector for each saved model."""
    imputed_sql = "coalesce({clean}, f{i}.fill_value)"
    scaled_sql = (
        f"(CASE WHEN f{{i}}.take_log THEN ln(1 + greatest({imputed_sql}, 0)) ELSE {imputed_sql} END - f{{i}}.center_value)"
        " / coalesce(nullif(f{i}.scale_value, 0), 1) AS x{i}"
    )
    models_sql = f"""SELECT run_name, {each("any_value(m) FILTER (feature = '{name}') AS f{i}")}
                 FROM model_features m GROUP BY run_name"""
    return f"SELECT s.*, run_name, {each(scaled_sql)} FROM {source} s, ({models_sql})"


def distance(left: str, right: str) -> str:
    """Build SQL for the Euclidean distance between the vectors of two table aliases."""
    return f"sqrt({each(f'pow({left}.x{{i}} - {right}.x{{i}}, 2)', separator=' + ')})"


def scored(source: str, key: str) -> str:
    """Build SQL that adds the nearest centre of model 'main' as ``scored_cluster``, plus the two smallest distances."""
    return f"""
        SELECT v.*, c.cluster AS scored_cluster, {distance("v", "c")} AS dist_assigned,
               lead({distance("v", "c")}) OVER nearest AS dist_nearest_other
        FROM ({model_vectors(source)}) v JOIN model_centers c USING (run_name)
        WHERE run_name = 'main'
        WINDOW nearest AS (PARTITION BY {key} ORDER BY {distance("v", "c")}, c.cluster)
        QUALIFY row_number() OVER nearest = 1"""


MEMBERS_CTE = """
members AS (
    SELECT e.*, a.cluster FROM customer_export e JOIN saved_assignments a USING (customer_id) WHERE run_name = 'main'
)"""

MEMBER_VECTORS_CTES = f"""{MEMBERS_CTE},
centres AS (SELECT * FROM model_centers WHERE run_name = 'main'),
vectors AS (
    SELECT * FROM ({model_vectors("members")}) WHERE run_name = 'main' AND cluster IN (SELECT cluster FROM centres)
)"""
