"""DuckDB definitions of the queries in :mod:`cohortwise.queries.features`."""

from cohortwise.columns import LIFETIME_VALUE_COLUMNS, MONETARY_FEATURES
from cohortwise.queries.shared_sql import each, unpivot_features


def _impute_and_log_sql(source: str, log_columns: tuple[str, ...]) -> str:
    return f"""
    SELECT r.*, coalesce(v, fill) AS filled,
           CASE WHEN feature IN {log_columns} THEN ln(1 + greatest(filled, 0)) ELSE filled END AS x
    FROM {source} r JOIN fills USING (feature)"""


def _prepared_feature_ctes(log_columns: tuple[str, ...]) -> str:
    return f"""
raw AS ({unpivot_features("customer_export", "customer_id")}),
fills AS (SELECT feature, coalesce(quantile_cont(v, 0.5), 0) AS fill FROM raw GROUP BY feature),
prepared AS ({_impute_and_log_sql("raw", log_columns)})"""


UNSCALED_FEATURES = f"""
WITH {_prepared_feature_ctes(LIFETIME_VALUE_COLUMNS)}
SELECT customer_id, {each("max(x) FILTER (feature_no = {i}) AS x{i}")}, (count(*) - count(v))::INT AS n_filled
FROM prepared GROUP BY customer_id"""

ROBUST_FEATURES = f"""
WITH {_prepared_feature_ctes(MONETARY_FEATURES)},
scales AS (SELECT feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM prepared GROUP BY feature)
SELECT customer_id, {each("max((x - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1)) FILTER (feature_no = {i}) AS x{i}")}
FROM prepared JOIN scales USING (feature) GROUP BY customer_id"""

STANDARD_FEATURES = f"""
WITH {_prepared_feature_ctes(LIFETIME_VALUE_COLUMNS)},
scales AS (SELECT feature, avg(x) AS mean, nullif(stddev_pop(x), 0) AS deviation FROM prepared GROUP BY feature)
SELECT customer_id, {each("max(coalesce((x - mean) / deviation, 0)) FILTER (feature_no = {i}) AS x{i}")}
FROM prepared JOIN scales USING (feature) GROUP BY customer_id"""

_IN_BIN = "p.feature = b.feature AND (b.bin = 0 OR x + 1e-9 >= lower_edge) AND (is_last OR x + 1e-9 < upper_edge)"

_BIN_CTES = f"""{_prepared_feature_ctes(LIFETIME_VALUE_COLUMNS)},
candidates AS (
    SELECT feature, feature_no, unnest(range(8)) AS step,
           unnest(quantile_cont(x, [0, 1 / 7, 2 / 7, 3 / 7, 4 / 7, 5 / 7, 6 / 7, 1])) AS edge
    FROM prepared GROUP BY feature, feature_no
),
edges AS (
    SELECT * FROM candidates QUALIFY step = 0 OR edge - lag(edge) OVER (PARTITION BY feature ORDER BY step) > 1e-8
),
bins AS (
    SELECT feature, feature_no, (row_number() OVER rising - 1)::INT AS bin, edge AS lower_edge,
           coalesce(lead(edge) OVER rising, edge) AS upper_edge, lead(edge, 2) OVER rising IS NULL AS is_last
    FROM edges WINDOW rising AS (PARTITION BY feature ORDER BY step)
    QUALIFY step = 0 OR lead(edge) OVER rising IS NOT NULL
),
sized AS (SELECT b.*, count(p.x) AS n_customers FROM bins b LEFT JOIN prepared p ON {_IN_BIN} GROUP BY ALL),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY feature_no, bin) - 1)::INT AS hot FROM sized WHERE n_customers > 0
)"""

_ONE_HOT_COLUMNS = each("max(hot) FILTER (p.feature_no = {i}) AS hot{i}")

QUANTILE_BINS = f"WITH {_BIN_CTES} SELECT feature, bin, lower_edge, upper_edge, n_customers FROM sized"

ONE_HOT_FEATURES = f"""
WITH {_BIN_CTES}
SELECT customer_id, {_ONE_HOT_COLUMNS}, (SELECT count(*) FROM indicators)::INT AS width
FROM prepared p JOIN indicators b ON {_IN_BIN} GROUP BY customer_id"""

BINNED_RECIPE_APPLY = f"""
WITH {_BIN_CTES},
later AS ({unpivot_features("customer_updates", "update_id, customer_id")})
SELECT update_id, customer_id, {_ONE_HOT_COLUMNS}
FROM ({_impute_and_log_sql("later", LIFETIME_VALUE_COLUMNS)}) p LEFT JOIN indicators b ON {_IN_BIN} GROUP BY update_id, customer_id"""
