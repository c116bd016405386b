"""DuckDB definitions of the queries in :mod:`cohortwise.queries.exports`."""

from cohortwise.columns import FEATURES, NUMERIC_COLUMNS
from cohortwise.queries.shared_sql import MEMBERS_CTE, each

_NUMBER_PROFILE = """
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count({name}) - count({clean}) AS n_invalid, count(*) FILTER ({clean} < 0) AS n_negative,
           min({clean})::DOUBLE AS min_value, avg({clean}) AS mean_value, max({clean})::DOUBLE AS max_value
    FROM customer_export"""

_TEXT_PROFILE = """
    UNION ALL SELECT '{0}', count(*), count(*) - count({0}), count(*) FILTER ({0} NOT IN ({1})), NULL, NULL, NULL, NULL
    FROM customer_export"""

EXPORT_VALIDATION = (
    each(_NUMBER_PROFILE, FEATURES + NUMERIC_COLUMNS, " UNION ALL ")
    + _TEXT_PROFILE.format(
        "customer_segment", "'A+', 'A', 'A-', 'B', 'C', 'D', 'E', 'F'"
    )
    + _TEXT_PROFILE.format("customer_portfolio", "'MID', 'DIGITAL'")
    + _TEXT_PROFILE.format("active_customer", "'Y', 'y', 'N', 'n'")
    + _TEXT_PROFILE.format("insp_flag", "'Y', 'y', 'N', 'n'")
)

_FLOAT32_CAST = "CASE WHEN isfinite(try_cast({name} AS FLOAT)) THEN try_cast({name} AS FLOAT) END AS {name}"

FLOAT32_EXPORT = f"""
SELECT * EXCLUDE (client_name) REPLACE ({each(_FLOAT32_CAST, FEATURES[:4] + NUMERIC_COLUMNS[:-1])}) FROM customer_export"""

FILTER_CUSTOMERS = """
SELECT customer_id, client_name, customer_portfolio, active_customer, num_cross_sold_ly, insp_flag
FROM customer_export
WHERE customer_portfolio = 'MID' AND active_customer IN ('Y', 'y') AND num_cross_sold_ly = 2
  AND coalesce(insp_flag, '') NOT IN ('Y', 'y')"""

DRY_RUN_ROWS = f"""
SELECT customer_id, row_no, {each("{clean} AS {name}")}
FROM (SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS row_no FROM customer_export)
WHERE row_no < 5000 AND active_customer IN ('Y', 'y')"""

_CAPPED = "CASE WHEN isfinite({name}) THEN least({name}, quantile_cont(({clean})::DOUBLE, 0.99) OVER ()) END AS {name}"

CAPPED_FEATURES = f"SELECT customer_id, {each(_CAPPED, (*FEATURES, 'actual_loss_ratio'))} FROM customer_export"

LABELLED_EXPORT = f"""
WITH {MEMBERS_CTE}
SELECT customer_id, nullif(client_name, '') AS client_name, m.cluster, nullif(n.cluster_label, '') AS cluster_label,
       'C' || m.cluster || coalesce(' - ' || nullif(n.cluster_label, ''), '') AS cluster_display
FROM members m LEFT JOIN cluster_names n ON n.cluster = m.cluster AND n.run_name = 'main'"""
