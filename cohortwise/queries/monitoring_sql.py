"""DuckDB definitions of the queries in :mod:`cohortwise.queries.monitoring`."""

from cohortwise.columns import FEATURES, TEXT_COLUMNS
from cohortwise.queries.shared_sql import (
    MEMBERS_CTE,
    finite_or_null,
    distance,
    each,
    model_vectors,
    scored,
)

SCORED_UPDATES_CTES = f"""
updates AS ({scored("(SELECT DISTINCT * FROM customer_updates)", "update_id")}),
dated AS (
    SELECT *, date_trunc('month', as_of)::DATE AS month_start, date_trunc('quarter', as_of)::DATE AS quarter_start
    FROM updates WHERE as_of IS NOT NULL
),
saved AS (SELECT customer_id, cluster FROM saved_assignments WHERE run_name = 'main')"""


def latest_per_key_sql(keys: str, source: str = "dated") -> str:
    """Build a subquery that selects the latest update for each key."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY as_of DESC, update_id DESC) = 1)"


SCORE_CUSTOMERS = f"""
SELECT customer_id, run_name, c.cluster, {distance("v", "c")} AS distance
FROM ({model_vectors("customer_export")}) v JOIN model_centers c USING (run_name)
QUALIFY row_number() OVER (PARTITION BY customer_id, run_name ORDER BY distance, c.cluster) = 1"""

_MERGED_COLUMN = (
    "CASE WHEN u.update_id IS NULL THEN e.{name} ELSE u.{name} END AS {name}"
)

EXPORT_REFRESH_MERGE = f"""
WITH merged AS (
    SELECT customer_id, client_name, {each(_MERGED_COLUMN, FEATURES + TEXT_COLUMNS)}, update_id, as_of,
           CASE WHEN e.customer_id IS NULL THEN 'inserted' WHEN update_id IS NULL THEN 'kept'
                ELSE 'updated' END AS merge_action
    FROM customer_export e
    FULL JOIN {latest_per_key_sql("customer_id", "customer_updates WHERE as_of IS NOT NULL")} u USING (customer_id)
)
SELECT * REPLACE ({each("{clean} AS {name}")}) FROM merged"""

QUARTERLY_TRANSITIONS = f"""
WITH {MEMBERS_CTE}, {SCORED_UPDATES_CTES},
worths AS (SELECT cluster, avg({finite_or_null("actual_cltv")}) AS worth FROM members GROUP BY cluster),
steps AS (
    SELECT quarter_start, scored_cluster AS to_cluster,
           coalesce(lag(scored_cluster) OVER (PARTITION BY customer_id ORDER BY quarter_start), cluster) AS from_cluster
    FROM {latest_per_key_sql("customer_id, quarter_start")} LEFT JOIN saved USING (customer_id)
)
SELECT quarter_start, from_cluster, to_cluster, count(*) AS n_customers,
       CASE WHEN from_cluster IS NULL THEN 'new' WHEN from_cluster = to_cluster THEN 'same'
            WHEN t.worth > f.worth THEN 'upgrade' WHEN t.worth < f.worth THEN 'downgrade' ELSE 'other' END AS direction
FROM steps LEFT JOIN worths f ON f.cluster = from_cluster LEFT JOIN worths t ON t.cluster = to_cluster GROUP BY ALL"""

STREAM_SCORING = f"""
WITH {SCORED_UPDATES_CTES}
SELECT update_id, customer_id, as_of, scored_cluster AS cluster, dist_assigned, dist_nearest_other,
       dist_nearest_other < 1.5 * dist_assigned AS near_boundary
FROM updates"""

CRM_ASSIGNMENT_UPSERT = f"""
WITH {SCORED_UPDATES_CTES}
SELECT customer_id, saved.cluster AS saved_cluster, coalesce(scored_cluster, saved.cluster) AS cluster, update_id, as_of
FROM saved FULL JOIN {latest_per_key_sql("customer_id")} USING (customer_id)"""

STREAM_CLUSTER_DRIFT = f"""
WITH {SCORED_UPDATES_CTES},
baselines AS (
    SELECT run_name, cluster, count(customer_id) / greatest((SELECT count(*) FROM saved), 1) AS baseline_share
    FROM model_centers LEFT JOIN saved USING (cluster) WHERE run_name = 'main' GROUP BY run_name, cluster
)
SELECT month_start, cluster, count(*) FILTER (scored_cluster = cluster) AS n_customers, n_customers / count(*) AS share,
       baseline_share, share - baseline_share AS drift
FROM {latest_per_key_sql("customer_id, month_start")} JOIN baselines USING (run_name)
GROUP BY month_start, cluster, baseline_share"""

STREAM_CLUSTER_MOVES = f"""
WITH {SCORED_UPDATES_CTES},
steps AS (
    SELECT *, lag(scored_cluster) OVER (PARTITION BY customer_id ORDER BY as_of, update_id) AS from_cluster FROM dated
)
SELECT update_id, customer_id, as_of, row_number() OVER (PARTITION BY customer_id ORDER BY as_of, update_id) AS move_no,
       from_cluster, scored_cluster AS to_cluster
FROM steps WHERE from_cluster != scored_cluster"""
