"""DuckDB definitions of the queries in :mod:`cohortwise.queries.quality`."""

from cohortwise.queries.shared_sql import MEMBERS_CTE, scored

SIZE_BALANCE = """
WITH sizes AS (SELECT run_name, cluster, count(*) AS n FROM saved_assignments GROUP BY ALL),
runs AS (
    SELECT run_name, sum(n)::BIGINT AS n_customers, coalesce(sum(n) FILTER (cluster = -1), 0)::BIGINT AS n_noise,
           n_noise / n_customers AS noise_share,
           count(*)::INT AS n_labels, (count(*) FILTER (cluster != -1))::INT AS n_clusters,
           first(cluster ORDER BY n DESC, cluster) FILTER (cluster != -1) AS largest_cluster,
           max(n) FILTER (cluster != -1) AS largest_size,
           first(cluster ORDER BY n, cluster) FILTER (cluster != -1) AS smallest_cluster,
           min(n) FILTER (cluster != -1) AS smallest_size
    FROM sizes GROUP BY run_name
)
SELECT *, largest_size / smallest_size AS size_ratio, coalesce(largest_size >= 0.9 * n_customers, false) AS is_dominated
FROM runs"""

RUN_TRANSITIONS = """
WITH earlier AS (SELECT customer_id, cluster AS from_cluster FROM saved_assignments WHERE run_name = 'previous'),
later AS (SELECT customer_id, cluster AS to_cluster FROM saved_assignments WHERE run_name = 'main'),
pairs AS (
    SELECT from_cluster, to_cluster, count(*) AS n_customers
    FROM earlier FULL JOIN later USING (customer_id) GROUP BY ALL
),
origins AS (SELECT from_cluster, count(*) / sum(count(*)) OVER () AS from_share FROM earlier GROUP BY from_cluster),
targets AS (SELECT to_cluster, count(*) / sum(count(*)) OVER () AS to_share FROM later GROUP BY to_cluster)
SELECT from_cluster, to_cluster, n_customers,
       100 * n_customers / sum(n_customers) OVER (PARTITION BY from_cluster) AS pct_of_from, from_share, to_share
FROM pairs LEFT JOIN origins USING (from_cluster) LEFT JOIN targets USING (to_cluster)"""

CLASSIFICATION_REPORT = f"""
WITH {MEMBERS_CTE},
judged AS (SELECT cluster, scored_cluster FROM ({scored("members", "customer_id")}) WHERE cluster != -1),
labels AS (SELECT cluster AS label FROM judged UNION SELECT scored_cluster FROM judged),
tallies AS (
    SELECT label, count(*) FILTER (cluster = scored_cluster) AS hits,
           count(*) FILTER (scored_cluster = label) AS predicted, count(*) FILTER (cluster = label) AS support
    FROM labels JOIN judged ON label IN (cluster, scored_cluster) GROUP BY label
),
scores AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM tallies
)
SELECT label::VARCHAR AS label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT FROM scores"""

CLUSTER_NAME_TRANSFER = """
WITH common AS (
    SELECT other.run_name, other.cluster, main.cluster AS main_cluster, count(*) AS n_shared
    FROM saved_assignments other JOIN saved_assignments main USING (customer_id)
    WHERE other.run_name != 'main' AND main.run_name = 'main' GROUP BY ALL
), overlap AS (
    SELECT *, n_shared / (
        sum(n_shared) OVER (PARTITION BY run_name, cluster)
        + sum(n_shared) OVER (PARTITION BY run_name, main_cluster) - n_shared
    ) AS jaccard
    FROM common QUALIFY cluster != -1 AND main_cluster != -1
), best AS (
    SELECT *, row_number() OVER (PARTITION BY run_name, main_cluster ORDER BY jaccard DESC, cluster) = 1 AS is_match
    FROM overlap QUALIFY row_number() OVER (PARTITION BY run_name, cluster ORDER BY jaccard DESC, main_cluster) = 1
)
SELECT run_name, cluster, main_cluster, coalesce(n_shared, 0) AS n_shared, coalesce(jaccard, 0) AS jaccard,
    coalesce(is_match, false) AS is_match,
    (SELECT cluster_label FROM cluster_names named
     WHERE named.run_name = 'main' AND named.cluster = best.main_cluster AND best.is_match) AS cluster_label
FROM (SELECT DISTINCT run_name, cluster FROM saved_assignments WHERE run_name != 'main' AND cluster != -1)
LEFT JOIN best USING (run_name, cluster)
"""
