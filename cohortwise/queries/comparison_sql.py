"""DuckDB definitions of the queries in :mod:`cohortwise.queries.comparison`."""

from cohortwise.columns import FEATURES
from cohortwise.queries.shared_sql import MEMBERS_CTE, finite_or_null, unpivot_features

_TIER_CTES = f"""{MEMBERS_CTE},
listed AS (
    SELECT unnest(['A+', 'A', 'A-', 'B', 'C', 'D', 'E', 'F']) AS customer_segment,
           unnest(range(1, 9))::INT AS segment_order
),
tiers AS (
    SELECT *, row_number() OVER (ORDER BY mean_cltv DESC, cluster) AS place,
           place <= 3 AS is_high, place > count(*) OVER () - 3 AS is_low
    FROM (SELECT cluster, avg(actual_cltv) AS mean_cltv FROM members WHERE isfinite(actual_cltv) GROUP BY cluster)
),
tiered AS (
    SELECT *, customer_segment IN ('A+', 'A', 'A-', 'B') AS is_premium, customer_segment IN ('D', 'E', 'F') AS is_basic
    FROM members LEFT JOIN tiers USING (cluster)
)"""

SEGMENT_COMPARISON_REPORT = f"""
WITH {_TIER_CTES}
SELECT count(*) AS n_customers,
       (SELECT string_agg(cluster, ',' ORDER BY place) FROM tiers WHERE is_high) AS high_clusters,
       (SELECT string_agg(cluster, ',' ORDER BY place) FROM tiers WHERE is_low) AS low_clusters,
       count(*) FILTER (is_premium) AS n_premium, count(*) FILTER (is_premium AND is_high) AS premium_in_high,
       100 * premium_in_high / nullif(n_premium, 0) AS premium_capture_pct,
       count(*) FILTER (is_basic) AS n_low_segment, count(*) FILTER (is_basic AND is_low) AS low_in_low,
       100 * low_in_low / nullif(n_low_segment, 0) AS low_separation_pct,
       count(*) FILTER (is_basic AND is_high) AS hidden_gems, count(*) FILTER (is_premium AND is_low) AS at_risk
FROM tiered"""

SEGMENT_CROSSTAB = f"""
WITH {MEMBERS_CTE},
segmented AS (SELECT * FROM members WHERE customer_segment IS NOT NULL),
grid AS (FROM (SELECT DISTINCT cluster FROM segmented), (SELECT DISTINCT customer_segment FROM segmented))
SELECT cluster, customer_segment, count(customer_id) AS n_customers,
       100 * count(customer_id) / sum(count(customer_id)) OVER (PARTITION BY cluster) AS pct_of_cluster
FROM grid LEFT JOIN segmented USING (cluster, customer_segment) GROUP BY cluster, customer_segment"""

MIGRATION_MATRIX = f"""
WITH {_TIER_CTES},
grid AS (FROM listed, (SELECT DISTINCT cluster FROM members))
SELECT customer_segment, segment_order, cluster, count(customer_id) AS n_customers,
       100 * n_customers / nullif(sum(count(customer_id)) OVER (PARTITION BY customer_segment), 0) AS pct_of_segment
FROM grid LEFT JOIN members USING (cluster, customer_segment) GROUP BY customer_segment, segment_order, cluster"""

MAJOR_FLOWS = f"""
WITH {_TIER_CTES},
shares AS (
    SELECT customer_segment, cluster, count(*) AS n_customers, count(*) > 500 AS is_major,
           count(*) / sum(count(*)) OVER (PARTITION BY customer_segment) AS segment_share,
           count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS cluster_share
    FROM members GROUP BY customer_segment, cluster
),
flows AS (FROM shares SEMI JOIN listed USING (customer_segment)),
starts AS (
    SELECT customer_segment, cluster,
           (SELECT coalesce(sum(segment_share), 0) FROM flows o
            WHERE o.is_major AND o.customer_segment = f.customer_segment AND o.cluster < f.cluster) AS segment_start,
           (SELECT coalesce(sum(cluster_share), 0) FROM flows o
            WHERE o.is_major AND o.cluster = f.cluster AND o.customer_segment < f.customer_segment) AS cluster_start
    FROM flows f WHERE is_major
)
SELECT flows.*, segment_start, segment_start + segment_share AS segment_end,
       cluster_start, cluster_start + cluster_share AS cluster_end
FROM flows LEFT JOIN starts USING (customer_segment, cluster)"""

TIER_PENETRATION = f"""
WITH {_TIER_CTES}
SELECT customer_segment, segment_order, count(customer_id) AS n_customers,
       count(*) FILTER (is_high) AS n_high, 100 * n_high / greatest(n_customers, 1) AS pct_high,
       count(*) FILTER (is_low) AS n_low, 100 * n_low / greatest(n_customers, 1) AS pct_low
FROM listed LEFT JOIN tiered USING (customer_segment) GROUP BY customer_segment, segment_order"""

TIER_COMPOSITION = f"""
WITH {_TIER_CTES},
named AS (SELECT 'high' AS tier, * FROM tiers WHERE is_high UNION ALL SELECT 'low', * FROM tiers WHERE is_low)
SELECT tier, cluster, l.customer_segment, mean_cltv,
       count(*) FILTER (m.customer_segment = l.customer_segment) AS n_customers,
       100 * n_customers / greatest(count(m.customer_segment), 1) AS pct_of_cluster
FROM named JOIN members m USING (cluster), listed l GROUP BY tier, cluster, l.customer_segment, mean_cltv"""

SEGMENT_MISMATCHES = f"""
WITH {_TIER_CTES}
SELECT customer_id, client_name, customer_segment, cluster, {finite_or_null("actual_cltv")} AS actual_cltv,
       CASE WHEN is_basic THEN 'hidden_gem' ELSE 'at_risk' END AS mismatch
FROM tiered WHERE (is_basic AND is_high) OR (is_premium AND is_low)"""

GROUP_HOMOGENEITY = f"""
WITH {_TIER_CTES},
stacked AS ({unpivot_features("members", "cluster, customer_segment")}),
grouped AS (
    SELECT 'cluster' AS group_type, cluster::VARCHAR AS group_name, feature, v FROM stacked
    UNION ALL SELECT 'segment', customer_segment, feature, v
    FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM listed) LEFT JOIN stacked USING (customer_segment, feature)
)
SELECT group_type, group_name, feature, count(v) AS n_values, avg(v) AS mean_value,
       CASE WHEN avg(v) = 0 THEN 0 ELSE stddev_samp(v) / abs(avg(v)) END AS variation
FROM grouped GROUP BY group_type, group_name, feature"""

DENSITY_CURVES = f"""
WITH {_TIER_CTES},
capped AS (
    SELECT * REPLACE (least(v, quantile_cont(v, 0.95) OVER (PARTITION BY feature)) AS v)
    FROM ({unpivot_features("tiered", "cluster, customer_segment, is_premium, is_high")}) WHERE v IS NOT NULL
),
grouped AS (
    SELECT 'cluster' AS group_type, cluster::VARCHAR AS group_name, feature, v FROM capped WHERE is_high
    UNION ALL SELECT 'segment', customer_segment, feature, v FROM capped WHERE is_premium
),
curves AS (
    SELECT group_type, group_name, feature, count(*) AS n_values, avg(v) AS mean_value, median(v) AS median_value,
           min(v) AS lo, max(v) AS hi, CASE WHEN lo < hi THEN stddev_samp(v) * pow(count(*), -0.2) END AS h
    FROM grouped GROUP BY group_type, group_name, feature
),
grid AS (SELECT *, lo + point * (hi - lo) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM curves))
SELECT group_type, group_name, feature, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / h / sqrt(2 * pi())) AS density,
       n_values, mean_value, median_value
FROM grid JOIN grouped USING (group_type, group_name, feature) GROUP BY ALL"""
