"""DuckDB definitions of the queries in :mod:`cohortwise.queries.diagnostics`."""

from cohortwise.queries.shared_sql import MEMBER_VECTORS_CTES, distance, each

_VARIANCE = "coalesce(var_samp(v.x{i}), (SELECT var_samp(x{i}) FROM vectors), 0) + 1e-6 AS var{i}"

DIAGNOSTICS_CTES = f"""{MEMBER_VECTORS_CTES},
variances AS (
    SELECT c.cluster, count(v.cluster) AS n_members, {each(_VARIANCE)}
    FROM centres c LEFT JOIN vectors v ON v.cluster = c.cluster GROUP BY c.cluster
),
to_centres AS (
    SELECT customer_id, v.cluster, c.cluster AS centre, {distance("v", "c")} AS d,
           {each("pow(v.x{i} - c.x{i}, 2) / var{i}", separator=" + ")} AS m2
    FROM vectors v JOIN centres c USING (run_name) JOIN variances s ON s.cluster = c.cluster
),
measured AS (
    SELECT customer_id, cluster,
           max(d) FILTER (centre = cluster) AS dist_assigned,
           first(centre ORDER BY d, centre) FILTER (centre != cluster) AS nearest_other_cluster,
           min(d) FILTER (centre != cluster) AS dist_nearest_other,
           sqrt(max(m2) FILTER (centre = cluster)) AS mahalanobis_first,
           sqrt(first(m2 ORDER BY d, centre) FILTER (centre != cluster)) AS mahalanobis_second,
           round(1 / sum(exp(-excess / 2)), 6) AS confidence_prob,
           first(centre ORDER BY m2, centre) AS alt_label_from_prob
    FROM (SELECT *, m2 - min(m2) OVER (PARTITION BY customer_id) AS excess FROM to_centres)
    GROUP BY customer_id, cluster
),
calibration AS (
    SELECT cluster, coalesce(median(dist_assigned), (SELECT median(dist_assigned) FROM measured)) AS radius,
           coalesce(quantile_cont(confidence_prob, 0.2), 0.5) AS p20_confidence
    FROM centres LEFT JOIN measured USING (cluster) GROUP BY cluster
),
diagnosed AS (
    SELECT m.*, v.* EXCLUDE (customer_id, cluster), own.p20_confidence,
           dist_nearest_other - dist_assigned AS gap_euclid, mahalanobis_second - mahalanobis_first AS gap_mahal,
           dist_assigned / (own.radius + 1e-6) AS rnd_assigned,
           dist_nearest_other / (other.radius + 1e-6) AS rnd_nearest_other,
           rnd_nearest_other - rnd_assigned AS margin_r
    FROM measured m JOIN vectors v ON v.customer_id = m.customer_id
    JOIN calibration own ON own.cluster = m.cluster JOIN calibration other ON other.cluster = nearest_other_cluster
)"""

CENTER_DISTANCES = f"""
WITH {DIAGNOSTICS_CTES}
SELECT customer_id, cluster, dist_assigned, nearest_other_cluster, dist_nearest_other, gap_euclid,
       rnd_assigned, rnd_nearest_other, margin_r
FROM diagnosed"""

SOFT_ASSIGNMENTS = f"""
WITH {DIAGNOSTICS_CTES}
SELECT customer_id, cluster, mahalanobis_first, mahalanobis_second, gap_mahal, confidence_prob, alt_label_from_prob
FROM diagnosed"""

CLUSTER_CALIBRATION = f"""
WITH {DIAGNOSTICS_CTES}
SELECT cluster, n_members, radius, {each("var{i}")}, p20_confidence FROM calibration JOIN variances USING (cluster)"""

DIAGNOSTIC_HISTOGRAMS = f"""
WITH {DIAGNOSTICS_CTES},
stacked AS (
    SELECT unnest(['dist_assigned', 'dist_nearest_other', 'confidence_prob']) AS measure,
           unnest([dist_assigned, dist_nearest_other, confidence_prob]) AS x
    FROM measured
),
ranges AS (
    SELECT measure, min(x) AS lo, max(x) AS hi, avg(x) AS mean_value, median(x) AS median_value
    FROM stacked GROUP BY measure
),
counts AS (
    SELECT measure, CASE WHEN lo = hi THEN 0 ELSE least(floor(50 * (x - lo) / (hi - lo) + 1e-9), 49) END AS bin,
           count(*) AS n
    FROM stacked JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
       coalesce(n, 0) AS n_customers, mean_value, median_value
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)"""

CONFIDENCE_QUADRANTS = f"""
WITH {DIAGNOSTICS_CTES}
SELECT customer_id, cluster, dist_assigned, confidence_prob,
       CASE WHEN confident AND NOT far THEN 'ideal' WHEN confident THEN 'distinct_outlier'
            WHEN NOT far THEN 'boundary' ELSE 'misclassified' END AS quadrant
FROM (SELECT *, confidence_prob >= 0.6 AS confident, dist_assigned > avg(dist_assigned) OVER () AS far FROM measured)"""

TOP_CUSTOMERS = f"""
WITH {DIAGNOSTICS_CTES}
SELECT customer_id, cluster, customer_portfolio, (row_number() OVER by_value)::INT AS value_rank,
       client_name, actual_cltv, dist_assigned, confidence_prob, margin_r
FROM diagnosed WHERE isfinite(actual_cltv)
WINDOW by_value AS (PARTITION BY cluster, customer_portfolio ORDER BY actual_cltv DESC, customer_id)
QUALIFY value_rank <= 10"""

FARTHEST_MEMBERS = f"""
WITH {DIAGNOSTICS_CTES}
SELECT customer_id, cluster,
       (row_number() OVER (PARTITION BY cluster ORDER BY dist_assigned DESC, customer_id))::INT AS distance_rank,
       client_name, dist_assigned, nearest_other_cluster, margin_r,
       CASE WHEN margin_r < 0 THEN 'boundary' ELSE 'outlier' END AS case_type
FROM diagnosed QUALIFY distance_rank <= 10"""

CUSTOMER_LOOKUP = f"""
WITH {DIAGNOSTICS_CTES}
SELECT customer_id, client_name, cluster, dist_assigned, confidence_prob, margin_r,
       concat_ws(chr(10), 'Customer: ' || client_name, 'Cluster: ' || cluster,
                 'Distance: ' || round(dist_assigned::DECIMAL(38, 12), 2),
                 'Confidence: ' || round(confidence_prob::DECIMAL(38, 12), 2),
                 'Margin: ' || round(margin_r::DECIMAL(38, 12), 2)) AS detail
FROM diagnosed WHERE contains(lower(client_name), 'café')"""

CLUSTER_TIGHTNESS = f"""
WITH {DIAGNOSTICS_CTES}
SELECT cluster, count(*) AS n_customers, avg(dist_assigned) AS mean_distance,
       stddev_samp(dist_assigned) AS std_distance, avg(confidence_prob) AS mean_confidence,
       (row_number() OVER (ORDER BY avg(dist_assigned) DESC, cluster))::INT AS looseness_rank
FROM measured GROUP BY cluster"""

CLUSTER_ADJACENCY = f"""
WITH {DIAGNOSTICS_CTES}
SELECT cluster, nearest_other_cluster, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share_of_cluster, avg(gap_euclid) AS mean_gap
FROM diagnosed GROUP BY cluster, nearest_other_cluster"""
