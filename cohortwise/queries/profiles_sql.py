"""DuckDB definitions of the queries in :mod:`cohortwise.queries.profiles`."""

from cohortwise.columns import CATEGORICAL_COLUMNS, FEATURES, NUMERIC_COLUMNS
from cohortwise.queries.shared_sql import (
    MEMBERS_CTE,
    finite_or_null,
    each,
    unpivot_features,
)

_PRODUCT_INDEX = (
    "avg(num_cross_sold_ly) / nullif((SELECT avg(num_cross_sold_ly) FROM members), 0)"
)

_MODE = """(
    SELECT {name} FROM joined o WHERE o.run_name = j.run_name AND o.cluster = j.cluster AND {name} IS NOT NULL
    GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1
) AS mode_{name}"""

CLUSTER_PROFILES = f"""
WITH joined AS (SELECT * FROM customer_export JOIN saved_assignments USING (customer_id)),
runs AS (SELECT run_name, count(*) AS run_size, avg(num_cross_sold_ly) AS run_products FROM joined GROUP BY run_name)
SELECT j.run_name, cluster, count(*) AS n_customers, count(*) / any_value(run_size) AS share,
       {each("median(({clean})::DOUBLE) AS median_{name}, avg({clean}) AS mean_{name}")},
       {each(_MODE, CATEGORICAL_COLUMNS)},
       {each("avg({clean}) AS mean_{name}", NUMERIC_COLUMNS)},
       avg(num_cross_sold_ly) / nullif(any_value(run_products), 0) AS product_index
FROM joined j JOIN runs r ON r.run_name = j.run_name GROUP BY j.run_name, cluster"""

CLUSTER_DESCRIPTION_REPORT = f"""
WITH {MEMBERS_CTE},
figures AS (
    SELECT cluster, count(*) AS n_customers, count(*) / (SELECT count(*) FROM members) AS share,
           avg({finite_or_null("actual_cltv")}) AS mean_cltv, {_PRODUCT_INDEX} AS product_index,
           avg({finite_or_null("actual_lifetime_duration")}) AS mean_tenure
    FROM members GROUP BY cluster
)
SELECT *,
       (row_number() OVER (ORDER BY n_customers DESC, cluster))::INT AS size_rank,
       (row_number() OVER (ORDER BY mean_cltv DESC NULLS LAST, cluster))::INT AS value_rank,
       (row_number() OVER (ORDER BY product_index DESC NULLS LAST, cluster))::INT AS index_rank,
       (row_number() OVER (ORDER BY mean_tenure DESC NULLS LAST, cluster))::INT AS tenure_rank,
       CASE WHEN mean_cltv > 50000 THEN 'high' WHEN mean_cltv > 10000 THEN 'mid'
            WHEN mean_cltv < 0 THEN 'negative' ELSE 'base' END AS value_band,
       CASE WHEN product_index > 2 THEN 'high' WHEN product_index > 1 THEN 'mid' ELSE 'base' END AS index_band,
       CASE WHEN mean_tenure > 10 THEN 'high' WHEN mean_tenure > 5 THEN 'mid' ELSE 'base' END AS tenure_band
FROM figures"""

NORMALISED_PROFILES = f"""
WITH {MEMBERS_CTE},
metrics AS (
    SELECT cluster, feature AS metric, avg(v) AS raw_value
    FROM ({unpivot_features("members", "cluster", FEATURES[:5])}) GROUP BY ALL
    UNION ALL SELECT cluster, 'product_index', {_PRODUCT_INDEX} FROM members GROUP BY cluster
),
charts AS (
    SELECT 'heatmap' AS chart, * FROM metrics
    UNION ALL SELECT 'radar', * FROM metrics WHERE cluster IN (3, 8, 4, 0, 2) AND metric != 'num_cross_sold_ly'
)
SELECT *, (raw_value - min(raw_value) OVER w) / nullif(max(raw_value) OVER w - min(raw_value) OVER w, 0) AS scaled_value
FROM charts WINDOW w AS (PARTITION BY chart, metric)"""

BOX_STATS = f"""
WITH {MEMBERS_CTE},
clamped AS (
    SELECT cluster, feature, CASE WHEN feature_no <= 3 THEN least(greatest(v, -50000), 200000) ELSE v END AS x
    FROM ({unpivot_features("members", "cluster")}) WHERE v IS NOT NULL
),
quartiles AS (
    SELECT cluster, feature, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
           1.5 * (q3 - q1) + 1e-9 AS reach
    FROM clamped GROUP BY cluster, feature
)
SELECT cluster, feature, count(*) AS n_values, q1, median_value, q3,
       least(min(x) FILTER (x >= q1 - reach), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= q3 + reach), q3) AS whisker_high,
       count(*) FILTER (x < q1 - reach) AS n_low_outliers, count(*) FILTER (x > q3 + reach) AS n_high_outliers
FROM clamped JOIN quartiles USING (cluster, feature) GROUP BY cluster, feature, q1, median_value, q3"""

FEATURE_CORRELATIONS = f"""
WITH {MEMBERS_CTE},
stacked AS ({unpivot_features("members", "customer_id, cluster")})
SELECT cluster, a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS n_pairs,
       CASE WHEN count(DISTINCT a.v + 0 * b.v) > 1 AND count(DISTINCT b.v + 0 * a.v) > 1
            THEN corr(a.v, b.v) END AS correlation
FROM stacked a JOIN stacked b USING (customer_id, cluster) GROUP BY cluster, a.feature, b.feature"""

CLUSTER_ECONOMICS = f"""
WITH {MEMBERS_CTE}
SELECT cluster, count(*) AS n_customers, 100 * count(*) FILTER (active_customer IN ('Y', 'y')) / count(*) AS active_pct,
       sum({finite_or_null("actual_cltv")}) AS total_cltv, sum({finite_or_null("current_gwp")}) AS total_gwp,
       sum(clm_inc_full) FILTER (has_both) / nullif(sum(gep_fin_full) FILTER (has_both), 0) AS loss_ratio,
       avg({finite_or_null("weighted_plan_loss_ratio")}) AS plan_loss_ratio,
       coalesce(loss_ratio > plan_loss_ratio, false) AS over_plan
FROM (SELECT *, isfinite(clm_inc_full) AND isfinite(gep_fin_full) AS has_both FROM members) GROUP BY cluster"""
