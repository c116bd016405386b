"""Reference implementations of the corpus queries in plain DuckDB SQL, suitable only for small tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TRIGRAMS_EXPR = "[concat_ws(' ', w[1], w[2], w[3]) FOR w IN list_zip(words, words[2:], words[3:], true)]"

# The columns of the quality query that do not depend on calibration.
BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start, unnest({_TRIGRAMS_EXPR}) AS content FROM texts
), repeated AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    coalesce(len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')), 0) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words,
    n_words < 50 OR 100 * (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = texts.doc_id)
        > 50 * n_words AS base_failed
FROM texts
"""

EMBEDDING_CLASSES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.93
), reachable AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reachable JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reachable GROUP BY vec_id
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT doc_id, unnest({_TRIGRAMS_EXPR}) AS shingle FROM texts
    UNION SELECT doc_id, array_to_string(words, ' ') FROM texts WHERE len(words) IN (1, 2)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reachable JOIN links USING (doc_id) WHERE origin < other
), classes AS (
    SELECT doc_id, min(origin) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = classes.doc_id) AS n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS class_size, doc_id = component_id AS kept
FROM classes
"""

# Bitwise CRC-32: one step per bit, starting at the least significant bit of the first byte.
_BYTES_EXPR = (
    "[('0x' || hex(word)[2 * n + 1:2 * n + 2])::BIGINT FOR n IN range(strlen(word))]"
)
_CRC32_EXPR = f"""xor(4294967295, list_reduce(
    flatten([[(byte >> n) & 1 FOR n IN range(8)] FOR byte IN {_BYTES_EXPR}]),
    lambda register, next: xor(register >> 1, 3988292384 * (xor(register, next) & 1)), 4294967295))"""

IMPORTANCE_DRAW = rf"""
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS MATERIALIZED (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word FROM texts
), features AS MATERIALIZED (
    FROM words JOIN (SELECT word, {_CRC32_EXPR} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)) USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(is_target)::DOUBLE AS t, count(*) - t AS s FROM features GROUP BY bucket)
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), scores AS (
    SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scores WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
FROM scores LEFT JOIN drawn USING (doc_id)
"""

# The mix columns that do not depend on sampling. Sources reach their cap in order of size per unit of weight.
MIX_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (2 * sum(source_size) OVER unfilled - 0.5::DOUBLE * sum(source_size) OVER ()) / sum(weight) OVER unfilled
        AS level
    FROM sources WINDOW unfilled AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

_KMEANS_ROUND = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(vector, centroid)])::BIGINT AS distance
    FROM vectors, centroids_{0} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), centroids_{1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{0} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS moved FROM (
            SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
            FROM (SELECT cluster, unnest(range(64)) AS axis, unnest(vector) AS x FROM assigned_{0}) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""

CENTROID_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 8
), {",".join(_KMEANS_ROUND.format(iteration, iteration + 1) for iteration in range(11))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_10 JOIN centroids_10 USING (cluster)
"""
