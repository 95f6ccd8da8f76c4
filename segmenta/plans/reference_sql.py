"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over the tables as views under their own names; the tests
run it with DuckDB and compare with the Spark job. Shared fragments apply the line
rules (split at tabs, drop trailing empty fields, trim characters at or below U+0020,
validate numbers) exactly as the Spark parser does.
"""

from __future__ import annotations

_TRIM = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SPECIAL = "('NaN', 'Infinity', '+Infinity', '-Infinity')"

PARSED_LINES = f"""
parsed_base AS (
  SELECT *, regexp_replace(line, '\\t+$', '') AS stripped FROM vector_lines
), parsed_split AS (
  SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[]
                 ELSE list_transform(string_split(stripped, chr(9)), lambda x: {_TRIM}) END AS tf,
         CASE dataset WHEN 'profile_core' THEN 8 WHEN 'profile_keyed' THEN 7 WHEN 'usage_wide' THEN 32 END AS w
  FROM parsed_base
), parsed_fields AS (
  SELECT *, CAST(len(tf) AS INTEGER) AS field_count,
         CASE WHEN dataset = 'profile_keyed' THEN tf[2:] ELSE tf END AS vf,
         CASE WHEN dataset = 'profile_keyed' AND regexp_full_match(tf[1], '[+-]?[0-9]+')
              THEN TRY_CAST(tf[1] AS BIGINT) END AS k
  FROM parsed_split
), parsed AS (
  SELECT *, CASE
      WHEN w IS NULL THEN 'unknown_feed'
      WHEN regexp_full_match(line, '[\\x00-\\x20]*') THEN 'empty'
      WHEN dataset = 'profile_keyed' AND k IS NULL THEN 'bad_key'
      WHEN field_count <> w THEN 'width'
      WHEN list_bool_or(list_transform(vf, lambda x: NOT (regexp_full_match(x, {_DECIMAL}) OR x IN {_SPECIAL})))
        THEN 'bad_field'
      WHEN list_bool_or(list_transform(vf, lambda x: x IN {_SPECIAL} OR coalesce(isinf(TRY_CAST(x AS DOUBLE)), true)))
        THEN 'non_finite'
    END AS reason
  FROM parsed_fields
), valid AS (
  SELECT line_id, dataset, file_name, line_no, exported_at, k AS customer_ref,
         list_transform(vf, lambda x: CAST(x AS DOUBLE)) AS features
  FROM parsed WHERE reason IS NULL
)"""

KEPT_LINES = """
kept AS (
  SELECT file_name, line_no, arg_min(line_id, line_id) AS line_id
  FROM vector_lines GROUP BY file_name, line_no
)"""

TRAINING_LINES = f"""
{PARSED_LINES}, {KEPT_LINES}, training AS (
  SELECT v.line_id, v.dataset, v.file_name, v.exported_at, v.customer_ref,
         list_transform(v.features, lambda x: CASE WHEN x = 0 THEN 0.0 ELSE x END) AS features
  FROM valid v JOIN kept USING (line_id)
), points AS (
  SELECT dataset, min(line_id) AS point_id, features, count(*) AS weight
  FROM training GROUP BY dataset, features
)"""

READ_POINTS = f"""WITH {PARSED_LINES}
SELECT line_id, dataset, features FROM valid WHERE dataset IN ('profile_core', 'usage_wide')"""

READ_KEYED_POINTS = f"""WITH {PARSED_LINES}
SELECT line_id, customer_ref, features FROM valid WHERE dataset = 'profile_keyed'"""

QUARANTINE_VECTOR_LINES = f"""WITH {PARSED_LINES}
SELECT line_id, dataset, file_name, line_no, reason, field_count, line FROM parsed WHERE reason IS NOT NULL"""

DEDUPE_REDELIVERED_LINES = """
SELECT arg_min(line_id, line_id) AS kept_line_id, arg_min(dataset, line_id) AS dataset, file_name, line_no,
       arg_min(line, line_id) AS line, arg_min(exported_at, line_id) AS exported_at, count(*) AS deliveries,
       count(DISTINCT line) = 1 AS same_text
FROM vector_lines GROUP BY file_name, line_no"""

DISTINCT_POINTS = f"""WITH {TRAINING_LINES}
SELECT dataset, point_id, features, weight FROM points"""

TOP_REPEATED_VECTORS = f"""WITH {TRAINING_LINES}, ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY weight DESC, point_id) AS INTEGER) AS rank,
         weight / sum(weight) OVER (PARTITION BY dataset) AS share
  FROM points
)
SELECT dataset, rank, point_id, features, weight, share FROM ranked WHERE rank <= 10"""

FEED_WIDTH_PROFILE = f"""WITH {PARSED_LINES}
SELECT dataset, field_count, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       min(line_id) AS example_line_id
FROM parsed GROUP BY dataset, field_count"""

LINE_QUALITY_REPORT = f"""WITH {PARSED_LINES}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_id) AS delivery FROM parsed
)
SELECT dataset, file_name, count(*) AS lines, count(*) FILTER (WHERE delivery > 1) AS redelivered,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'empty') AS empty, count(*) FILTER (WHERE reason = 'bad_key') AS bad_key,
       count(*) FILTER (WHERE reason = 'width') AS width, count(*) FILTER (WHERE reason = 'bad_field') AS bad_field,
       count(*) FILTER (WHERE reason = 'non_finite') AS non_finite,
       count(*) FILTER (WHERE reason = 'unknown_feed') AS unknown_feed,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM numbered GROUP BY dataset, file_name"""

DUPLICATE_KEY_REPORT = f"""WITH {TRAINING_LINES}
SELECT customer_ref, count(*) AS lines, count(DISTINCT features) AS distinct_vectors,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM training WHERE dataset = 'profile_keyed' GROUP BY customer_ref HAVING count(*) >= 2"""

SAMPLE_CENTERS = f"""WITH {TRAINING_LINES}
SELECT CAST(row_number() OVER (ORDER BY md5('init:42:' || point_id)) - 1 AS INTEGER) AS cluster, point_id,
       features AS center
FROM points WHERE dataset = 'profile_core' ORDER BY md5('init:42:' || point_id) LIMIT 6"""

_NEAREST = """
scored AS (
  SELECT t.*, m.model_id, m.cluster, sqrt(list_sum(list_transform(list_zip(t.features, m.center),
         lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS d
  FROM {source} t JOIN models m ON m.dataset = t.dataset
), best AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, {key} ORDER BY d, cluster) AS rn FROM scored
)"""

_MODELS = """
models AS (
  SELECT DISTINCT ON (model_id, cluster) model_id, dataset, cluster, center FROM model_centers
)"""

NEAREST_CENTER = f"""WITH {TRAINING_LINES}, {_MODELS.replace('FROM model_centers', "FROM model_centers WHERE model_id = 'core_k6_2025_12'")},
{_NEAREST.format(source='points', key='point_id')}
SELECT point_id, cluster, d AS distance FROM best WHERE rn = 1"""

PREDICT_CLUSTERS = f"""WITH {PARSED_LINES}, {_MODELS.replace('FROM model_centers', "FROM model_centers WHERE model_id = 'core_k6_2025_12'")},
{_NEAREST.format(source='valid', key='line_id')}
SELECT line_id, cluster, d AS distance FROM best WHERE rn = 1"""

_USABLE = """
models AS (
  SELECT DISTINCT ON (model_id, cluster) model_id, dataset, cluster, center FROM model_centers
  WHERE model_id IN (
    SELECT model_id FROM model_centers GROUP BY model_id
    HAVING min(len(center)) = max(len(center)) AND count(DISTINCT dataset) = 1
       AND min(len(center)) = CASE min(dataset) WHEN 'profile_core' THEN 8 WHEN 'profile_keyed' THEN 6
                                                WHEN 'usage_wide' THEN 32 END)
)"""

MODEL_COST = f"""WITH {TRAINING_LINES}, {_USABLE}, {_NEAREST.format(source='training', key='line_id')}
SELECT model_id, min(dataset) AS dataset, count(*) AS lines, sum(d * d) AS cost, sum(d * d) / count(*) AS mean_squared
FROM best WHERE rn = 1 GROUP BY model_id"""

CLUSTER_SIZES = f"""WITH {TRAINING_LINES}, {_USABLE}, {_NEAREST.format(source='training', key='line_id')},
counts AS (SELECT model_id, cluster, count(*) AS lines FROM best WHERE rn = 1 GROUP BY model_id, cluster),
totals AS (SELECT dataset, count(*) AS total FROM training GROUP BY dataset)
SELECT m.model_id, m.cluster, coalesce(c.lines, 0) AS lines, coalesce(c.lines, 0) / t.total AS share
FROM models m LEFT JOIN counts c USING (model_id, cluster) JOIN totals t USING (dataset)"""

DAILY_CLUSTER_SHARE = f"""WITH {TRAINING_LINES}, {_MODELS.replace('FROM model_centers', "FROM model_centers WHERE model_id = 'core_k6_2025_12'")},
{_NEAREST.format(source='training', key='line_id')},
counts AS (
  SELECT CAST(timezone('UTC', exported_at) AS DATE) AS day, cluster, count(*) AS lines
  FROM best WHERE rn = 1 GROUP BY ALL
)
SELECT day, cluster, lines, lines / sum(lines) OVER (PARTITION BY day) AS share FROM counts"""

_PAIRS = """
m AS (SELECT DISTINCT ON (model_id, cluster) model_id, cluster, center FROM model_centers)
SELECT a.model_id, a.cluster AS cluster_i, b.cluster AS cluster_j, {expr}
FROM m a JOIN m b ON a.model_id = b.model_id AND a.cluster < b.cluster"""

CENTER_PAIR_DISTANCES = "WITH " + _PAIRS.format(
    expr="sqrt(list_sum(list_transform(list_zip(a.center, b.center), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance")

CENTER_PAIR_COSINE = "WITH " + _PAIRS.format(
    expr="CASE WHEN list_sum(list_transform(a.center, lambda x: x * x)) = 0 OR list_sum(list_transform(b.center, lambda x: x * x)) = 0 "
         "THEN NULL ELSE list_sum(list_transform(list_zip(a.center, b.center), lambda p: p[1] * p[2])) / "
         "(sqrt(list_sum(list_transform(a.center, lambda x: x * x))) * sqrt(list_sum(list_transform(b.center, lambda x: x * x)))) "
         "END AS cosine")

_CATALOG = r"""
cat AS (
  SELECT catalog, line_no, line,
         CAST(row_number() OVER (PARTITION BY catalog ORDER BY line_no) - 1 AS INTEGER) AS position,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM attribute_catalog
), cat_checked AS (
  SELECT *, len(f) = 3 AS shape_ok, f[1] AS name, f[1] <> '' AS name_ok, f[2] IN ('0', '1') AS flag_ok,
         f[3] IN ('0', '1') AS flatten_ok
  FROM cat
)"""

PARSE_ATTRIBUTE_CATALOG = f"""WITH {_CATALOG}
SELECT catalog, position, name, CAST(f[2] AS INTEGER) AS flag, CAST(f[3] AS INTEGER) AS flatten
FROM cat_checked WHERE shape_ok AND name_ok AND flag_ok AND flatten_ok"""

CATALOG_ERRORS = f"""WITH {_CATALOG}, seen AS (
  SELECT *, CASE WHEN name <> '' THEN row_number() OVER (PARTITION BY catalog, name ORDER BY line_no) END AS nth
  FROM cat_checked
), problems AS (
  SELECT catalog, line_no, line, 'field_count' AS problem FROM seen WHERE NOT shape_ok
  UNION ALL SELECT catalog, line_no, line, 'empty_name' FROM seen WHERE shape_ok AND NOT name_ok
  UNION ALL SELECT catalog, line_no, line, 'bad_flag' FROM seen WHERE shape_ok AND NOT flag_ok
  UNION ALL SELECT catalog, line_no, line, 'bad_flatten' FROM seen WHERE shape_ok AND NOT flatten_ok
  UNION ALL SELECT catalog, line_no, line, 'repeated_name' FROM seen WHERE shape_ok AND nth > 1
)
SELECT catalog, CAST(line_no AS INTEGER) AS line_no, problem, line FROM problems"""

_BUCKET = """CASE WHEN {c} IS NULL THEN NULL
     WHEN {c} - floor({c}) < 0.5 THEN CAST(floor({c}) AS INTEGER) ELSE CAST(floor({c}) + 1 AS INTEGER) END"""

INTEGER_BUCKET = ("SELECT customer_id, " + _BUCKET.format(c="age") + " AS age_bucket, "
                  + _BUCKET.format(c="tenure_months") + " AS tenure_bucket, "
                  + _BUCKET.format(c="visits_30d") + " AS visits_bucket FROM customer_attrs")

BUCKET_HISTOGRAM = f"""WITH b AS ({INTEGER_BUCKET})
SELECT 'age' AS attribute, age_bucket AS bucket, count(*) AS rows FROM b GROUP BY 2
UNION ALL SELECT 'tenure_months', tenure_bucket, count(*) FROM b GROUP BY 2
UNION ALL SELECT 'visits_30d', visits_bucket, count(*) FROM b GROUP BY 2"""

CHANNEL_CENTROIDS = """WITH d AS (SELECT DISTINCT * FROM customer_attrs),
c AS (
  SELECT * FROM d WHERE isfinite(age) AND isfinite(income) AND isfinite(tenure_months) AND isfinite(visits_30d)
    AND isfinite(spend_90d)
)
SELECT channel, [avg(age), avg(income), avg(tenure_months), avg(visits_30d), avg(spend_90d)] AS centroid,
       count(*) AS customers
FROM c GROUP BY channel"""

ASSEMBLE_FEATURES = """SELECT customer_id, [CAST(age AS DOUBLE), CAST(income AS DOUBLE), CAST(tenure_months AS DOUBLE),
       CAST(visits_30d AS DOUBLE), CAST(spend_90d AS DOUBLE)] AS features FROM customer_attrs"""

CATEGORICAL_LEVELS = """WITH v AS (
  SELECT 'city' AS attribute, city AS value, count(*) AS rows FROM customer_attrs WHERE city IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'channel', channel, count(*) FROM customer_attrs WHERE channel IS NOT NULL GROUP BY 2
)
SELECT attribute, value, attribute || '_' || replace(value, ' ', '_') AS column_name,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY value) - 1 AS INTEGER) AS level_index,
       rows
FROM v"""


_DEFAULT_MODELS = _MODELS.replace(
    "FROM model_centers",
    "FROM model_centers WHERE model_id IN ('core_k6_2025_12', 'keyed_k4_2025_12', 'wide_k5_2025_12')")

STREAM_SCORE_LINES = f"""WITH {PARSED_LINES}, {_DEFAULT_MODELS}, {_NEAREST.format(source='valid', key='line_id')}
SELECT line_id, model_id, cluster, d AS distance FROM best WHERE rn = 1"""

STREAM_NEW_POINTS = f"""WITH {TRAINING_LINES}
SELECT p.dataset, p.point_id, p.features, l.exported_at AS first_exported_at
FROM points p JOIN vector_lines l ON l.line_id = p.point_id"""

STREAM_CLUSTER_COUNTS = f"""WITH {TRAINING_LINES}, {_DEFAULT_MODELS}, {_NEAREST.format(source='training', key='line_id')}
SELECT model_id, date_trunc('hour', exported_at) AS window_start, cluster, count(*) AS lines
FROM best WHERE rn = 1 GROUP BY model_id, date_trunc('hour', exported_at), cluster"""

CUSTOMER_SEGMENT_TABLE = f"""WITH {PARSED_LINES}, {KEPT_LINES},
{_MODELS.replace('FROM model_centers', "FROM model_centers WHERE model_id = 'keyed_k4_2025_12'")},
ranked AS (
  SELECT v.*, row_number() OVER (PARTITION BY customer_ref ORDER BY exported_at DESC, line_id DESC) AS pos
  FROM valid v JOIN kept USING (line_id) WHERE v.dataset = 'profile_keyed'
), cur AS (SELECT * EXCLUDE (pos) FROM ranked WHERE pos = 1),
{_NEAREST.format(source='cur', key='customer_ref')}
SELECT customer_ref, line_id, exported_at, features, cluster, d AS distance FROM best WHERE rn = 1"""

VALIDATE_RUN_CONFIGS = f"""WITH {TRAINING_LINES}, counts AS (SELECT dataset, count(*) AS points FROM points GROUP BY dataset)
SELECT r.run_id, r.dataset, CASE
    WHEN r.dataset NOT IN ('profile_core', 'profile_keyed', 'usage_wide') THEN 'unknown_feed'
    WHEN r.k IS NULL OR r.k < 1 THEN 'bad_k'
    WHEN r.t2 IS NULL OR isnan(r.t2) OR r.t2 < 0 THEN 'bad_t2'
    WHEN r.t1 IS NULL OR isnan(r.t1) OR r.t1 <= r.t2 THEN 't1_not_above_t2'
    WHEN r.max_iterations IS NULL THEN 'bad_iterations'
    WHEN r.epsilon IS NULL OR isnan(r.epsilon) OR r.epsilon < 0 THEN 'bad_epsilon'
    WHEN r.n_shards IS NULL OR r.n_shards < 1 THEN 'bad_shards'
    WHEN r.seed IS NULL THEN 'bad_seed'
    WHEN r.k > coalesce(c.points, 0) THEN 'k_above_points'
    ELSE 'ok' END AS status,
  CASE WHEN r.dataset IN ('profile_core', 'profile_keyed', 'usage_wide') THEN coalesce(c.points, 0) END AS points
FROM run_configs r LEFT JOIN counts c USING (dataset)"""


def reference_sql() -> dict[str, str]:
    """Every reference query by the name of the job it states."""
    return {
        "read_points": READ_POINTS,
        "read_keyed_points": READ_KEYED_POINTS,
        "quarantine_vector_lines": QUARANTINE_VECTOR_LINES,
        "dedupe_redelivered_lines": DEDUPE_REDELIVERED_LINES,
        "distinct_points": DISTINCT_POINTS,
        "top_repeated_vectors": TOP_REPEATED_VECTORS,
        "feed_width_profile": FEED_WIDTH_PROFILE,
        "line_quality_report": LINE_QUALITY_REPORT,
        "duplicate_key_report": DUPLICATE_KEY_REPORT,
        "sample_centers": SAMPLE_CENTERS,
        "nearest_center": NEAREST_CENTER,
        "predict_clusters": PREDICT_CLUSTERS,
        "model_cost": MODEL_COST,
        "cluster_sizes": CLUSTER_SIZES,
        "daily_cluster_share": DAILY_CLUSTER_SHARE,
        "center_pair_distances": CENTER_PAIR_DISTANCES,
        "center_pair_cosine": CENTER_PAIR_COSINE,
        "parse_attribute_catalog": PARSE_ATTRIBUTE_CATALOG,
        "catalog_errors": CATALOG_ERRORS,
        "integer_bucket": INTEGER_BUCKET,
        "bucket_histogram": BUCKET_HISTOGRAM,
        "channel_centroids": CHANNEL_CENTROIDS,
        "assemble_features": ASSEMBLE_FEATURES,
        "categorical_levels": CATEGORICAL_LEVELS,
        "stream_score_lines": STREAM_SCORE_LINES,
        "stream_quarantine": QUARANTINE_VECTOR_LINES,
        "stream_new_points": STREAM_NEW_POINTS,
        "stream_cluster_counts": STREAM_CLUSTER_COUNTS,
        "customer_segment_table": CUSTOMER_SEGMENT_TABLE,
        "validate_run_configs": VALIDATE_RUN_CONFIGS,
    }
