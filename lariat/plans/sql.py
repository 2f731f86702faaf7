"""Common table expressions (DuckDB dialect) shared by the SQL versions of the queries."""

# examples(row_id, label, cohort), cells(row_id, feature_id, value), sizes(n)
MATRIX_CTE = """
examples AS (SELECT * FROM row_labels WHERE isfinite(label)),
cells AS (
    SELECT row_id, feature_id, sum(value) AS value
    FROM matrix_cells JOIN examples USING (row_id) WHERE isfinite(value) GROUP BY ALL),
sizes AS (SELECT count(*) AS n FROM examples)"""

# live(row_id, event_time, label, features), live_cells(row_id, feature_id, value)
LIVE_CTE = """
live AS (
    SELECT DISTINCT ON (row_id) row_id, event_time, if(isfinite(label), label, NULL) AS label, features
    FROM live_examples),
live_cells AS (
    SELECT row_id, cell.feature_id AS feature_id, sum(cell.value) AS value
    FROM (SELECT row_id, unnest(features) AS cell FROM live)
    WHERE cell.feature_id IS NOT NULL AND isfinite(cell.value) GROUP BY ALL)"""

# models(model_id, reg_param, l1_ratio), weights(model_id, feature_id, w), current_weights(feature_id, w)
MODELS_CTE = """
models AS (
    SELECT model_id, coalesce(reg_param, 0.01) AS reg_param, coalesce(l1_ratio, 1) AS l1_ratio
    FROM stored_models),
weights AS (
    SELECT model_id, feature_id, coefficient AS w
    FROM model_weights JOIN models USING (model_id) WHERE isfinite(coefficient) AND coefficient <> 0),
current_weights AS (SELECT feature_id, w FROM weights WHERE model_id = (SELECT max(model_id) FROM models))"""

# Requires MODELS_CTE. Defines penalties(model_id, n_nonzero, l1_norm, l2_norm, penalty).
PENALTIES_CTE = """
penalties AS (
    SELECT model_id, count(w) AS n_nonzero, coalesce(sum(abs(w)), 0) AS l1_norm,
        sqrt(coalesce(sum(w * w), 0)) AS l2_norm,
        reg_param * (l1_ratio * l1_norm + (1 - l1_ratio) * l2_norm * l2_norm / 2) AS penalty
    FROM models LEFT JOIN weights USING (model_id) GROUP BY model_id, reg_param, l1_ratio)"""

# Requires MATRIX_CTE and MODELS_CTE. Defines errors(model_id, row_id, label, cohort, r), where r is the
# residual, and current_errors for the current model.
ERRORS_CTE = """
scores AS (
    SELECT model_id, row_id, sum(value * w) AS score FROM cells JOIN weights USING (feature_id) GROUP BY ALL),
errors AS (
    SELECT model_id, row_id, label, cohort, label - coalesce(score, 0) AS r
    FROM (SELECT * FROM models, examples) LEFT JOIN scores USING (model_id, row_id)),
current_errors AS (SELECT * FROM errors WHERE model_id = (SELECT max(model_id) FROM models))"""

# Requires LIVE_CTE and MODELS_CTE. Defines live_predictions(row_id, event_time, label, prediction).
LIVE_PREDICTIONS_CTE = """
live_predictions AS (
    SELECT row_id, event_time, label, coalesce(sum(value * w), 0) AS prediction
    FROM live LEFT JOIN live_cells USING (row_id) LEFT JOIN current_weights USING (feature_id) GROUP BY ALL)"""

# weight_reports and residual_reports: the update logs, deduplicated and filtered to finite deltas
REPORTS_CTE = """
weight_reports AS (SELECT DISTINCT * FROM weight_deltas WHERE isfinite(delta)),
residual_reports AS (SELECT DISTINCT * FROM residual_deltas WHERE isfinite(delta))"""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# parsed(dataset, line_id, file_name, line_no, status, label, features), line_examples (adds row_id),
# line_pairs(dataset, line_id, file_name, row_id, label, feature_id, value)
LINES_CTE = rf"""
tokenized AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, file_name ORDER BY line_id) AS line_no,
        regexp_extract_all(coalesce(line, ''), '[^ \t]+') AS tokens
    FROM (SELECT 'train' AS dataset, * FROM train_lines UNION ALL SELECT 'test', * FROM test_lines)),
decoded AS (
    SELECT *, TRY_CAST(tokens[1] AS DOUBLE) AS first_number, list_transform(tokens[2:], lambda token: {{
        'feature_id': if(regexp_full_match(token, '[0-9]+:{_NUMBER_PATTERN}'),
            TRY_CAST(split_part(token, ':', 1) AS BIGINT) - 1, NULL),
        'value': TRY_CAST(split_part(token, ':', 2) AS DOUBLE)}}) AS pairs
    FROM tokenized),
parsed AS (
    SELECT dataset, line_id, file_name, line_no,
        CASE WHEN len(tokens) = 0 OR starts_with(tokens[1], '#') THEN 'skipped'
            WHEN regexp_full_match(tokens[1], '{_NUMBER_PATTERN}') AND isfinite(first_number)
                AND len(pairs) = list_unique(
                    [p.feature_id FOR p IN pairs IF p.feature_id BETWEEN 0 AND 2147483646 AND isfinite(p.value)])
            THEN 'ok' ELSE 'malformed' END AS status,
        if(status = 'ok', first_number, NULL) AS label, if(status = 'ok', list_sort(pairs), NULL) AS features
    FROM decoded),
line_examples AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_id) - 1 AS row_id
    FROM parsed WHERE status = 'ok'),
line_pairs AS (
    SELECT dataset, line_id, file_name, row_id, label, unnest(features, recursive := true) FROM line_examples)"""
