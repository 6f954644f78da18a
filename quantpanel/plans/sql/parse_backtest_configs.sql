-- Parsed run settings: whole positive gamma, JSON constraint list, validity and reason.
WITH r AS (
  SELECT *, trim(gamma) AS g FROM backtest_runs
), parsed AS (
  SELECT run_id, lower(trim(signal_name)) AS signal_name, start_date, end_date,
    CASE WHEN regexp_full_match(g, '[+-]?[0-9]+') AND TRY_CAST(g AS BIGINT) > 0 THEN TRY_CAST(g AS BIGINT) END AS gamma,
    CASE
      -- strict JSON: DuckDB's parser also accepts a trailing comma, which is malformed
      WHEN constraints IS NULL OR NOT json_valid(constraints)
        OR regexp_matches(constraints, ',\s*[\]}]') THEN 'empty'
      WHEN json_type(constraints) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(constraints, '$[*]'),
             lambda x: json_type(x) = 'VARCHAR' AND json_extract_string(x, '$') IN ('ZeroBeta', 'ZeroInvestment'))), true) THEN 'list'
      ELSE 'bad' END AS kind,
    constraints
  FROM r
), configs AS (
  SELECT run_id, signal_name, gamma,
    CASE kind WHEN 'empty' THEN []::VARCHAR[]
              WHEN 'list' THEN list_sort(list_distinct(json_extract_string(constraints, '$[*]'))) END AS constraints,
    start_date, end_date,
    gamma IS NOT NULL AND kind <> 'bad' AS valid,
    CASE WHEN gamma IS NULL THEN 'bad_gamma' WHEN kind = 'bad' THEN 'bad_constraints' END AS reason
  FROM parsed
)
SELECT * FROM configs
