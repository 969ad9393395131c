WITH v AS (
  SELECT * FROM dataset_versions WHERE version_state = 'RELEASED'
  ORDER BY release_time DESC, version_id DESC LIMIT 1
), e AS (
  SELECT i AS position, files[i].label AS label, files[i].data_file.persistent_id AS persistent_id
  FROM v, generate_series(1, len(files)) AS t(i)
), first_match AS (
  SELECT label, arg_min(persistent_id, position) AS persistent_id FROM e GROUP BY label
), wanted AS (
  SELECT y || '.csv.bz2' AS label, y::INT AS year FROM generate_series(1987, 2008) AS g(y)
  UNION ALL SELECT 'airports.csv', NULL UNION ALL SELECT 'carriers.csv', NULL
  UNION ALL SELECT 'plane-data.csv', NULL
)
SELECT w.label, w.year, m.persistent_id,
       'https://data.example.org/api/access/datafile/' || m.persistent_id AS url,
       CASE WHEN w.year IS NOT NULL THEN 'flight_data_' || w.year ELSE regexp_replace(w.label, '\.csv$', '') END AS output_name,
       regexp_replace(w.label, '\.csv(\.bz2)?$', '.parquet') AS parquet_name
FROM wanted w LEFT JOIN first_match m ON w.label = m.label
