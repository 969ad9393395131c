WITH v AS (
  SELECT * FROM dataset_versions WHERE version_state = 'RELEASED'
  ORDER BY release_time DESC, version_id DESC LIMIT 1
), listed AS (
  SELECT try_cast(substr(files[i].label, 1, 4) AS BIGINT) AS year, count(*) AS entries
  FROM v, generate_series(1, len(files)) AS t(i)
  WHERE regexp_matches(files[i].label, '^[0-9]{4}\.csv\.bz2$') GROUP BY 1
), present AS (
  SELECT Year AS year, count(*) AS n FROM flights GROUP BY 1
)
SELECT coalesce(l.year, p.year) AS year, l.year IS NOT NULL AS in_manifest,
       coalesce(l.entries, 0)::BIGINT AS manifest_entries, coalesce(p.n, 0)::BIGINT AS flight_rows,
       CASE WHEN l.year IS NOT NULL AND coalesce(p.n, 0) > 0 THEN 'ok'
            WHEN l.year IS NOT NULL THEN 'missing_rows' ELSE 'not_in_manifest' END AS status
FROM listed l FULL JOIN present p ON l.year = p.year
WHERE coalesce(l.year, p.year) IS NOT NULL
