-- Per trial and key: age of the last record on the busiest host, or 0 when there is none.
WITH host AS (
    SELECT hostname AS h FROM host_records WHERE hostname IS NOT NULL
    GROUP BY hostname ORDER BY count(*) DESC, hostname LIMIT 1
), as_of_time AS (
    SELECT max(time) + 1 AS t FROM host_records
), groups AS (
    SELECT trial, key, count(*) AS n_records,
           max((time, record_id)) FILTER (WHERE hostname = (SELECT h FROM host)) AS last
    FROM host_records GROUP BY trial, key
), elapsed AS (
    SELECT trial, key, n_records,
           CAST(coalesce((SELECT t FROM as_of_time) - last[1], 0) AS BIGINT) AS elapsed_ms,
           last IS NOT NULL AS matched
    FROM groups
)
SELECT trial, key, elapsed_ms, matched FROM elapsed
