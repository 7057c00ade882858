-- Per trial and key: records, last-match age, and the trial's integer mean age.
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
), trials AS (
    SELECT trial, CAST(trunc(sum(elapsed_ms) / count(*)) AS BIGINT) AS trial_mean_ms FROM elapsed GROUP BY trial
)
SELECT e.trial, e.key, CAST(e.n_records AS BIGINT) AS n_records, e.matched, e.elapsed_ms, t.trial_mean_ms
FROM elapsed e JOIN trials t USING (trial)
