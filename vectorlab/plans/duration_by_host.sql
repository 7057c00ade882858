-- Per host as stored: records, unset and negative end times, timed records and durations.
WITH d AS (
    SELECT hostname, endtime, time,
           CASE WHEN endtime > 0 AND endtime >= time THEN endtime - time END AS duration
    FROM host_records
)
SELECT hostname, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE endtime = 0) AS BIGINT) AS n_unset,
       CAST(count(*) FILTER (WHERE endtime > 0 AND endtime < time) AS BIGINT) AS n_negative,
       CAST(count(duration) AS BIGINT) AS n_timed,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_ms,
       CASE WHEN count(duration) > 0 THEN CAST(trunc(sum(duration) / count(duration)) AS BIGINT) END AS mean_ms
FROM d GROUP BY hostname
