-- Per host and full hour (UTC): running records, their running time, the busy time and the peak.
WITH parts AS (
    SELECT hostname, record_id, hour, greatest(time, hour) AS since, least(endtime, hour + 3600000) AS until
    FROM (
        SELECT hostname, record_id, time, endtime, unnest(range(time - time % 3600000, endtime, 3600000)) AS hour
        FROM host_records WHERE endtime > time
    )
), ordered AS (
    SELECT *, coalesce(max(until) OVER (
        PARTITION BY hostname, hour ORDER BY since, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), since) AS busy_until
    FROM parts
), together AS (
    SELECT a.hostname, a.hour, a.record_id, count(*) AS n
    FROM parts a JOIN parts b
    ON a.hostname IS NOT DISTINCT FROM b.hostname AND a.hour = b.hour AND b.since <= a.since AND a.since < b.until
    GROUP BY a.hostname, a.hour, a.record_id
), peaks AS (
    SELECT hostname, hour, max(n) AS peak FROM together GROUP BY hostname, hour
)
SELECT o.hostname, make_timestamp(o.hour * 1000) AS hour_start, CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(until - since) AS BIGINT) AS run_ms,
       CAST(sum(greatest(0, until - greatest(since, busy_until))) AS BIGINT) AS busy_ms,
       CAST(any_value(peak) AS BIGINT) AS peak
FROM ordered o JOIN peaks p ON o.hostname IS NOT DISTINCT FROM p.hostname AND o.hour = p.hour
GROUP BY o.hostname, o.hour
