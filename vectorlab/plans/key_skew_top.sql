-- The 20 keys with most records, with payload volume and share of all rows.
WITH per_key AS (
    SELECT key, count(*) AS n_records, sum(coalesce(len(payload), 0)) AS n_payload_ints
    FROM host_records GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, key) AS INTEGER) AS rank, key,
       CAST(n_records AS BIGINT) AS n_records, CAST(n_payload_ints AS BIGINT) AS n_payload_ints,
       n_records / (SELECT count(*) FROM host_records) AS share
FROM per_key ORDER BY n_records DESC, key LIMIT 20
