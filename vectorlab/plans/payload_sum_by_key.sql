-- Per key: records, null payloads, payload length and the sum of all payload values.
SELECT key, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE payload IS NULL) AS BIGINT) AS n_null_payload,
       CAST(sum(coalesce(len(payload), 0)) AS BIGINT) AS n_ints,
       CAST(coalesce(sum(list_sum(list_transform(payload, lambda x: CAST(x AS BIGINT)))), 0) AS BIGINT) AS payload_sum
FROM host_records GROUP BY key
