-- The latest record of every key on every non-null host.
SELECT key, hostname, CAST(count(*) AS BIGINT) AS n_records,
       arg_max(time, (time, record_id)) AS last_time,
       arg_max(record_id, (time, record_id)) AS last_record_id,
       CAST(arg_max_null(len(payload), (time, record_id)) AS INTEGER) AS last_payload_len
FROM host_records WHERE hostname IS NOT NULL GROUP BY key, hostname
