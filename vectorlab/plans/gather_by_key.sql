-- All records of each trial and key, sorted by time then record id.
SELECT trial, key,
       list({'record_id': record_id, 'hostname': hostname, 'time': time, 'payload': payload, 'endtime': endtime}
            ORDER BY time, record_id) AS records,
       CAST(count(*) AS BIGINT) AS n_records
FROM host_records GROUP BY trial, key
