-- Per run and round: first and last send, spread, late rows and the last worker.
WITH firsts AS (
    SELECT run_name, round, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
           arg_max(part, (epoch_us(sent_at), part)) AS last_part
    FROM round_vectors GROUP BY 1, 2
), late AS (
    SELECT r.run_name, r.round,
           count(*) FILTER (WHERE epoch_us(r.sent_at) > epoch_us(f.first_sent_at) + 600000000) AS n_late
    FROM round_vectors r JOIN firsts f USING (run_name, round) GROUP BY 1, 2
)
SELECT f.run_name, f.round, f.first_sent_at, f.last_sent_at,
       CAST((epoch_us(f.last_sent_at) - epoch_us(f.first_sent_at)) // 1000 AS BIGINT) AS spread_ms,
       CAST(l.n_late AS BIGINT) AS n_late, f.last_part
FROM firsts f JOIN late l USING (run_name, round)
