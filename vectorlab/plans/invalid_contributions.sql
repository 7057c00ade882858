-- Round vector rows that cannot be summed, with the first reason that applies.
WITH lens AS (
    SELECT run_name, len(features) AS l, count(*) AS n
    FROM round_vectors WHERE features IS NOT NULL AND len(features) > 0 GROUP BY 1, 2
), expected AS (
    SELECT run_name, l AS expected_len FROM (
        SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY n DESC, l DESC) AS r FROM lens
    ) WHERE r = 1
), judged AS (
    SELECT r.*,
           CASE WHEN r.features IS NULL THEN 'null_vector'
                WHEN len(r.features) = 0 THEN 'empty'
                WHEN e.expected_len IS NULL OR len(r.features) <> e.expected_len THEN 'ragged'
                WHEN list_bool_or(list_transform(r.features, lambda x: x IS NULL)) THEN 'null_element'
                WHEN NOT list_bool_and(list_transform(r.features, lambda x: isfinite(x))) THEN 'non_finite'
           END AS reason
    FROM round_vectors r LEFT JOIN expected e USING (run_name)
), valid AS (
    SELECT run_name, round, part, sent_at, features FROM judged WHERE reason IS NULL
), busiest AS (
    SELECT run_name FROM round_vectors GROUP BY run_name ORDER BY count(*) DESC, run_name LIMIT 1
)
SELECT run_name, round, part, sent_at, reason FROM judged WHERE reason IS NOT NULL
