-- Per run and round: element-wise total of all contributions unless the round is ragged or holds bad values.
WITH present AS (
    SELECT * FROM round_vectors WHERE features IS NOT NULL
), status AS (
    SELECT run_name, round,
           CASE WHEN min(len(features)) <> max(len(features)) THEN 'ragged'
                WHEN bool_or(NOT coalesce(list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))), true)
                             OR list_bool_or(list_transform(features, lambda x: x IS NULL))) THEN 'bad_value'
           END AS reject
    FROM present GROUP BY 1, 2
), good AS (
    SELECT p.* FROM present p JOIN status s USING (run_name, round) WHERE s.reject IS NULL
), counts AS (
    SELECT run_name, round, count(*) AS n FROM good GROUP BY 1, 2
), cells AS (
    SELECT run_name, round, i, sum(features[i]) AS s
    FROM (SELECT run_name, round, features, unnest(range(1, len(features) + 1)) AS i FROM good)
    GROUP BY 1, 2, 3
)
SELECT c.run_name, c.round,
       coalesce(list(s.s ORDER BY s.i) FILTER (WHERE s.i IS NOT NULL), CAST([] AS DOUBLE[])) AS total,
       CAST(c.n AS BIGINT) AS n_contrib
FROM counts c LEFT JOIN cells s USING (run_name, round)
GROUP BY c.run_name, c.round, c.n
