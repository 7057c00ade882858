-- Squared move of every seed in one update, and whether all moved at most epsilon.
WITH d AS (
    SELECT dataset FROM point_lines GROUP BY dataset ORDER BY count(*) DESC, dataset LIMIT 1
), kept AS (
    SELECT line_no, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
    FROM seed_lines WHERE dataset = (SELECT dataset FROM d)
), seeds AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS cluster_id,
           list_transform(regexp_split_to_array(s, '[ \t]+'), lambda x: TRY_CAST(x AS DOUBLE)) AS center
    FROM kept WHERE s <> ''
), lines AS (
    SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line
    FROM point_lines WHERE dataset = (SELECT dataset FROM d)
), stripped AS (
    SELECT *, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s FROM lines
), valued AS (
    SELECT *,
           list_transform(
               regexp_split_to_array(s, '[ \t]+'),
               lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(x AS DOUBLE) END
           ) AS vals
    FROM stripped
), points AS (
    SELECT file_path, line_no, vals AS features
    FROM valued
    WHERE line IS NOT NULL AND s <> ''
      AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x)))
      AND len(vals) = (SELECT max(len(center)) FROM seeds)
), dists AS (
    SELECT p.file_path, p.line_no, p.features, s.cluster_id,
           list_reduce(
               list_transform(range(1, len(p.features) + 1),
                              lambda i: (p.features[i] - s.center[i]) * (p.features[i] - s.center[i])),
               lambda a, b: a + b) AS sq_dist
    FROM points p, seeds s
), assigned AS (
    SELECT file_path, line_no, features, cluster_id, sq_dist FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY sq_dist, cluster_id) AS r
        FROM dists
    ) WHERE r = 1
), cells AS (
    SELECT cluster_id, i, avg(features[i]) AS m
    FROM (SELECT cluster_id, features, unnest(range(1, len(features) + 1)) AS i FROM assigned)
    GROUP BY 1, 2
), means AS (
    SELECT cluster_id, list(m ORDER BY i) AS mean FROM cells GROUP BY 1
), sizes AS (
    SELECT cluster_id, count(*) AS size FROM assigned GROUP BY 1
), updated AS (
    SELECT s.cluster_id, coalesce(m.mean, s.center) AS center, CAST(coalesce(z.size, 0) AS BIGINT) AS size,
           s.center AS old_center
    FROM seeds s LEFT JOIN means m USING (cluster_id) LEFT JOIN sizes z USING (cluster_id)
), shifts AS (
    SELECT cluster_id,
           list_reduce(
               list_transform(range(1, len(center) + 1),
                              lambda i: (old_center[i] - center[i]) * (old_center[i] - center[i])),
               lambda a, b: a + b) AS sq_shift
    FROM updated
)
SELECT cluster_id, sq_shift,
       bool_and(sq_shift <= (SELECT epsilon * epsilon FROM vector_datasets WHERE dataset = (SELECT dataset FROM d)))
           OVER () AS converged
FROM shifts
