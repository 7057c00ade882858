-- Points per (nearest seed, nearest fitted center) pair.
WITH RECURSIVE d AS (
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
), cfg AS (
    SELECT max_iter, epsilon FROM vector_datasets WHERE dataset = (SELECT dataset FROM d)
), start AS (
    SELECT list(center ORDER BY cluster_id) AS centers FROM seeds
), fit(eps, it, centers, sizes, converged, done) AS (
    SELECT e.eps, 0, s.centers, CAST([] AS BIGINT[]), false, (SELECT max_iter FROM cfg) = 0
    FROM start s, (SELECT epsilon FROM vector_datasets WHERE dataset = (SELECT dataset FROM d)) e(eps)
    UNION ALL
    SELECT fit.eps, fit.it + 1, step.new_centers, step.sizes,
           step.conv, step.conv OR fit.it + 1 >= (SELECT max_iter FROM cfg)
    FROM fit, LATERAL (
        WITH near AS (
            SELECT p.features AS x, list_min(list_transform(range(1, len(fit.centers) + 1),
                       lambda j: {'d': list_reduce(list_transform(range(1, len(p.features) + 1),
                                      lambda i: (p.features[i] - fit.centers[j][i]) * (p.features[i] - fit.centers[j][i])),
                                      lambda a, b: a + b),
                                  'j': j})) AS best
            FROM points p
        ), cells AS (
            SELECT best.j AS j, i, list_reduce(list(x[i] ORDER BY x), lambda a, b: a + b) / count(*) AS m
            FROM (SELECT best, x, unnest(range(1, len(x) + 1)) AS i FROM near)
            GROUP BY 1, 2
        ), means AS (
            SELECT j, list(m ORDER BY i) AS mean FROM cells GROUP BY j
        ), counts AS (
            SELECT best.j AS j, count(*) AS n FROM near GROUP BY 1
        ), updated AS (
            SELECT r.j, coalesce(m.mean, fit.centers[r.j]) AS c, coalesce(n.n, 0) AS n,
                   list_reduce(list_transform(range(1, len(fit.centers[r.j]) + 1),
                       lambda i: (coalesce(m.mean, fit.centers[r.j])[i] - fit.centers[r.j][i])
                               * (coalesce(m.mean, fit.centers[r.j])[i] - fit.centers[r.j][i])),
                       lambda a, b: a + b) AS sq_shift
            FROM range(1, len(fit.centers) + 1) r(j)
            LEFT JOIN means m ON m.j = r.j
            LEFT JOIN counts n ON n.j = r.j
        )
        SELECT list(c ORDER BY j) AS new_centers,
               list(CAST(n AS BIGINT) ORDER BY j) AS sizes,
               bool_and(sq_shift <= fit.eps * fit.eps) AS conv
        FROM updated
    ) step
    WHERE NOT fit.done
), final AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eps ORDER BY it DESC) AS r FROM fit) WHERE r = 1
)
, pairs AS (
    SELECT list_min(list_transform(range(1, len(s.centers) + 1),
                       lambda j: {'d': list_reduce(list_transform(range(1, len(p.features) + 1),
                                      lambda i: (p.features[i] - s.centers[j][i]) * (p.features[i] - s.centers[j][i])),
                                      lambda a, b: a + b),
                                  'j': j})).j - 1 AS from_cluster,
           list_min(list_transform(range(1, len(f.centers) + 1),
                       lambda j: {'d': list_reduce(list_transform(range(1, len(p.features) + 1),
                                      lambda i: (p.features[i] - f.centers[j][i]) * (p.features[i] - f.centers[j][i])),
                                      lambda a, b: a + b),
                                  'j': j})).j - 1 AS to_cluster
    FROM points p, final f, start s
)
SELECT CAST(from_cluster AS INTEGER) AS from_cluster, CAST(to_cluster AS INTEGER) AS to_cluster,
       CAST(count(*) AS BIGINT) AS n_points
FROM pairs GROUP BY 1, 2
