-- Every configured dataset fitted with its own parameters, or one row naming the first failed check.
WITH RECURSIVE lines AS (
    SELECT DISTINCT ON (file_path, line_no) dataset, file_path, line_no, line FROM point_lines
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
), ok_points AS (
    SELECT dataset, vals AS features FROM valued
    WHERE line IS NOT NULL AND s <> ''
      AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x)))
), kept AS (
    SELECT dataset, line_no, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
    FROM seed_lines
), numbered AS (
    SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY line_no) AS cid,
           list_transform(
               regexp_split_to_array(s, '[ \t]+'),
               lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(x AS DOUBLE) END
           ) AS vals
    FROM kept WHERE s <> ''
), seed_sets AS (
    SELECT dataset, count(*) AS n_seeds,
           bool_and(list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x))))
               AND min(len(vals)) = max(len(vals)) AS seeds_ok,
           max(len(vals)) AS dim,
           list(vals ORDER BY cid) AS centers
    FROM numbered GROUP BY dataset
), checked AS (
    SELECT v.dataset, v.k, v.max_iter, v.epsilon, v.out_path, t.dim, t.centers,
           CASE WHEN coalesce(t.n_seeds, 0) = 0 THEN 'no_seeds'
                WHEN NOT t.seeds_ok THEN 'bad_seeds'
                WHEN v.k IS NULL OR v.k <> t.n_seeds THEN 'k_mismatch'
                WHEN v.max_iter IS NULL OR v.max_iter < 0 OR v.epsilon IS NULL OR isnan(v.epsilon) OR v.epsilon < 0
                    THEN 'bad_params'
                ELSE 'ok' END AS check_status
    FROM vector_datasets v LEFT JOIN seed_sets t USING (dataset)
), points AS (
    SELECT p.dataset, p.features FROM ok_points p JOIN checked c USING (dataset)
    WHERE c.check_status = 'ok' AND len(p.features) = c.dim
), fit(dataset, it, centers, sizes, converged, done) AS (
    SELECT dataset, 0, centers, CAST([] AS BIGINT[]), false, max_iter = 0
    FROM checked WHERE check_status = 'ok'
    UNION ALL
    SELECT fit.dataset, fit.it + 1, step.new_centers, step.sizes, step.conv,
           step.conv OR fit.it + 1 >= (SELECT max_iter FROM checked c WHERE c.dataset = fit.dataset)
    FROM fit, LATERAL (
        WITH near AS (
            SELECT p.features AS x, list_min(list_transform(range(1, len(fit.centers) + 1),
                       lambda j: {'d': list_reduce(list_transform(range(1, len(p.features) + 1),
                                      lambda i: (p.features[i] - fit.centers[j][i]) * (p.features[i] - fit.centers[j][i])),
                                      lambda a, b: a + b),
                                  'j': j})) AS best
            FROM points p WHERE p.dataset = fit.dataset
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
               bool_and(sq_shift <= (SELECT epsilon * epsilon FROM checked c WHERE c.dataset = fit.dataset)) AS conv
        FROM updated
    ) step
    WHERE NOT fit.done
), final AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY it DESC) AS r FROM fit) WHERE r = 1
)
SELECT f.dataset, CAST(r.j - 1 AS INTEGER) AS cluster_id, f.centers[r.j] AS center,
       CAST(CASE WHEN f.it = 0
                 THEN (SELECT count(*) FROM points p
                       WHERE p.dataset = f.dataset AND list_min(list_transform(range(1, len(f.centers) + 1),
                       lambda j: {'d': list_reduce(list_transform(range(1, len(p.features) + 1),
                                      lambda i: (p.features[i] - f.centers[j][i]) * (p.features[i] - f.centers[j][i])),
                                      lambda a, b: a + b),
                                  'j': j})).j = r.j)
                 ELSE f.sizes[r.j] END AS BIGINT) AS size,
       CAST(f.it AS INTEGER) AS iterations,
       f.converged AND f.it > 0 AS converged,
       CASE WHEN c.out_path IS NOT NULL AND c.dim < 2 THEN 'export_failed' ELSE 'ok' END AS status
FROM final f JOIN checked c USING (dataset), range(1, len(f.centers) + 1) r(j)
UNION ALL
SELECT dataset, NULL, NULL, CAST(0 AS BIGINT), NULL, NULL, check_status
FROM checked WHERE check_status <> 'ok'
