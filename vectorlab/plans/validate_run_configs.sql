-- One verdict per configured dataset: seeds, point lengths and parameters.
WITH lines AS (
    SELECT DISTINCT ON (file_path, line_no) dataset, file_path, line_no, line, landed_at
    FROM point_lines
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
), parsed AS (
    SELECT *,
           CASE WHEN line IS NULL THEN 'null'
                WHEN s = '' THEN 'blank'
                WHEN list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'ok'
                ELSE 'invalid' END AS status
    FROM valued
), kept AS (
    SELECT dataset, line_no, line,
           regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
    FROM seed_lines
), numbered AS (
    SELECT dataset, s, CAST(row_number() OVER (PARTITION BY dataset ORDER BY line_no) - 1 AS INTEGER) AS cluster_id,
           list_transform(
               regexp_split_to_array(s, '[ \t]+'),
               lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(x AS DOUBLE) END
           ) AS vals
    FROM kept WHERE s <> ''
), seeds AS (
    SELECT dataset, cluster_id,
           list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x))) AS valid,
           vals
    FROM numbered
), seed_sets AS (
    SELECT dataset, count(*) AS n_seeds,
           bool_and(valid) AND min(len(vals)) = max(len(vals)) AS dataset_ok,
           max(len(vals)) AS dim
    FROM seeds GROUP BY dataset
), pts AS (
    SELECT dataset, len(vals) AS dim FROM parsed WHERE status = 'ok'
), joined AS (
    SELECT v.dataset, v.declared_dim, v.k, v.max_iter, v.epsilon,
           coalesce(t.n_seeds, 0) AS n_seeds,
           CASE WHEN t.dataset_ok THEN t.dim END AS seed_dim
    FROM vector_datasets v LEFT JOIN seed_sets t USING (dataset)
)
SELECT j.dataset,
       CAST(j.n_seeds AS BIGINT) AS n_seeds,
       CAST(j.seed_dim AS INTEGER) AS seed_dim,
       CAST((SELECT count(*) FROM pts p WHERE p.dataset = j.dataset) AS BIGINT) AS n_points,
       CASE WHEN j.seed_dim IS NULL THEN NULL
            ELSE CAST((SELECT count(*) FROM pts p WHERE p.dataset = j.dataset AND p.dim <> j.seed_dim) AS BIGINT)
       END AS n_wrong_dim,
       j.declared_dim = j.seed_dim AS declared_dim_ok,
       CASE WHEN j.n_seeds = 0 THEN 'no_seeds'
            WHEN j.seed_dim IS NULL THEN 'bad_seeds'
            WHEN j.k IS NULL OR j.k <> j.n_seeds THEN 'k_mismatch'
            WHEN j.max_iter IS NULL OR j.max_iter < 0 OR j.epsilon IS NULL OR isnan(j.epsilon) OR j.epsilon < 0
                THEN 'bad_params'
            ELSE 'ok' END AS status
FROM joined j
