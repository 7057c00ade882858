-- Every dataset's non-blank seed lines, numbered in line order, with validity flags.
WITH kept AS (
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
)
SELECT s.dataset, s.cluster_id, CASE WHEN s.valid THEN s.vals END AS center, s.valid, t.dataset_ok
FROM seeds s JOIN seed_sets t USING (dataset)
