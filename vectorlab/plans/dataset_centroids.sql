-- Per dataset and vector length: count, element-wise sum and mean of valid distinct points.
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
), pts AS (
    SELECT dataset, CAST(len(vals) AS INTEGER) AS dim, vals FROM parsed WHERE status = 'ok'
), counts AS (
    SELECT dataset, dim, count(*) AS n_points FROM pts GROUP BY 1, 2
), cells AS (
    SELECT dataset, dim, i, sum(vals[i]) AS total
    FROM (SELECT dataset, dim, vals, unnest(range(1, dim + 1)) AS i FROM pts)
    GROUP BY 1, 2, 3
)
SELECT c.dataset, c.dim, c.n_points,
       list(s.total ORDER BY s.i) AS total,
       list(s.total / c.n_points ORDER BY s.i) AS mean
FROM counts c JOIN cells s USING (dataset, dim)
GROUP BY c.dataset, c.dim, c.n_points
