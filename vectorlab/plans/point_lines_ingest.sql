-- Valid distinct point lines as typed vectors.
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
)
SELECT dataset, file_path, line_no, landed_at, vals AS features, CAST(len(vals) AS INTEGER) AS dim
FROM parsed WHERE status = 'ok'
