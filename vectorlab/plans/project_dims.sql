-- The first two coordinates of every valid, distinct point of the busiest dataset.
WITH d AS (
    SELECT dataset FROM point_lines GROUP BY dataset ORDER BY count(*) DESC, dataset LIMIT 1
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
)
SELECT file_path, line_no, [vals[1], vals[2]] AS features
FROM valued
WHERE line IS NOT NULL AND s <> ''
  AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x)))
