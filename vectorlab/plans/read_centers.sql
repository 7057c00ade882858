-- Seed lines of the dataset with the most point lines, numbered in line order.
WITH d AS (
    SELECT dataset FROM point_lines GROUP BY dataset ORDER BY count(*) DESC, dataset LIMIT 1
), kept AS (
    SELECT line_no, line, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
    FROM seed_lines WHERE dataset = (SELECT dataset FROM d)
), numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS cluster_id,
           list_transform(regexp_split_to_array(s, '[ \t]+'), lambda x: TRY_CAST(x AS DOUBLE)) AS center
    FROM kept WHERE s <> ''
)
SELECT cluster_id, center FROM numbered
