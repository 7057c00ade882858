-- Per landed file: rows, distinct lines by parse status, reloads and late landing.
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
), per_file AS (
    SELECT file_path, min(dataset) AS dataset, min(landed_at) AS landed_at, count(*) AS n_rows
    FROM point_lines GROUP BY file_path
), per_line AS (
    SELECT file_path, count(*) AS n_lines,
           count(*) FILTER (WHERE status = 'ok') AS n_ok,
           count(*) FILTER (WHERE status = 'blank') AS n_blank,
           count(*) FILTER (WHERE status IN ('invalid', 'null')) AS n_invalid
    FROM parsed GROUP BY file_path
)
SELECT f.file_path, f.dataset, f.landed_at, f.n_rows, l.n_lines, l.n_ok, l.n_blank, l.n_invalid,
       f.n_rows > l.n_lines AS reloaded,
       CASE WHEN regexp_matches(f.file_path, 'dt=\d{4}-\d{2}-\d{2}')
            THEN CAST(timezone('UTC', f.landed_at) AS DATE)
                 > CAST(regexp_extract(f.file_path, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)
            ELSE false END AS late
FROM per_file f JOIN per_line l USING (file_path)
