-- Per dataset: distinct lines by parse status, lengths of valid lines, declared dimension.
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
), counts AS (
    SELECT dataset, count(*) AS n_lines,
           count(*) FILTER (WHERE status = 'ok') AS n_ok,
           count(*) FILTER (WHERE status = 'blank') AS n_blank,
           count(*) FILTER (WHERE status IN ('invalid', 'null')) AS n_invalid,
           min(len(vals)) FILTER (WHERE status = 'ok') AS min_dim,
           max(len(vals)) FILTER (WHERE status = 'ok') AS max_dim
    FROM parsed GROUP BY dataset
), lengths AS (
    SELECT dataset, len(vals) AS dim, count(*) AS n FROM parsed WHERE status = 'ok' GROUP BY 1, 2
), modes AS (
    SELECT dataset, dim AS mode_dim FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, dim) AS r FROM lengths
    ) WHERE r = 1
), names AS (
    SELECT dataset FROM counts UNION SELECT dataset FROM vector_datasets
)
SELECT n.dataset,
       CAST(coalesce(c.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(c.n_ok, 0) AS BIGINT) AS n_ok,
       CAST(coalesce(c.n_blank, 0) AS BIGINT) AS n_blank,
       CAST(coalesce(c.n_invalid, 0) AS BIGINT) AS n_invalid,
       CAST(c.min_dim AS INTEGER) AS min_dim,
       CAST(c.max_dim AS INTEGER) AS max_dim,
       CAST(m.mode_dim AS INTEGER) AS mode_dim,
       v.declared_dim,
       CASE WHEN v.declared_dim IS NULL OR m.mode_dim IS NULL THEN NULL
            ELSE v.declared_dim = c.min_dim AND v.declared_dim = c.max_dim END AS matches_declared
FROM names n
LEFT JOIN counts c USING (dataset)
LEFT JOIN modes m USING (dataset)
LEFT JOIN vector_datasets v USING (dataset)
