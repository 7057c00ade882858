-- Rows, shortest and longest array, and unusable arrays of round_vectors.features.
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(min(len(features)) AS INTEGER) AS min_dim,
       CAST(max(len(features)) AS INTEGER) AS max_dim,
       CAST(count(*) FILTER (
           WHERE features IS NULL OR len(features) = 0
              OR list_bool_or(list_transform(features, lambda x: x IS NULL OR NOT isfinite(x)))
       ) AS BIGINT) AS n_invalid
FROM round_vectors
