, deliveries AS (
  SELECT file_name, loaded_at, count(*) AS n_rows FROM meth_calls GROUP BY file_name, loaded_at
), distinct_rows AS (
  SELECT file_name, loaded_at, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM meth_calls) GROUP BY ALL
)
SELECT d.file_name, d.loaded_at, d.n_rows, r.n_distinct_rows,
       CAST(row_number() OVER (PARTITION BY d.file_name ORDER BY d.loaded_at) AS INTEGER) AS delivery_no,
       d.loaded_at = max(d.loaded_at) OVER (PARTITION BY d.file_name) AS is_latest,
       CAST((epoch_us(d.loaded_at) - epoch_us(min(d.loaded_at) OVER (PARTITION BY d.file_name))) // 86400000000 AS INTEGER) AS days_after_first
FROM deliveries d JOIN distinct_rows r USING (file_name, loaded_at)
