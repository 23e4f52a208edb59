, deliveries AS (
  SELECT file_name, loaded_at, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC) AS rn
  FROM (SELECT DISTINCT file_name, loaded_at FROM meth_calls)
), two AS (
  SELECT file_name, loaded_at, CASE WHEN rn = 1 THEN 'new' ELSE 'old' END AS side FROM deliveries
  WHERE rn <= 2 AND file_name IN (SELECT file_name FROM deliveries WHERE rn = 2)
), per_call AS (
  SELECT m.file_name, m.chr, m.start, m.strand,
         avg(m.percent_methylated) FILTER (WHERE t.side = 'old') AS o,
         avg(m.percent_methylated) FILTER (WHERE t.side = 'new') AS n
  FROM meth_calls m JOIN two t ON m.file_name = t.file_name AND m.loaded_at = t.loaded_at
  GROUP BY m.file_name, m.chr, m.start, m.strand
)
SELECT file_name, count(*) AS n_shared, avg(abs(n - o)) AS mean_abs_diff,
       CASE WHEN count(*) < 2 OR min(o) = max(o) OR min(n) = max(n) THEN NULL ELSE corr(o, n) END AS pearson
FROM per_call WHERE o IS NOT NULL AND n IS NOT NULL GROUP BY file_name
