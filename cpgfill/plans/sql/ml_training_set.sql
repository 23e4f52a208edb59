, known AS (SELECT source_sample, chr, start, methylation FROM missing_sites_ml WHERE avg IS NOT NULL),
shifted AS (
  SELECT source_sample, chr, start, methylation,
         start - lag(start) OVER w AS b_dist, lead(start) OVER w - start AS f_dist,
         lag(methylation) OVER w AS b_meth, lead(methylation) OVER w AS f_meth
  FROM known WINDOW w AS (PARTITION BY source_sample, chr ORDER BY start)
)
SELECT * FROM shifted WHERE b_dist <= 1000 AND f_dist <= 1000
