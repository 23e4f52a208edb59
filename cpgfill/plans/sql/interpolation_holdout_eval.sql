, anchors AS (
  SELECT source_sample, chr, start, avg,
         row_number() OVER (PARTITION BY source_sample, chr ORDER BY start) AS k
  FROM missing_sites_fast WHERE avg IS NOT NULL
),
marked AS (SELECT *, k % 10 = 0 AS hidden FROM anchors),
found AS (
  SELECT *,
    last_value(CASE WHEN NOT hidden THEN start END IGNORE NULLS) OVER bw AS b_start,
    last_value(CASE WHEN NOT hidden THEN avg END IGNORE NULLS) OVER bw AS b_meth,
    first_value(CASE WHEN NOT hidden THEN start END IGNORE NULLS) OVER fw AS f_start,
    first_value(CASE WHEN NOT hidden THEN avg END IGNORE NULLS) OVER fw AS f_meth
  FROM marked
  WINDOW bw AS (PARTITION BY source_sample, chr ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         fw AS (PARTITION BY source_sample, chr ORDER BY start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
held AS (
  SELECT f.*, start - b_start AS b_dist, f_start - start AS f_dist,
         CASE WHEN start - b_start <= 1000 AND f_start - start <= 1000
              THEN (b_meth * (f_start - start) + f_meth * (start - b_start)) / (f_start - b_start) END AS filled,
         (SELECT avg(m.avg) FROM marked m WHERE m.source_sample = f.source_sample AND NOT m.hidden) AS mean_kept
  FROM found f WHERE hidden
)
SELECT source_sample, count(*) AS n_hidden, count(filled) AS n_filled,
       avg(abs(filled - avg)) AS mae, avg(CASE WHEN filled IS NOT NULL THEN abs(mean_kept - avg) END) AS mae_mean
FROM held GROUP BY source_sample
