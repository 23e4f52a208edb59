, levels AS (SELECT unnest([1, 5, 10, 20, 30]) AS min_coverage),
lv AS (
  SELECT l.min_coverage, a.source_sample, a.chr, a.start,
         CASE WHEN a.total_coverage < l.min_coverage THEN NULL WHEN a.over >= 0 THEN NULL ELSE a.avg END AS avg
  FROM aligned_sites a CROSS JOIN levels l
),
lvn AS (
  SELECT *,
    last_value(CASE WHEN avg IS NOT NULL THEN start END IGNORE NULLS) OVER (PARTITION BY min_coverage, source_sample, chr ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b_start,
    first_value(CASE WHEN avg IS NOT NULL THEN start END IGNORE NULLS) OVER (PARTITION BY min_coverage, source_sample, chr ORDER BY start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS f_start
  FROM lv
)
SELECT source_sample, CAST(min_coverage AS INTEGER) AS min_coverage,
       count(*) FILTER (WHERE avg IS NOT NULL) AS n_anchor,
       count(*) FILTER (WHERE avg IS NULL) AS n_gaps,
       count(*) FILTER (WHERE avg IS NULL AND start - b_start <= 1000 AND f_start - start <= 1000) AS n_fillable
FROM lvn GROUP BY ALL
