, anchors AS (SELECT source_sample, chr, start, avg FROM missing_sites_fast WHERE avg IS NOT NULL),
pairs AS (
  SELECT a.source_sample AS sample_a, b.source_sample AS sample_b, a.avg AS x, b.avg AS y
  FROM anchors a JOIN anchors b ON a.chr = b.chr AND a.start = b.start AND a.source_sample < b.source_sample
)
SELECT sample_a, sample_b, count(*) AS n_shared, avg(abs(x - y)) AS mean_abs_diff,
       CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS pearson
FROM pairs GROUP BY sample_a, sample_b
