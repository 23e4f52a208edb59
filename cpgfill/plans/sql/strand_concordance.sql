, good AS (
  SELECT source_sample, abs(p_pct - m_pct) AS d FROM strand_pairs
  WHERE has_p AND has_m AND p_cov > 0 AND m_cov > 0 AND p_pct IS NOT NULL AND m_pct IS NOT NULL
)
SELECT source_sample, count(*) AS n_pairs, avg(d) AS mean_abs_diff,
       count(*) FILTER (WHERE d <= 10) / count(*) AS share_within_10
FROM good GROUP BY source_sample
