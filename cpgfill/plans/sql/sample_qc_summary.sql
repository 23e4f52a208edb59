, st AS (
  SELECT source_sample,
    CASE WHEN total_coverage IS NULL THEN 'unobserved' WHEN total_coverage < 10 THEN 'low_coverage'
         WHEN over >= 0 THEN 'at_or_over_cap' WHEN avg IS NULL THEN 'no_value' ELSE 'anchor' END AS status
  FROM aligned_sites
), st_counts AS (
  SELECT source_sample, count(*) AS n_listed,
    count(*) FILTER (WHERE status = 'anchor') AS n_anchor,
    count(*) FILTER (WHERE status = 'low_coverage') AS n_low_coverage,
    count(*) FILTER (WHERE status = 'at_or_over_cap') AS n_at_or_over_cap,
    count(*) FILTER (WHERE status = 'no_value') AS n_no_value,
    count(*) FILTER (WHERE status = 'unobserved') AS n_unobserved
  FROM st GROUP BY source_sample
), calls_n AS (SELECT source_sample, count(*) AS n_calls FROM latest_calls GROUP BY source_sample)
SELECT c.source_sample, c.n_calls, coalesce(k.n_sites, 0) AS n_sites, k.cap,
       coalesce(s.n_listed, 0) AS n_listed, coalesce(s.n_anchor, 0) AS n_anchor,
       coalesce(s.n_low_coverage, 0) AS n_low_coverage, coalesce(s.n_at_or_over_cap, 0) AS n_at_or_over_cap,
       coalesce(s.n_no_value, 0) AS n_no_value, coalesce(s.n_unobserved, 0) AS n_unobserved
FROM calls_n c LEFT JOIN coverage_caps k USING (source_sample) LEFT JOIN st_counts s USING (source_sample)
