, site_status AS (
  SELECT source_sample, chr, start,
    CASE WHEN total_coverage IS NULL THEN 'unobserved' WHEN total_coverage < 10 THEN 'low_coverage'
         WHEN over >= 0 THEN 'at_or_over_cap' WHEN avg IS NULL THEN 'no_value' ELSE 'anchor' END AS status,
    avg
  FROM aligned_sites
)
SELECT source_sample, chr, start, status FROM site_status
