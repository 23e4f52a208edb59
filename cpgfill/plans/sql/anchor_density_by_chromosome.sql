, site_status AS (
  SELECT source_sample, chr, start,
    CASE WHEN total_coverage IS NULL THEN 'unobserved' WHEN total_coverage < 10 THEN 'low_coverage'
         WHEN over >= 0 THEN 'at_or_over_cap' WHEN avg IS NULL THEN 'no_value' ELSE 'anchor' END AS status
  FROM aligned_sites
)
SELECT source_sample, chr, count(*) AS n_listed, count(*) FILTER (WHERE status = 'anchor') AS n_anchor,
       count(*) FILTER (WHERE status = 'anchor') / count(*) AS anchor_share
FROM site_status GROUP BY ALL
