, h AS (SELECT source_sample, total_coverage, count(*) AS n_sites FROM collapse_strands GROUP BY ALL)
SELECT source_sample, total_coverage, n_sites,
       sum(n_sites) OVER (PARTITION BY source_sample ORDER BY total_coverage) AS cum_sites
FROM h
