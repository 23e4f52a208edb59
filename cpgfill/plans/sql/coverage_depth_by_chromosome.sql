SELECT source_sample, chr, count(*) AS n_sites, avg(total_coverage) AS mean_total_coverage,
       max(total_coverage) AS max_total_coverage, count(*) FILTER (WHERE over >= 0) AS n_at_or_over_cap
FROM observed_sites GROUP BY ALL
