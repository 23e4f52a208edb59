, listed AS (
  SELECT o.* FROM observed_sites o JOIN usable_sites u ON o.chr = u.chr AND o.start = u.start
)
SELECT chr, start, count(*) AS n_observed, count(*) FILTER (WHERE over >= 0) AS n_at_or_over_cap,
       max(total_coverage / cap) AS max_depth_ratio
FROM listed GROUP BY chr, start HAVING count(*) FILTER (WHERE over >= 0) >= 2
