SELECT k.source_sample, k.n_sites, k.cap, k.max_coverage,
       (SELECT count(*) FROM collapse_strands c WHERE c.source_sample = k.source_sample AND c.total_coverage >= k.cap) AS n_at_or_over_cap
FROM coverage_caps k
