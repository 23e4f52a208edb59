SELECT r.source_sample, g.region_id, g.kind, g.name, count(*) AS n_sites,
       count(*) FILTER (WHERE f.sample <> 'imputed') AS n_measured,
       count(*) FILTER (WHERE f.sample = 'imputed' AND f.methylation IS NOT NULL) AS n_imputed,
       avg(f.methylation) AS mean_methylation
FROM genome_regions g
JOIN missing_sites_fast r ON r.chr = regexp_replace(g.chr, 'chr', '', 'i') AND r.start >= g.start AND r.start < g."end"
LEFT JOIN fast_impute_run f ON f.source_sample = r.source_sample AND f.chr = r.chr AND f.start = r.start
GROUP BY ALL
