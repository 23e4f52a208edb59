SELECT g.source_sample, g.chr, count(*) AS n_listed,
       count(*) FILTER (WHERE r.sample IS NOT NULL AND r.sample <> 'imputed') AS n_measured,
       count(*) FILTER (WHERE r.sample = 'imputed') AS n_imputed,
       count(*) - count(r.sample) AS n_dropped
FROM missing_sites_fast g LEFT JOIN fast_impute_run r USING (source_sample, chr, start)
GROUP BY g.source_sample, g.chr
