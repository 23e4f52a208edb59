SELECT u.chr, u.n_usable_sites,
  (SELECT count(DISTINCT source_sample) FROM missing_sites_fast g WHERE g.chr = u.chr AND g.avg IS NOT NULL) AS n_samples_with_anchor,
  (SELECT count(*) FROM fast_impute_run r WHERE r.chr = u.chr AND r.sample <> 'imputed') AS n_measured_rows,
  (SELECT count(*) FROM fast_impute_run r WHERE r.chr = u.chr AND r.sample = 'imputed') AS n_imputed_rows
FROM (SELECT chr, count(*) AS n_usable_sites FROM usable_sites GROUP BY chr) u
