SELECT chr, start,
       count(*) FILTER (WHERE sample <> 'imputed') AS n_measured,
       count(*) FILTER (WHERE sample = 'imputed' AND methylation IS NOT NULL) AS n_imputed,
       avg(methylation) FILTER (WHERE sample <> 'imputed') AS mean_measured,
       avg(methylation) AS mean_all
FROM fast_impute_run GROUP BY chr, start
