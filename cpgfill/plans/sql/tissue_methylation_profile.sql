, cells AS (
  SELECT regexp_extract(source_sample, '^([^_ ]+)[_ ](.+)[_ ]([TN])$', 2) AS tissue, chr, start, methylation
  FROM fast_impute_run WHERE methylation IS NOT NULL
), per_tissue AS (
  SELECT chr, start, tissue, count(*) AS n_samples, avg(methylation) AS mean_methylation
  FROM cells WHERE tissue <> '' GROUP BY ALL
)
SELECT *, max(mean_methylation) OVER (PARTITION BY chr, start) - min(mean_methylation) OVER (PARTITION BY chr, start)
          AS tissue_spread
FROM per_tissue
