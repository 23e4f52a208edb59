, named AS (
  SELECT regexp_extract(source_sample, '^([^_ ]+)[_ ](.+)[_ ]([TN])$', 1) AS donor,
         regexp_extract(source_sample, '^([^_ ]+)[_ ](.+)[_ ]([TN])$', 2) AS tissue,
         regexp_extract(source_sample, '^([^_ ]+)[_ ](.+)[_ ]([TN])$', 3) AS kind, chr, start, avg
  FROM missing_sites_fast WHERE avg IS NOT NULL
), per_site AS (
  SELECT donor, tissue, chr, start, avg(avg) FILTER (WHERE kind = 'T') AS t, avg(avg) FILTER (WHERE kind = 'N') AS n
  FROM named WHERE kind <> '' GROUP BY ALL
)
SELECT donor, tissue, count(*) AS n_shared, avg(t - n) AS mean_diff, avg(abs(t - n)) AS mean_abs_diff,
       count(*) FILTER (WHERE t - n >= 20) AS n_hyper, count(*) FILTER (WHERE t - n <= -20) AS n_hypo
FROM per_site WHERE t IS NOT NULL AND n IS NOT NULL GROUP BY donor, tissue
