, cells AS (
  SELECT u.site_id, u.chr, u.start, sm.source_sample, r.methylation
  FROM usable_sites u CROSS JOIN samples sm
  LEFT JOIN fast_impute_run r ON r.source_sample = sm.source_sample AND r.chr = u.chr AND r.start = u.start
)
SELECT site_id, chr, start, list(methylation ORDER BY source_sample) AS "values" FROM cells GROUP BY ALL
